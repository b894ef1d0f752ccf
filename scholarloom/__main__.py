"""CLI entry point for ``python -m scholarloom`` and ``spark-submit``."""

from scholarloom.cli import main

if __name__ == "__main__":
    main()
