"""CLI entry point: ``python -m scholarloom.llm JOB --input FOLDER --output FOLDER``."""

from scholarloom.cli import main
from scholarloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
