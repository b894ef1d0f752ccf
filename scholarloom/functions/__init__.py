"""Row-level logic built from native Spark expressions, plus array helpers that run on executors."""
