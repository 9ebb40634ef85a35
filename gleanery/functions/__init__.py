"""Row-level column expressions that use only Spark's built-in functions."""
