"""Row-level expressions that take column names and return a ``Column`` built from Spark built-in functions."""
