"""The batch jobs, composed from the operators and models.

A job takes a session and the folder that holds the tables, and returns a ``DataFrame``. A job that saves tables also
takes ``output_dir``. Beside the jobs of each package, ``sql.py`` states their results as plain DuckDB queries.
"""
