"""I/O for Parquet tables, CSV ingestion and job output directories."""
