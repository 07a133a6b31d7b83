"""Structured Streaming jobs that incrementally update results as files arrive in a table's directory.

Each run processes the files added since the last run with the same ``output_dir``, then stops. Rows can arrive more
than a year late and must still be included, so no job sets a watermark.
"""
