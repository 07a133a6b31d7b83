"""Text formats: web archives, HTML pages and tokens."""
