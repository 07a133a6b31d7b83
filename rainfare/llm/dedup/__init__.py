"""Detect near-duplicate documents and vectors, and passages repeated across documents."""
