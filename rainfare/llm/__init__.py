"""Prepare text corpora for language-model training: extraction, filtering, deduplication, redaction and mixing."""
