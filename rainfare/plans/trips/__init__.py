"""Taxi trip jobs: ingestion, cleaning, descriptive statistics and demand aggregation."""
