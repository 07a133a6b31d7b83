"""Jobs on daily weather observations: ingestion, profiling, preparation, exploration and next-day rain prediction."""
