"""Weather station jobs: coordinates, climates and per-station observations.

The number of stations grows with the data, and the observations may be heavily skewed towards one station. These jobs
therefore aggregate the observations to one row per station before joining.
"""
