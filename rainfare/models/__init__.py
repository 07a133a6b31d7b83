"""Model fitting and scoring. Row-level work runs in Spark; only fixed-size aggregates are collected to the driver."""
