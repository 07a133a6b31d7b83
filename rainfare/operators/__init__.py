"""Generic ``DataFrame`` transformations. They take column names and contain no weather- or ride-specific logic."""
