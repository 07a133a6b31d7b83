"""Data quality checks that apply to both weather observations and trips."""
