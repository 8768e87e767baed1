"""Data quality checks that return failing rows, and source data profiling."""
