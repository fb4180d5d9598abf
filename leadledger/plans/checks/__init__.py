"""Data quality checks that gate a refresh."""
