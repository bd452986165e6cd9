"""Data contracts and data quality reports on invalid or missing data."""
