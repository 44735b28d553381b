"""Data quality checks for the reports and the manually maintained lookup tables."""
