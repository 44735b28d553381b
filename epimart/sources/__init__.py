"""Readers for input tables, raw CSV files and the gzip stage."""
