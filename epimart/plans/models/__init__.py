"""Forecasting, clustering and estimation jobs."""
