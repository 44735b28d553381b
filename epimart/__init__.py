"""Turns daily case and vaccination feeds into dashboard tables with PySpark."""

__version__ = "0.1.0"
