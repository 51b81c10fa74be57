"""Sync time-tracking and resource-planning data into Parquet tables, audit it and report on it."""

__version__ = "0.1.0"
