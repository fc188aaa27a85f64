"""Earthquake monitoring on Spark: feed ingestion, an event catalog, dashboards and analytics."""

__version__ = "0.1.0"
