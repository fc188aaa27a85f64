"""Datasets for the monitoring dashboard, and lookups by time, magnitude and area."""
