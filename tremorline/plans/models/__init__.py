"""Scoring and forecasting models fitted to the event catalogue."""
