"""Catalogue statistics and relationships between events."""
