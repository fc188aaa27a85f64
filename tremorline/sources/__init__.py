"""Data sources and sinks: feeds, topics, tables and databases."""
