"""Batch jobs and reports, organized by subject.

Each module defines DataFrame transformations, followed by query entry points that take
``(spark, data_dir)`` and apply them to the tables in a data directory.
"""
