"""Derived columns added to events during ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorline.functions.events import DEPTH_SCALE, MAGNITUDE_SCALE
from tremorline.functions.time import event_second


def classify(events: DataFrame, unknown: str | None = None) -> DataFrame:
    """Add ``event_datetime``, ``magnitude_category`` and ``depth_category``.

    A null or NaN magnitude or depth is classified as Great or Deep unless ``unknown`` gives a fallback category.
    """
    return events.withColumns(
        {
            "event_datetime": event_second(),
            "magnitude_category": MAGNITUDE_SCALE.classify("magnitude", unknown),
            "depth_category": DEPTH_SCALE.classify("depth", unknown),
        }
    )


def add_audit_timestamps(events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set ``processed_at`` to ``now`` (default: the current time), and ``created_at`` too if that column is missing."""
    processing_time = F.current_timestamp() if now is None else F.lit(now)
    timestamped = events.withColumn("processed_at", processing_time)
    return (
        timestamped
        if "created_at" in events.columns
        else timestamped.withColumn("created_at", processing_time)
    )


def enrich_events(events: DataFrame) -> DataFrame:
    """Add the category and audit timestamp columns unless they are already present."""
    classified = events if "magnitude_category" in events.columns else classify(events)
    return (
        classified
        if "processed_at" in events.columns
        else add_audit_timestamps(classified)
    )
