"""Streaming jobs that consume feed snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.functions.events import has_id
from tremorline.operators.features import sightings
from tremorline.operators.polls import SIGHTING_ORDER
from tremorline.plans.feed.health import classify_polls
from tremorline.sources.datasets import load
from tremorline.streaming.monitor import Monitor
from tremorline.streaming.runtime import deduplicate_stream


class PollLog(Monitor):
    """Logs the status and size of each incoming poll."""

    def transform(self, snapshots: DataFrame) -> DataFrame:
        return classify_polls(snapshots)


class PollCapture(Monitor):
    """Stores each raw poll unchanged. Polls from a live feed include the ``failure`` and ``error`` columns."""

    def transform(self, snapshots: DataFrame) -> DataFrame:
        return snapshots


class FirstSightings(Monitor):
    """Deduplicates events across overlapping polls. Unlike the age cutoff, this never drops late events."""

    mode = "update"

    def transform(self, snapshots: DataFrame) -> DataFrame:
        events = sightings(snapshots).filter(has_id())
        projected = events.select(
            "id",
            "snapshot_id",
            "polled_at",
            "feature_index",
            "magnitude",
            "place",
            "timestamp",
        )
        return deduplicate_stream(projected, ["id"], SIGHTING_ORDER).drop(
            "feature_index"
        )


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored polls and return the poll log."""
    return PollLog.replay(load(spark, data_dir, "feed_snapshots"), "polled_at")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored polls and return the first occurrence of each event."""
    return FirstSightings.replay(load(spark, data_dir, "feed_snapshots"), "polled_at")
