"""Streaming jobs that consume the event message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import has_id, revision
from tremorline.operators.charts import hourly_series
from tremorline.operators.messages import decode, decode_identified, message_order
from tremorline.sources.datasets import load
from tremorline.sources.table import Batch
from tremorline.streaming.monitor import Monitor
from tremorline.streaming.runtime import deduplicate_stream


class MessageLog(Monitor):
    """Logs the event id, revision and payload size of every message, without filtering."""

    def transform(self, messages: DataFrame) -> DataFrame:
        decoded = decode(messages, F.octet_length("value").alias("value_bytes"))
        return decoded.select(
            "msg_offset", "event_key", "kafka_timestamp", "value_bytes", "id", "updated"
        )


class HourlyActivity(Monitor):
    """Maintains hourly event counts. Each event is counted once, using the event time in its first message."""

    mode = "update"

    def transform(self, messages: DataFrame) -> DataFrame:
        order_by = message_order(messages)
        events = (
            decode_identified(messages)
            .filter(has_id())
            .select("id", *order_by, "timestamp")
        )
        return deduplicate_stream(events, ["id"], order_by)

    def write(self, new_events: DataFrame, batch: Batch) -> None:
        counts = hourly_series(new_events)
        if self.output.exists():
            counts = (
                counts.unionByName(self.output.read())
                .groupBy("hour")
                .agg(F.sum("events").alias("events"))
            )
        self.output.replace(counts, batch=batch)


class LatestState(Monitor):
    """Maintains the latest revision and message count for each event, regardless of arrival order."""

    mode = "update"
    key = ("id",)
    partition_by = ("bucket",)

    def transform(self, messages: DataFrame) -> DataFrame:
        value_cols = [
            "msg_offset",
            "revision",
            "magnitude",
            "longitude",
            "latitude",
            "depth",
            "status",
        ]
        events = (
            decode_identified(messages)
            .filter(has_id())
            .withColumn("revision", revision(-1))
        )
        latest_revision = F.min(
            F.struct((-F.col("revision")).alias("age"), *value_cols)
        )
        event_states = events.groupBy("id").agg(
            F.count("*").alias("messages"), latest_revision.alias("newest")
        )
        bucket = F.pmod(F.xxhash64("id"), F.lit(self.parallelism())).alias("bucket")
        return event_states.select(
            "id", "messages", *(f"newest.{name}" for name in value_cols), bucket
        )


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the message log."""
    return MessageLog.replay(load(spark, data_dir, "quake_messages"), "msg_offset")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the hourly event counts."""
    return HourlyActivity.replay(load(spark, data_dir, "quake_messages"), "msg_offset")


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the latest revision of each event."""
    return LatestState.replay(load(spark, data_dir, "quake_messages"), "msg_offset")
