"""Encode and publish stored events as messages, and decode messages into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.operators.messages import decode, encode
from tremorline.schema import EVENT_COLUMNS
from tremorline.session import create_scratch_dir, repartition_if_small
from tremorline.sources.datasets import load
from tremorline.sources.topic import FolderTopic, Topic


def republish(events: DataFrame, topic: Topic) -> None:
    """Publish stored events in insertion order, so that a new consumer can replay the history."""
    topic.publish(encode(events, "created_at"), ["timestamp"])


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored table, then read back each message with its decoded event."""
    topic = FolderTopic(spark, f"{create_scratch_dir(spark)}/topic")
    republish(repartition_if_small(load(spark, data_dir, "earthquakes")), topic)
    replayed = decode(
        topic.read(), F.col("value").cast("string").alias("payload"), allow_nan=True
    )
    return replayed.select(
        "event_key",
        F.col("kafka_timestamp").alias("published_at"),
        "payload",
        *EVENT_COLUMNS,
    )


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending arrivals, including duplicates, then read back each message's offset and key."""
    topic = FolderTopic(spark, f"{create_scratch_dir(spark)}/topic")
    arrivals = repartition_if_small(load(spark, data_dir, "quake_arrivals"))
    topic.publish(encode(arrivals, "kafka_timestamp", "arrival_id"), ["arrival_id"])
    return decode(topic.read()).select(
        "msg_offset", "event_key", "id", "updated", "kafka_timestamp"
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole topic into one typed row per message, including malformed messages."""
    return decode(repartition_if_small(load(spark, data_dir, "quake_messages")))
