"""Backfill event time, magnitude category and depth category for events stored without them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions import time
from tremorline.operators.enrich import classify, add_audit_timestamps
from tremorline.session import create_scratch_dir, repartition_if_small
from tremorline.sources.datasets import PERIOD_END, load
from tremorline.sources.table import Table

UNKNOWN_LABEL = "Unknown"


def write_classified_events(
    events: DataFrame, table: Table, now: datetime | None = None
) -> None:
    """Overwrite the table with the events, keeping all columns and adding their categories and ``processed_at``."""
    table.replace(add_audit_timestamps(classify(events), now))


def event_classify(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_END
) -> DataFrame:
    """Write the stored events with their derived columns to a scratch table, and read those columns back."""
    table = Table(spark, f"{create_scratch_dir(spark)}/classified")
    write_classified_events(
        repartition_if_small(load(spark, data_dir, "earthquakes")), table, now
    )
    derived_columns = [
        "event_datetime",
        "magnitude_category",
        "depth_category",
        "processed_at",
    ]
    return table.read().select(
        "id", "magnitude", "depth", "created_at", *derived_columns
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time at millisecond and second precision, along with its UTC hour."""
    return load(spark, data_dir, "earthquakes").select(
        "id",
        time.event_time().alias("event_time"),
        time.event_second().alias("event_datetime"),
        time.event_hour().alias("hour"),
    )


def magnitude_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per magnitude category, labelling missing magnitudes as Unknown rather than Great."""
    classified = classify(load(spark, data_dir, "earthquakes"), unknown=UNKNOWN_LABEL)
    return classified.groupBy("magnitude_category").agg(F.count("*").alias("events"))


def depth_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per depth category, labelling missing depths as Unknown rather than Deep."""
    classified = classify(load(spark, data_dir, "earthquakes"), unknown=UNKNOWN_LABEL)
    return classified.groupBy("depth_category").agg(F.count("*").alias("events"))


def audit_timestamps(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_END
) -> DataFrame:
    """Return the Kafka, processing and insert timestamps that pending arrivals would get if written at ``now``."""
    timestamped_arrivals = add_audit_timestamps(
        load(spark, data_dir, "quake_arrivals"), now
    )
    return timestamped_arrivals.select(
        "arrival_id", "id", "kafka_timestamp", "processed_at", "created_at"
    )
