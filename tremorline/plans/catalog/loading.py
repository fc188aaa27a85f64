"""Create, load and read the event table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.geo import has_valid_position
from tremorline.functions.numbers import finite_or_null
from tremorline.operators.search import in_magnitude_range
from tremorline.schema import EVENT_COLUMNS
from tremorline.session import create_scratch_dir
from tremorline.sources.datasets import LAST_WEEK_START, load
from tremorline.sources.event_table import EventTable


def initialize_event_table(
    spark: SparkSession, location: str, events: DataFrame | None = None
) -> EventTable:
    """Create the event table if it does not exist and insert any missing events. Idempotent."""
    table = EventTable(spark, location).create()
    if events is not None:
        table.load(events)
    return table


def create_scratch_table(events: DataFrame, *extra_columns: str) -> EventTable:
    """Copy the events into a scratch table that a job can modify without affecting the source."""
    spark = events.sparkSession
    table = EventTable(spark, f"{create_scratch_dir(spark)}/events").create(
        *extra_columns
    )
    table.load(events)
    return table


def summarize_partitions(events: DataFrame) -> DataFrame:
    """Return the event count, valid position count, and time and magnitude ranges per insert date."""
    return events.groupBy("created_date").agg(
        F.count("*").alias("events"),
        F.count_if(has_valid_position()).alias("located"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.min(finite_or_null("magnitude")).alias("min_magnitude"),
        F.max(finite_or_null("magnitude")).alias("max_magnitude"),
    )


def table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the table twice to exercise idempotency, then summarize each date partition."""
    location = f"{create_scratch_dir(spark)}/events"
    events = load(spark, data_dir, "earthquakes")
    initialize_event_table(spark, location, events)
    return summarize_partitions(initialize_event_table(spark, location, events).read())


def table_scan(
    spark: SparkSession, data_dir: str, created_from: datetime = LAST_WEEK_START
) -> DataFrame:
    """Load the table and read the events inserted since ``created_from``, using partition pruning."""
    table = create_scratch_table(load(spark, data_dir, "earthquakes"))
    return table.read(created_from).select(*EVENT_COLUMNS, "created_at", "created_date")


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table in clustered order and read the high-magnitude events, which clustering co-locates."""
    strong = (
        create_scratch_table(load(spark, data_dir, "earthquakes"))
        .read()
        .filter(in_magnitude_range(6.0, 10.0))
    )
    return strong.select(
        "id",
        "magnitude",
        "timestamp",
        "longitude",
        "latitude",
        "magnitude_category",
        "created_date",
    )
