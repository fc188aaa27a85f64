"""Dashboard metrics computed over the full table, without the row limit."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import network_key
from tremorline.functions.numbers import finite_or_null
from tremorline.functions.time import HOUR_MS
from tremorline.operators.charts import display_columns, histogram, hourly_series
from tremorline.operators.enrich import classify
from tremorline.plans.dashboard.panels import (
    LOOKBACK_HOURS,
    select_serving_columns,
    summarize_windows,
)
from tremorline.sources.datasets import PERIOD_END, load

ALL_TIME_LOOKBACK = 0


def build_category_cube(events: DataFrame) -> DataFrame:
    """Aggregate events by network, magnitude category and depth category, with all subtotals labelled ``*``.

    Pre-aggregates at the finest grain so that the cube's eightfold expansion applies to groups, not raw events.
    """
    dimensions = ["net", "magnitude_category", "depth_category"]
    grouped = classify(events).withColumn("net", network_key()).groupBy(*dimensions)
    counts = grouped.agg(
        F.count("*").alias("total"),
        F.count(finite_or_null("magnitude")).alias("rated"),
        F.sum(finite_or_null("magnitude")).alias("magnitude_sum"),
        F.count_if(F.col("tsunami") == 1).alias("tsunamis"),
    )
    subtotals = counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("total").alias("events"),
        (F.sum("total") - F.sum("rated")).alias("unrated"),
        F.sum("tsunamis").alias("tsunami_events"),
        F.try_divide(F.sum("magnitude_sum"), F.sum("rated")).alias("mean_magnitude"),
    )
    return subtotals.fillna("*", dimensions).select(
        "level", *subtotals.drop("level").columns
    )


def summary_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return the uncapped count and the mean and maximum magnitude per lookback. ``hours`` 0 means all time."""
    windows = {
        hours: F.col("created_at") >= as_of - timedelta(hours=hours)
        for hours in LOOKBACK_HOURS
    }
    return summarize_windows(
        load(spark, data_dir, "earthquakes"),
        {ALL_TIME_LOOKBACK: F.lit(True), **windows},
    )


def empty_window(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Flag whether each network has data in each lookback window, to detect networks that stopped reporting."""
    latest = (
        load(spark, data_dir, "earthquakes")
        .groupBy(network_key())
        .agg(F.max("created_at").alias("last_stored_at"))
    )
    windows = latest.withColumn("hours", F.explode(F.lit(list(LOOKBACK_HOURS))))
    window_start = F.timestamp_millis(
        F.unix_millis(F.lit(as_of)) - F.col("hours") * HOUR_MS
    )
    return windows.withColumn("has_data", F.col("last_stored_at") >= window_start)


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a magnitude histogram of all stored events, with about twenty bins."""
    return histogram(load(spark, data_dir, "earthquakes"), "magnitude")


def depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a depth histogram of all stored events, with about twenty bins."""
    return histogram(load(spark, data_dir, "earthquakes"), "depth")


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored events per hour of event time."""
    return hourly_series(load(spark, data_dir, "earthquakes"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all stored events by network, magnitude category and depth category, with all subtotals."""
    return build_category_cube(load(spark, data_dir, "earthquakes"))


def serving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all stored events onto the dashboard's serving columns."""
    return select_serving_columns(load(spark, data_dir, "earthquakes"))


def display_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all stored events for display in the latest-events list."""
    return load(spark, data_dir, "earthquakes").select(
        "id", "place", *display_columns()
    )
