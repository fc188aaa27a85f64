"""Lookups by time, magnitude and area, run individually or as a batch of saved searches in a single scan."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.numbers import finite_or_null
from tremorline.operators.search import (
    BoundingBox,
    in_bounding_box,
    in_magnitude_range,
    in_time_range,
    match_searches,
    filter_by_lookback,
)
from tremorline.plans.dashboard.panels import DEFAULT_LOOKBACK_HOURS, DISPLAY_FIELDS
from tremorline.sources.datasets import PERIOD_END, load

MONITORED_BOXES = {
    "plain": BoundingBox(-60, 10, -20, 45),
    "dateline": BoundingBox(170, -40, -170, 60),
}


def find_events_in_boxes(
    events: DataFrame, boxes: Mapping[str, BoundingBox]
) -> DataFrame:
    """Return one row per named ``box`` and event inside it, using a single scan filtered on all boxes."""
    predicates = {name: in_bounding_box(box) for name, box in boxes.items()}
    box_names = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )
    return events.filter(reduce(or_, predicates.values())).select(
        F.explode(box_names).alias("box"), *DISPLAY_FIELDS
    )


def summarize_search_matches(events: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the match count, maximum magnitude and latest matching event id for each saved search."""
    matches = match_searches(
        events.select("id", "timestamp", "magnitude", "longitude", "latitude"), searches
    )
    # Bitwise NOT reverses the sort order of all integers, whereas negation overflows on the minimum value.
    recency_key = F.when(
        F.isnotnull("timestamp"), F.struct(F.bitwise_not("timestamp"), "id")
    )
    match_stats = matches.groupBy("search_id").agg(
        F.count("*").alias("matches"),
        F.max(finite_or_null("magnitude")).alias("largest_magnitude"),
        F.min(recency_key)["id"].alias("latest_id"),
    )
    return (
        searches.select("search_id")
        .join(match_stats, "search_id", "left")
        .fillna({"matches": 0})
    )


def lookback_filter(
    spark: SparkSession,
    data_dir: str,
    hours: int = DEFAULT_LOOKBACK_HOURS,
    as_of: datetime = PERIOD_END,
) -> DataFrame:
    """Return the events inserted within the lookback window, regardless of event time."""
    return filter_by_lookback(
        load(spark, data_dir, "earthquakes"), hours, as_of
    ).select(*DISPLAY_FIELDS, "created_at")


def time_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 10, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 17, tzinfo=UTC),
) -> DataFrame:
    """Return the events with an event time from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (
        load(spark, data_dir, "earthquakes")
        .filter(in_time_range(start, end))
        .select(*DISPLAY_FIELDS)
    )


def magnitude_range_scan(
    spark: SparkSession, data_dir: str, lower: float = 4.0, upper: float = 6.0
) -> DataFrame:
    """Return the events with a magnitude from ``lower`` (inclusive) to ``upper`` (exclusive)."""
    return (
        load(spark, data_dir, "earthquakes")
        .filter(in_magnitude_range(lower, upper))
        .select(*DISPLAY_FIELDS)
    )


def bbox_scan(
    spark: SparkSession,
    data_dir: str,
    boxes: Mapping[str, BoundingBox] = MONITORED_BOXES,
) -> DataFrame:
    """Return the events inside each bounding box. Boxes may cross the antimeridian."""
    return find_events_in_boxes(load(spark, data_dir, "earthquakes"), boxes)


def saved_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches against the full table and summarize their matches."""
    return summarize_search_matches(
        load(spark, data_dir, "earthquakes"), load(spark, data_dir, "saved_searches")
    )
