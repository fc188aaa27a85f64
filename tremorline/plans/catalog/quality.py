"""Data quality reports for stored events: plausibility checks, location quality and product coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import (
    has_valid_depth,
    has_valid_magnitude,
    split_distinct_items,
    network_key,
)
from tremorline.functions.geo import has_valid_position
from tremorline.functions.numbers import finite_or_null
from tremorline.operators.quantiles import unpivot_finite_measures, median, rank_values
from tremorline.sources.datasets import load

LOCATION_MEASURES = ("nst", "gap", "dmin", "rms")


def find_rule_violations(events: DataFrame) -> DataFrame:
    """Return one row per event and violated rule. Rules check for missing, invalid and default values."""
    rules = {
        "magnitude": ~has_valid_magnitude(),
        "depth": ~has_valid_depth(),
        "position": ~has_valid_position(),
        "default_position": (F.col("longitude") == 0) & (F.col("latitude") == 0),
        "no_time": F.coalesce("timestamp", F.lit(0)) == 0,
        "future_time": F.col("timestamp") > F.unix_millis("created_at"),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return events.select("id", F.explode(violations).alias("rule"), "net").filter(
        F.col("rule").isNotNull()
    )


def compute_network_quality_metrics(events: DataFrame) -> DataFrame:
    """Compute total, reviewed and incomplete event counts and each location measure's exact median per network.

    An event is incomplete if any location measure is null or non-finite.
    """
    is_incomplete = F.greatest(
        *(
            finite_or_null(F.col(name).cast("double")).isNull()
            for name in LOCATION_MEASURES
        )
    )
    counts = events.groupBy(network_key()).agg(
        F.count("*").alias("events"),
        F.count_if(F.lower("status") == "reviewed").alias("reviewed"),
        F.count_if(is_incomplete).alias("incomplete"),
    )
    group_cols = ["net", "measure"]
    values = unpivot_finite_measures(
        events.withColumn("net", network_key()), ["net"], LOCATION_MEASURES
    )
    medians = (
        rank_values(values, group_cols)
        .groupBy(*group_cols)
        .agg(median().alias("median"))
    )
    median_cols = (
        F.max(F.when(F.col("measure") == name, F.col("median"))).alias(f"median_{name}")
        for name in LOCATION_MEASURES
    )
    return counts.join(medians.groupBy("net").agg(*median_cols), "net", "left")


def compute_product_coverage(events: DataFrame) -> DataFrame:
    """Compute the count and share of each network's events that list each data product."""
    # The types column has low cardinality, so pre-aggregating leaves far fewer strings to split.
    type_counts = events.groupBy(network_key(), "types").agg(
        F.count("*").alias("events")
    )
    by_product = type_counts.withColumn(
        "product", F.explode(split_distinct_items("types"))
    ).groupBy("net", "product")
    totals = type_counts.groupBy("net").agg(F.sum("events").alias("total"))
    coverage = by_product.agg(F.sum("events").alias("events")).join(totals, "net")
    return coverage.select(
        "net", "product", "events", (F.col("events") / F.col("total")).alias("share")
    )


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored events with implausible values that the dashboard would display as valid."""
    return find_rule_violations(load(spark, data_dir, "earthquakes"))


def network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location quality and review counts per network."""
    return compute_network_quality_metrics(load(spark, data_dir, "earthquakes"))


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which data products each network supplies."""
    return compute_product_coverage(load(spark, data_dir, "earthquakes"))
