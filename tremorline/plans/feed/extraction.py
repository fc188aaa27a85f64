"""Extract events from archived polls and quarantine the features that cannot be converted."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.operators.features import (
    explode_features,
    flatten,
    sightings,
    get_feature_string,
)
from tremorline.operators.polls import passes_cutoff
from tremorline.schema import EVENT_COLUMNS
from tremorline.session import create_scratch_dir, repartition_if_small
from tremorline.sources.datasets import LAST_WEEK_START, load
from tremorline.sources.table import Table

FEATURE_KEY = ("snapshot_id", "feature_index")


def quarantine_rejected_features(snapshots: DataFrame, quarantine: Table) -> None:
    """Idempotently append unconvertible features to the quarantine table, with their JSON and rejection reason."""
    features = flatten(explode_features(snapshots))
    rejected = features.filter(F.col("reason").isNotNull()).select(
        *FEATURE_KEY,
        "polled_at",
        get_feature_string("id").alias("id"),
        "reason",
        F.to_json("feature").alias("feature"),
    )
    quarantine.append_missing(rejected, FEATURE_KEY)


def feature_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feature, including malformed ones, with its id if the id is a string."""
    features = explode_features(
        repartition_if_small(load(spark, data_dir, "feed_snapshots"))
    )
    return features.select(
        *FEATURE_KEY, "polled_at", get_feature_string("id").alias("id")
    )


def feature_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid features of every poll into typed event columns."""
    return sightings(
        repartition_if_small(load(spark, data_dir, "feed_snapshots"))
    ).select(*FEATURE_KEY, *EVENT_COLUMNS)


def coordinate_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each valid feature, zero-padding short arrays and preserving nulls."""
    return feature_flatten(spark, data_dir).select(
        *FEATURE_KEY, "longitude", "latitude", "depth"
    )


def stringify_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid feature's ``updated`` and ``tz`` as strings: empty when missing and ``"None"`` when null."""
    return feature_flatten(spark, data_dir).select(*FEATURE_KEY, "updated", "tz")


def fresh_filter(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Return the valid features whose event time is at or after a fixed cutoff."""
    recent_features = feature_flatten(spark, data_dir).filter(
        passes_cutoff(F.unix_millis(F.lit(cutoff)))
    )
    return recent_features.select(*FEATURE_KEY, "id", "timestamp", "magnitude")


def feature_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the features that the producer cannot convert and return them with their rejection reasons."""
    quarantine = Table(spark, f"{create_scratch_dir(spark)}/rejected_features")
    quarantine_rejected_features(
        repartition_if_small(load(spark, data_dir, "feed_snapshots")), quarantine
    )
    return quarantine.read().select(*FEATURE_KEY, "id", "reason")
