"""Backfill events missed by live polling from the snapshot archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.operators.features import explode_features, flatten
from tremorline.operators.polls import SIGHTING_ORDER
from tremorline.operators.validation import faults, is_refused
from tremorline.plans.catalog.loading import create_scratch_table
from tremorline.plans.feed.extraction import FEATURE_KEY
from tremorline.schema import EVENT_COLUMNS
from tremorline.session import materialize, run_concurrently, create_scratch_dir
from tremorline.sources.archive import append_to_archive, read_archive
from tremorline.sources.datasets import load
from tremorline.sources.store import EventStore
from tremorline.sources.table import Table


def backfill(snapshots: DataFrame, table: EventStore, quarantine: Table) -> int:
    """Insert the first occurrence of each event missing from the table and return the number inserted.

    No age cutoff applies, and an event's insert time is its poll time. Features that fail conversion
    or validation are quarantined with a rejection reason. Writes to both tables are idempotent.
    """
    rejection_reason = F.when(F.coalesce("id", F.lit("")) == "", "no_id").when(
        is_refused(), "too_long"
    )
    validated = flatten(explode_features(snapshots)).withColumn(
        "reason", F.coalesce("reason", rejection_reason)
    )
    is_rejected = F.col("reason").isNotNull()
    features = materialize(
        validated.withColumn("feature", F.when(is_rejected, F.to_json("feature")))
    )

    rejected = features.filter(is_rejected).withColumn("faults", faults())
    quarantine.append_missing(
        rejected.select(*FEATURE_KEY, "polled_at", "reason", "faults", "feature"),
        FEATURE_KEY,
    )
    accepted = features.filter(~is_rejected).withColumn(
        "created_at", F.col("polled_at")
    )
    return table.insert_missing(accepted, SIGHTING_ORDER)


def feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the event table from archived polls and return the inserted events."""
    base_dir = create_scratch_dir(spark)
    existing_events = load(spark, data_dir, "earthquakes")
    table, _ = run_concurrently(
        spark,
        [
            lambda: create_scratch_table(existing_events),
            lambda: append_to_archive(
                load(spark, data_dir, "feed_snapshots"), f"{base_dir}/archive"
            ),
        ],
    )
    backfill(
        read_archive(spark, f"{base_dir}/archive"),
        table,
        Table(spark, f"{base_dir}/quarantine"),
    )
    return (
        table.read()
        .join(existing_events, "id", "left_anti")
        .select(*EVENT_COLUMNS, "created_at")
    )
