"""Table maintenance: archive old events and compact small files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.session import (
    run_concurrently,
    create_scratch_dir,
    repartition_if_small,
)
from tremorline.sources.datasets import LAST_WEEK_START, load
from tremorline.sources.event_table import EventTable


def maintain(
    spark: SparkSession, live: EventTable, archive: EventTable, created_before: datetime
) -> None:
    """Move older events to the archive, then compact both tables. Safe to rerun after an interruption."""
    live.move_to(archive.create(), created_before)
    run_concurrently(spark, [live.compact, archive.compact])


def audit_storage_tiers(live: EventTable, archive: EventTable) -> DataFrame:
    """Compute counts and checksums per storage tier and insert date to detect lost or duplicated events."""
    hot = live.read().withColumn("tier", F.lit("live"))
    cold = archive.read().withColumn("tier", F.lit("archive"))
    all_events = hot.unionByName(cold)
    return all_events.groupBy("tier", "created_date").agg(
        F.count("*").alias("events"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(F.coalesce("sig", F.lit(0))).alias("sig_sum"),
    )


def archive_and_compact(
    spark: SparkSession, data_dir: str, created_before: datetime = LAST_WEEK_START
) -> DataFrame:
    """Build a live table with many small files, archive older events, then compact and audit both tiers."""
    base_dir = create_scratch_dir(spark)
    live = EventTable(spark, f"{base_dir}/live").create()
    archive = EventTable(spark, f"{base_dir}/archive")
    # Without clustering, every task writes a file to every date partition, which simulates frequent appends.
    live.load(
        repartition_if_small(load(spark, data_dir, "earthquakes")), clustered=False
    )
    maintain(spark, live, archive, created_before)
    return audit_storage_tiers(live, archive)
