"""Derive a change log by diffing consecutive, overlapping snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import has_id
from tremorline.operators.features import (
    explode_features,
    get_feature_number,
    get_feature_string,
)
from tremorline.operators.polls import (
    POLL_ORDER,
    is_first_row_of_poll,
    polling_run_window,
)
from tremorline.session import materialize, repartition_if_small
from tremorline.sources.datasets import load


def build_change_log(snapshots: DataFrame) -> DataFrame:
    """Return the events each poll added, revised or removed relative to the previous valid poll in its run.

    Each feature is emitted twice: as the new side of its own poll's diff and as the old side of the
    next poll's. A single aggregation by poll and id then computes all diffs.
    """
    valid_poll_rows = explode_features(snapshots, keep_empty_polls=True).filter(
        "has_list"
    )
    features = materialize(
        valid_poll_rows.select(
            "run_id",
            *POLL_ORDER,
            "feature_index",
            get_feature_string("id").alias("id"),
            get_feature_number("properties.updated", "bigint").alias("updated"),
        )
    )
    window = polling_run_window()
    polls = features.filter(is_first_row_of_poll()).select("run_id", *POLL_ORDER)
    next_polls = window.annotate(
        polls, next_id=window.following(F.col("snapshot_id"))
    ).select("snapshot_id", "next_id")

    diff_sides = (
        features.filter(has_id())
        .join(next_polls, "snapshot_id")
        .select(
            "id",
            "updated",
            "feature_index",
            F.posexplode(F.array("next_id", "snapshot_id")).alias("side", "poll"),
        )
    )
    old_index, new_index = (
        F.when(F.col("side") == side, F.col("feature_index")) for side in (0, 1)
    )
    old_updated = F.min_by("updated", old_index)
    new_updated = F.min_by("updated", new_index)
    change_type = (
        F.when(F.count(old_index) == 0, "added")
        .when(F.count(new_index) == 0, "removed")
        .when(~old_updated.eqNullSafe(new_updated), "revised")
    )
    diffs = diff_sides.groupBy(F.col("poll").alias("snapshot_id"), "id").agg(
        change_type.alias("change"),
        old_updated.alias("old_updated"),
        new_updated.alias("new_updated"),
    )
    return diffs.dropna(subset=["snapshot_id", "change"])


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change log for all stored polls."""
    return build_change_log(
        repartition_if_small(load(spark, data_dir, "feed_snapshots"))
    )
