"""The producer's age cutoff, which determines the features published from overlapping polls.

Within a poller run, the first non-empty poll publishes all its events. Each later poll publishes
only events whose event time is at or after the time of the previous non-empty poll.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.operators.ordered import ChunkedWindow

POLL_ORDER = ("polled_at", "snapshot_id")
SIGHTING_ORDER = (*POLL_ORDER, "feature_index")


def polling_run_window() -> ChunkedWindow:
    """Return a window partitioned by run and ordered by poll."""
    return ChunkedWindow(["run_id"], POLL_ORDER)


def is_first_row_of_poll() -> Column:
    """Return a predicate matching exactly one row per poll in outer-exploded features, including empty polls."""
    return F.coalesce("feature_index", F.lit(0)) == 0


def passes_cutoff(cutoff_ms: Column) -> Column:
    """Return whether an event is at or after the cutoff. A null cutoff accepts all events, even null timestamps."""
    return cutoff_ms.isNull() | F.coalesce(
        F.col("timestamp") >= cutoff_ms, F.lit(False)
    )


def compute_next_cutoffs(features: DataFrame) -> DataFrame:
    """Return the ``cutoff_ms`` that each run will apply to its next poll."""
    non_empty_polls = features.filter(F.col("fetched") > 0)
    return non_empty_polls.groupBy("run_id").agg(
        F.max(F.unix_millis("polled_at")).alias("cutoff_ms")
    )


def compute_poll_cutoffs(
    features: DataFrame, previous_cutoffs: DataFrame | None = None
) -> DataFrame:
    """Return the effective ``cutoff_ms`` for each ``snapshot_id`` in outer-exploded features, including empty polls.

    ``previous_cutoffs`` supplies the state of runs that started in earlier batches.
    """
    window = polling_run_window()
    polls = features.filter(is_first_row_of_poll()).select(
        "run_id", *POLL_ORDER, "fetched"
    )
    polled_ms = F.when(F.col("fetched") > 0, F.unix_millis("polled_at"))
    cutoffs = window.annotate(polls, cutoff_ms=window.previous(polled_ms))
    if previous_cutoffs is not None:
        fallback_cutoffs = previous_cutoffs.withColumnRenamed("cutoff_ms", "carried_ms")
        cutoffs = cutoffs.join(fallback_cutoffs, "run_id", "left").withColumn(
            "cutoff_ms", F.coalesce("cutoff_ms", "carried_ms")
        )
    return cutoffs.select("snapshot_id", "cutoff_ms")


def with_outcomes(features: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the poll's ``cutoff_ms`` and an ``outcome`` (rejected, dropped or published) to flattened features."""
    outcome = (
        F.when(F.col("feature_index").isNull(), None)
        .when(F.col("reason").isNotNull(), "rejected")
        .when(passes_cutoff(F.col("cutoff_ms")), "published")
        .otherwise("dropped")
    )
    return features.join(cutoffs, "snapshot_id").withColumn("outcome", outcome)


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one row per poll with its cutoff, the number of features fetched and a count per outcome."""
    counts = (
        F.count_if(F.col("outcome") == name).alias(name)
        for name in ("rejected", "dropped", "published")
    )
    return outcomes.groupBy("snapshot_id", "run_id", "cutoff_ms", "fetched").agg(
        *counts
    )
