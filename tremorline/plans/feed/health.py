"""Feed health metrics: poll status, outages and the effect of the age cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import has_id
from tremorline.operators.features import (
    explode_features,
    flatten,
    get_feature_number,
    parse_snapshots,
)
from tremorline.operators.polls import (
    POLL_ORDER,
    count_outcomes,
    compute_poll_cutoffs,
    polling_run_window,
    with_outcomes,
)
from tremorline.session import materialize, create_scratch_dir, repartition_if_small
from tremorline.sources.archive import append_to_archive, read_archive
from tremorline.sources.datasets import load


def classify_polls(snapshots: DataFrame) -> DataFrame:
    """Return each poll's body size, ``state`` (failed, malformed, empty or ok) and feature count."""
    with_body_size = snapshots.withColumn(
        "body_bytes", F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint")
    )
    state = (
        F.when(F.col("body_bytes") == 0, "failed")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("fetched") == 0, "empty")
        .otherwise("ok")
    )
    return parse_snapshots(with_body_size).select(
        "snapshot_id",
        "polled_at",
        "body_bytes",
        state.alias("state"),
        F.col("fetched").alias("features"),
    )


def detect_outages(snapshots: DataFrame) -> DataFrame:
    """Return one row per outage, with its start and recovery times.

    An outage is a sequence of consecutive polls in a run that returned no features array.
    Failed polls are grouped into outages by the next successful poll.
    """
    polls = materialize(
        parse_snapshots(snapshots).select(
            "run_id", *POLL_ORDER, F.isnull("features").alias("failed")
        )
    )
    window = polling_run_window()
    with_recovery = window.annotate(
        polls,
        recovery=window.following(F.when(~F.col("failed"), F.struct(*POLL_ORDER))),
    )
    outages = with_recovery.filter("failed").groupBy("run_id", "recovery")
    return outages.agg(
        F.min(F.struct(*POLL_ORDER)).alias("first"),
        F.max("polled_at").alias("last"),
        F.count("*").alias("polls"),
    ).select(
        F.col("first.snapshot_id").alias("first_snapshot_id"),
        "run_id",
        F.col("first.polled_at").alias("started_at"),
        F.col("last").alias("last_failed_at"),
        F.col("polls").alias("failed_polls"),
        F.col("recovery.polled_at").alias("recovered_at"),
    )


def classify_features(snapshots: DataFrame) -> DataFrame:
    """Return each feature's id, event time, reported magnitude, cutoff and producer outcome."""
    features = flatten(explode_features(snapshots, keep_empty_polls=True)).select(
        "run_id",
        *POLL_ORDER,
        "fetched",
        "feature_index",
        "reason",
        "id",
        "timestamp",
        get_feature_number("properties.mag", "double").alias("reported_magnitude"),
    )
    features = materialize(features)
    return with_outcomes(features, compute_poll_cutoffs(features))


def find_events_lost_to_cutoff(snapshots: DataFrame) -> DataFrame:
    """Return the events that appeared in the feed but were dropped by the age cutoff in every run."""
    valid_features = classify_features(snapshots).filter(
        F.col("outcome").isin("published", "dropped") & has_id()
    )
    per_event = valid_features.groupBy("id").agg(
        F.count("*").alias("sightings"),
        F.min("polled_at").alias("first_seen_at"),
        F.max("polled_at").alias("last_seen_at"),
        F.max("reported_magnitude").alias("max_magnitude"),
        F.every(F.col("outcome") == "dropped").alias("lost"),
    )
    return per_event.filter("lost").drop("lost")


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the polls, then read the archive and return each poll's state and feature count."""
    archive_path = f"{create_scratch_dir(spark)}/archive"
    append_to_archive(load(spark, data_dir, "feed_snapshots"), archive_path)
    return classify_polls(read_archive(spark, archive_path))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which polling got no usable response from the feed."""
    return detect_outages(repartition_if_small(load(spark, data_dir, "feed_snapshots")))


def poll_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's cutoff and its counts of fetched, rejected, dropped and published features."""
    return count_outcomes(
        classify_features(repartition_if_small(load(spark, data_dir, "feed_snapshots")))
    )


def poll_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff applied to each feature and its outcome: rejected, dropped or published."""
    classified = classify_features(
        repartition_if_small(load(spark, data_dir, "feed_snapshots"))
    )
    return classified.filter(F.col("outcome").isNotNull()).select(
        "snapshot_id", "feature_index", "cutoff_ms", "outcome"
    )


def cutoff_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that live polling never published because of the age cutoff."""
    return find_events_lost_to_cutoff(
        repartition_if_small(load(spark, data_dir, "feed_snapshots"))
    )
