"""Latency metrics per network: feed listing delay, ingest latency and review turnaround."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import has_id, network_key
from tremorline.functions.time import has_event_time, utc_date
from tremorline.operators.dedup import first_per_key
from tremorline.operators.features import sightings
from tremorline.operators.polls import SIGHTING_ORDER
from tremorline.operators.quantiles import percentile, rank_values
from tremorline.operators.reviews import pair_first_reports_with_reviews
from tremorline.session import materialize, repartition_if_small
from tremorline.sources.datasets import load


def compute_ingest_latency(events: DataFrame) -> DataFrame:
    """Compute the latency from event time to insert time per network and insert date."""
    delays = events.filter(has_event_time()).select(
        network_key(),
        utc_date("created_at").alias("created_date"),
        (F.unix_millis("created_at") - F.col("timestamp")).alias("value"),
    )
    return _compute_delay_percentiles(delays, ["net", "created_date"])


def compute_listing_delays(snapshots: DataFrame) -> DataFrame:
    """Compute the delay from event time to the first poll that lists the event with a timestamp, per network.

    The producer's age cutoff drops events whose delay exceeds the poll interval.
    """
    timestamped = sightings(snapshots).filter(
        has_id() & has_event_time() & (F.col("timestamp") != 0)
    )
    delay = F.unix_millis("polled_at") - F.col("timestamp")
    delays = first_per_key(timestamped, ["id"], SIGHTING_ORDER).select(
        network_key(), delay.alias("value")
    )
    return _compute_delay_percentiles(delays, ["net"])


def compute_review_delays(arrivals: DataFrame) -> DataFrame:
    """Compute the delay from first automatic report to review, and the ``waiting`` backlog, per network."""
    delay = F.unix_millis("review.kafka_timestamp") - F.unix_millis(
        "first.kafka_timestamp"
    )
    delays = materialize(
        pair_first_reports_with_reviews(arrivals).select(
            "first.net", delay.alias("value")
        )
    )
    backlog = delays.groupBy("net").agg(F.count_if(F.isnull("value")).alias("waiting"))
    return backlog.join(
        _compute_delay_percentiles(delays.dropna(), ["net"]), "net", "left"
    ).fillna(0, ["events", "early"])


def _compute_delay_percentiles(
    delays: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact percentiles of ``value`` in milliseconds. ``early`` counts negative delays (clock skew)."""
    return (
        rank_values(delays, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("events"),
            F.sum(F.when(F.col("value") < 0, F.col("copies")).otherwise(0)).alias(
                "early"
            ),
            *(percentile(percent).alias(f"p{percent}_ms") for percent in (50, 95, 99)),
            F.max("value").alias("max_ms"),
        )
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingest latency per network and day."""
    return compute_ingest_latency(load(spark, data_dir, "earthquakes"))


def feed_listing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each network's events take to first appear in a poll."""
    return compute_listing_delays(
        repartition_if_small(load(spark, data_dir, "feed_snapshots"))
    )


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each network's review turnaround time and backlog for automatic reports."""
    return compute_review_delays(load(spark, data_dir, "quake_arrivals"))
