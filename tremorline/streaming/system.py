"""End-to-end pipeline from feed polls through the topic and event table to the dashboard, under one directory."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tremorline.plans.catalog.loading import initialize_event_table
from tremorline.plans.dashboard.panels import LOOKBACK_HOURS, Dashboard
from tremorline.session import create_scratch_dir
from tremorline.sources.datasets import PERIOD_END, load
from tremorline.sources.replay import Replay
from tremorline.sources.topic import FolderTopic
from tremorline.streaming.consumer import Consumer
from tremorline.streaming.producer import Producer
from tremorline.streaming.runtime import CATCH_UP_INTERVAL


def run_pipeline(
    snapshots: DataFrame,
    folder: str,
    lookbacks: Sequence[int] = LOOKBACK_HOURS,
    as_of: datetime | None = None,
) -> Dashboard:
    """Initialize the event table, run the producer and consumer on the available data, and refresh the dashboard.

    Each stage reads the previous stage's output, and later runs resume from the checkpoints.
    Events are backdated to their poll time, so a delayed run produces the same panels as an on-time run.
    """
    spark = snapshots.sparkSession
    as_of = as_of or datetime.now(UTC)
    topic = FolderTopic(spark, f"{folder}/topic")
    table = initialize_event_table(spark, f"{folder}/events")
    Producer(spark, topic, f"{folder}/producer").start(
        snapshots, CATCH_UP_INTERVAL
    ).awaitTermination()
    Consumer(spark, table, f"{folder}/consumer").start(
        topic.read_stream(), CATCH_UP_INTERVAL, backdate=True
    ).awaitTermination()
    dashboard = Dashboard(spark, f"{folder}/panels")
    dashboard.refresh(
        table.read(as_of - timedelta(hours=max(lookbacks))), lookbacks, as_of
    )
    return dashboard


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Process the stored polls in two incremental pipeline runs and return the hourly panel for the last week."""
    folder = create_scratch_dir(spark)
    polls = Replay(load(spark, data_dir, "feed_snapshots"), "polled_at")
    while polls.deliver():
        dashboard = run_pipeline(polls.stream, folder, [max(LOOKBACK_HOURS)], as_of)
    return dashboard.read("hourly").select("hour", "events")
