"""Producer that converts feed polls into keyed event messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorline.operators.features import explode_features, flatten
from tremorline.operators.messages import decode, encode
from tremorline.operators.polls import (
    count_outcomes,
    compute_next_cutoffs,
    compute_poll_cutoffs,
    with_outcomes,
)
from tremorline.schema import EVENT_COLUMNS
from tremorline.session import materialize, run_concurrently, create_scratch_dir
from tremorline.sources.datasets import load
from tremorline.sources.replay import Replay
from tremorline.sources.table import Batch, Table
from tremorline.sources.topic import FolderTopic, Topic
from tremorline.streaming.runtime import (
    CATCH_UP_INTERVAL,
    POLL_INTERVAL_SECONDS,
    start_foreach_batch,
)


class Producer:
    """Publishes the events in each poll that pass the age cutoff for its run.

    Failed polls and malformed features are counted and skipped. ``folder`` holds the checkpoint,
    per-run cutoffs and per-poll ``metrics``. With ``age_cutoff`` disabled, every occurrence of an event
    is published, so no late events are lost and deduplication is left to the consumer.
    """

    def __init__(
        self, spark: SparkSession, topic: Topic, folder: str, age_cutoff: bool = True
    ):
        self._topic = topic
        self._age_cutoff = age_cutoff
        self._checkpoint = f"{folder}/checkpoint"
        self._cutoffs = Table(spark, f"{folder}/cutoffs")
        self.metrics = Table(spark, f"{folder}/poll_metrics")

    def start(
        self, snapshots: DataFrame, interval: float | None = POLL_INTERVAL_SECONDS
    ) -> StreamingQuery:
        self._cutoffs.create("run_id bigint, cutoff_ms bigint")
        features = flatten(explode_features(snapshots, keep_empty_polls=True)).drop(
            "feature"
        )
        return start_foreach_batch(features, self.publish, self._checkpoint, interval)

    def publish(self, features: DataFrame, batch: Batch) -> None:
        features = materialize(features)
        prev_cutoffs = self._cutoffs.read()
        cutoffs = materialize(compute_poll_cutoffs(features, prev_cutoffs))
        if not self._age_cutoff:
            cutoffs = cutoffs.withColumn("cutoff_ms", F.lit(None).cast("bigint"))
        outcomes = with_outcomes(features, cutoffs)
        messages = encode(
            outcomes.filter(F.col("outcome") == "published"),
            "polled_at",
            "snapshot_id",
            "feature_index",
        )
        run_concurrently(
            features.sparkSession,
            [
                lambda: self._topic.publish(
                    messages, ["timestamp", "snapshot_id", "feature_index"], batch
                ),
                lambda: self.metrics.append(count_outcomes(outcomes), batch),
            ],
        )
        # Advance the cutoffs last so that a retried batch is filtered with the same values.
        next_cutoffs = (
            prev_cutoffs.unionByName(compute_next_cutoffs(features))
            .groupBy("run_id")
            .agg(F.max("cutoff_ms").alias("cutoff_ms"))
        )
        self._cutoffs.replace(next_cutoffs, batch=batch)


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored polls through the producer and return all published messages."""
    folder = create_scratch_dir(spark)
    topic = FolderTopic(spark, f"{folder}/topic")
    producer = Producer(spark, topic, f"{folder}/producer")
    Replay(load(spark, data_dir, "feed_snapshots"), "polled_at").run(
        lambda polls: producer.start(polls, CATCH_UP_INTERVAL)
    )
    return decode(topic.read()).select(
        "event_key", *EVENT_COLUMNS, F.col("kafka_timestamp").alias("published_at")
    )
