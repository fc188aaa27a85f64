"""Simulation of consumer recovery after a graceful shutdown and after a crash."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tremorline.plans.catalog.loading import create_scratch_table
from tremorline.session import run_concurrently, create_scratch_dir
from tremorline.sources.datasets import load
from tremorline.sources.event_table import EventTable
from tremorline.sources.replay import Replay
from tremorline.sources.table import Batch
from tremorline.streaming.consumer import Consumer
from tremorline.streaming.runtime import CATCH_UP_INTERVAL


class RehearsedCrash(Exception):
    """Raised to inject a failure mid-batch, before the batch is committed to the checkpoint."""


@contextmanager
def surviving_rehearsed_crash() -> Iterator[None]:
    """Suppress streaming query failures caused by :class:`SimulatedCrash` and propagate all others."""
    try:
        yield
    except StreamingQueryException as exc:
        if RehearsedCrash.__name__ not in str(exc):
            raise


class _CrashingConsumer(Consumer):
    def insert(
        self, accepted: DataFrame, new_ids: DataFrame | None, batch: Batch
    ) -> int:
        super().insert(accepted, new_ids, batch)
        raise RehearsedCrash(f"Stopping after the write of batch {batch.number}")


def simulate_crash_recovery(
    spark: SparkSession, messages: Replay, table: EventTable, folder: str
) -> None:
    """Ingest across a graceful shutdown, a crash and an idle restart. The result matches an uninterrupted run."""

    def run_consumer(consumer_cls: type[Consumer] = Consumer) -> None:
        consumer_cls(spark, table, folder).start(
            messages.stream, CATCH_UP_INTERVAL
        ).awaitTermination()

    messages.deliver()
    run_consumer()

    messages.deliver()
    with surviving_rehearsed_crash():
        run_consumer(_CrashingConsumer)

    while messages.deliver():
        pass
    run_consumer()
    run_consumer()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a copy of the event table across a shutdown and a crash, and return its rows."""
    table, messages = run_concurrently(
        spark,
        [
            lambda: create_scratch_table(
                load(spark, data_dir, "earthquakes"), "msg_offset bigint"
            ),
            lambda: Replay(
                load(spark, data_dir, "quake_messages"), "msg_offset", slices=3
            ),
        ],
    )
    simulate_crash_recovery(spark, messages, table, create_scratch_dir(spark))
    return table.read().select(
        "id", "magnitude", "timestamp", "updated", "status", "msg_offset"
    )
