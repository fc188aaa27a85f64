"""Base class for streaming jobs that incrementally maintain one output table from one input stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorline.session import (
    create_scratch_dir,
    get_shuffle_partitions,
    apply_sql_settings,
)
from tremorline.sources.files import Folder
from tremorline.sources.replay import Replay
from tremorline.sources.table import Batch, Table
from tremorline.streaming.runtime import (
    BATCH_INTERVAL_SECONDS,
    CATCH_UP_INTERVAL,
    start_foreach_batch,
)


class Monitor(ABC):
    """A streaming job that stores its output and checkpoint under ``folder`` and resumes from them on restart.

    By default, each transformed batch is appended exactly once. If ``key`` is set, the rows are
    upserted instead, and only the affected partitions are rewritten.
    """

    mode = "append"
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self._checkpoint = f"{folder}/checkpoint"
        self.output = Table(spark, f"{folder}/output", self.partition_by)

    def parallelism(self) -> int:
        """Return the first run's shuffle partition count, persisted so bucketing, like state, survives restarts."""
        if not self._folder.exists("parallelism"):
            self._folder.write_text(
                "parallelism",
                str(get_shuffle_partitions(apply_sql_settings(self._folder.spark))),
            )
        return int(self._folder.read_text("parallelism"))

    @abstractmethod
    def transform(self, stream: DataFrame, /) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write`."""

    def write(self, batch_df: DataFrame, batch: Batch, /) -> None:
        if self.key:
            self.output.upsert(batch_df, self.key, batch)
        else:
            self.output.append(batch_df, batch)

    def read(self) -> DataFrame:
        """Return the output as of the last committed batch."""
        return self.output.read().drop(*self.partition_by)

    def start(
        self, stream: DataFrame, interval: float | None = BATCH_INTERVAL_SECONDS
    ) -> StreamingQuery:
        return start_foreach_batch(
            self.transform(stream),
            self._write_once,
            self._checkpoint,
            interval,
            self.mode,
        )

    @classmethod
    def replay(cls, df: DataFrame, order_by: str, **options) -> DataFrame:
        """Replay ``df`` as a stream ordered by ``order_by``, restarting between batches, and return the output."""
        spark = df.sparkSession
        monitor = cls(spark, create_scratch_dir(spark), **options)
        Replay(df, order_by).run(
            lambda stream: monitor.start(stream, CATCH_UP_INTERVAL)
        )
        return monitor.read()

    def _write_once(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.output.has(batch):
            # This batch was already written, but it must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, batch)
