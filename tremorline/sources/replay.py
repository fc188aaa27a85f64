"""Replay stored rows in their original order, to backfill or test a streaming job."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from tremorline.session import create_scratch_dir, repartition_if_small
from tremorline.sources.files import Folder


def slice_index(df: DataFrame, order: str, slices: int) -> Column:
    """Return each row's slice index, based on approximate quantiles of ``order``. Equal values share a slice."""
    sort_key = (
        F.unix_micros(order)
        if df.schema[order].dataType == TimestampType()
        else F.col(order)
    )
    boundaries = df.agg(
        F.percentile_approx(
            sort_key, [index / slices for index in range(1, slices + 1)]
        )
    ).first()[0]
    return sum(
        ((sort_key > boundary).cast("int") for boundary in (boundaries or [])[:-1]),
        F.lit(0),
    )


class Replay:
    """A file stream that replays rows one slice at a time, ordered by a single column.

    A slice can span many files, so each micro-batch is read in parallel across the cluster.
    """

    def __init__(self, df: DataFrame, order: str, slices: int = 2):
        spark = df.sparkSession
        self._folder = Folder(spark, create_scratch_dir(spark))
        sliced_df = repartition_if_small(df).withColumn(
            "slice", slice_index(df, order, slices)
        )
        sliced_df.write.parquet(f"{self._folder.path}/waiting", partitionBy="slice")
        if not self._folder.exists("waiting/slice=0"):
            df.write.parquet(f"{self._folder.path}/waiting/slice=0")
        self._waiting = [
            index
            for index in range(slices)
            if self._folder.exists(f"waiting/slice={index}")
        ]
        self.stream = spark.readStream.schema(df.schema).parquet(
            f"{self._folder.path}/delivered-*"
        )

    def deliver(self) -> bool:
        """Publish the next slice to the stream. Return False if none remain."""
        if not self._waiting:
            return False
        index = self._waiting.pop(0)
        self._folder.rename(f"waiting/slice={index}", f"delivered-{index}")
        return True

    def run(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Run a query once per remaining slice. It must terminate when caught up and resume from its checkpoint."""
        while self.deliver():
            start_query(self.stream).awaitTermination()
