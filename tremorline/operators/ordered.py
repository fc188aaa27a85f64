"""Skew-resistant window functions and row numbering that split large groups across tasks."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorline.session import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, 0)
# monotonically_increasing_id stores the row index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


class _PrefixScan(NamedTuple):
    """A window expression as a three-phase scan: aggregate each chunk, propagate across chunks, finalize each row."""

    summary: Column
    carry: Callable[[Column], Column]
    finish: Callable[[Column], Column]


class ChunkedWindow:
    """Like ``Window.partitionBy(*key).orderBy(*order)``, but each group is split into chunks.

    Chunks are range partitions, so they stay balanced under skew. Rows are sorted only within
    their chunk, and one summary row per group and chunk propagates state to the other chunks.
    Keys must not be null.
    """

    def __init__(self, key: Sequence[str], order: Sequence[str]):
        self._key, self._order = list(key), list(order)
        self._chunks = Window.partitionBy(*key)
        self._rows = Window.partitionBy(*key, "_chunk")

    def previous(self, value: Column) -> _PrefixScan:
        """Return a scan for the nearest preceding non-null value."""
        return self._nearest(value, F.max_by, F.asc)

    def following(self, value: Column) -> _PrefixScan:
        """Return a scan for the nearest following non-null value."""
        return self._nearest(value, F.min_by, F.desc)

    def running_sum(self, value: Column) -> _PrefixScan:
        """Return a scan for the cumulative sum of a non-null value, including the current row."""
        chunk_running_sum = F.sum(value).over(
            self._rows.orderBy(*self._order).rowsBetween(*_CUMULATIVE_FRAME)
        )
        return _PrefixScan(
            F.sum(value),
            lambda summary: F.sum(summary).over(
                self._chunks.orderBy("_chunk").rowsBetween(*_PRECEDING_FRAME)
            ),
            lambda carry: chunk_running_sum + F.coalesce(carry, F.lit(0)),
        )

    def group_sum(self, value: Column) -> _PrefixScan:
        """Return a scan for the sum of a value over the whole group."""
        return _PrefixScan(
            F.sum(value),
            lambda summary: F.sum(summary).over(self._chunks),
            lambda carry: carry,
        )

    def annotate(self, df: DataFrame, **columns: _PrefixScan) -> DataFrame:
        """Add the named columns. Range partitioning reads ``df`` an extra time, so materialize it if expensive."""
        chunk_key = [*self._key, "_chunk"]
        # Range boundaries are sampled, so materialize the partitioning before using it twice.
        partitioned = df.repartitionByRange(*self._key, *self._order)
        chunked = materialize(partitioned.withColumn("_chunk", F.spark_partition_id()))
        chunk_state = (
            chunked.groupBy(*chunk_key)
            .agg(*(scan.summary.alias(f"_{name}") for name, scan in columns.items()))
            .withColumns(
                {
                    f"_{name}": scan.carry(F.col(f"_{name}"))
                    for name, scan in columns.items()
                }
            )
        )
        output_columns = (
            scan.finish(F.col(f"_{name}")).alias(name) for name, scan in columns.items()
        )
        return chunked.join(chunk_state, chunk_key).select(*df.columns, *output_columns)

    def _nearest(
        self, value: Column, agg_fn: Callable, direction: Callable
    ) -> _PrefixScan:
        row_window = self._rows.orderBy(*map(direction, self._order)).rowsBetween(
            *_PRECEDING_FRAME
        )
        chunk_window = self._chunks.orderBy(direction("_chunk")).rowsBetween(
            *_PRECEDING_FRAME
        )
        return _PrefixScan(
            agg_fn(value, F.when(value.isNotNull(), F.struct(*self._order))),
            lambda summary: F.last(summary, ignorenulls=True).over(chunk_window),
            lambda carry: F.coalesce(
                F.last(value, ignorenulls=True).over(row_window), carry
            ),
        )


def assign_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number in the given order, and return the result with its row count.

    The rows are range-partitioned and materialized; only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), partition_id)
    return (
        indexed_df.withColumn(name, offset + F.col(name) % 2**_ROW_INDEX_BITS),
        offsets[-1],
    )
