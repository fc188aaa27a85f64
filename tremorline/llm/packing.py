"""Best-fit packing of pieces into training sequences: pack each partition, then tree-merge the underfilled bins."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorline.llm.columns import unpack_row, pack_row
from tremorline.llm.tokens import plan_tokenization
from tremorline.operators.ordered import assign_row_numbers
from tremorline.session import materialize

NEARLY_FULL_RATIO = 0.99
FAN_IN = 32
# Row and byte thresholds for how much a task buffers before each packing pass.
ITEMS_PER_FIT = 100_000
BYTES_PER_PACKING_TASK = 8 * 2**20
# A bin id is the partition id followed by this many bits for the bin's index within the partition.
_LOCAL_INDEX_BITS = 33


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = 2048,
    nearly_full_ratio: float = NEARLY_FULL_RATIO,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding each row's ``sequence_id`` and its ``offset`` in that sequence.

    Each partition packs its own rows using best-fit decreasing. Bins filled to at least
    ``nearly_full_ratio`` of capacity are final, and their rows are never shuffled. The remaining bins
    are repacked as items, merging ``fan_in`` partitions at each level of a tree up to the root.

    Offsets are contiguous from 0. Every row, including duplicates, is assigned exactly once, and rows
    of equal length are packed in input order. A null length counts as 0, and a length outside 0 to
    ``capacity`` raises an error. Empty input returns no rows.
    """
    items = pieces.select(
        pack_row(), F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("size")
    )
    placements = items.mapInArrow(
        lambda batches: _pack_partition(batches, capacity),
        _placement_schema(pieces.schema),
    )
    return _merge_underfilled_bins(placements, capacity, nearly_full_ratio, fan_in)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Fuse ``tokenize_pieces`` and :func:`pack_best_fit` so token ids are serialized out of the Python worker only once."""
    texts, tokenize, schema = plan_tokenization(docs, tokenizer_path, capacity, end_id)

    def tokenize_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = (
            pa.record_batch({"row": batch.to_struct_array(), "size": batch["length"]})
            for batch in tokenize(batches)
        )
        return _pack_partition(items, capacity)

    return _merge_underfilled_bins(
        texts.mapInArrow(tokenize_and_pack, _placement_schema(schema)),
        capacity,
        NEARLY_FULL_RATIO,
        FAN_IN,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequence_cols = {
        "token_ids": F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ),
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
    }
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .withColumns(sequence_cols)
        .drop("pieces")
    )


def _placement_schema(row: StructType) -> StructType:
    return (
        StructType()
        .add("row", row.toNullable())
        .add("bin", "long")
        .add("offset", "long")
        .add("fill", "long")
    )


def _pack_partition(
    items: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Assign each ``row`` to a bin by its ``size``. Bins never span tasks, so a retry cannot affect another task's bins."""
    base_bin_id = TaskContext.get().partitionId() << _LOCAL_INDEX_BITS
    for rows in _gathered(items):
        bin_ids, offsets, fills = _best_fit_decreasing(
            rows["size"].to_numpy(), capacity
        )
        yield from pa.table(
            {
                "row": rows["row"],
                "bin": base_bin_id + bin_ids,
                "offset": offsets,
                "fill": fills,
            }
        ).to_batches()
        base_bin_id += len(rows)


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches into tables until the row or byte threshold is reached, because larger inputs pack more tightly."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= ITEMS_PER_FIT
            or sum(buffered.nbytes for buffered in buffer) >= BYTES_PER_PACKING_TASK
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_underfilled_bins(
    placements: DataFrame, capacity: int, nearly_full_ratio: float, fan_in: int
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    placements = materialize(placements)
    is_underfilled = F.col("fill") < nearly_full_ratio * capacity
    bins = (
        placements.filter(is_underfilled)
        .select("bin", "fill", F.shiftright("bin", _LOCAL_INDEX_BITS).alias("node"))
        .distinct()
    )
    moves = None
    num_nodes = placements.rdd.getNumPartitions()
    while moves is None or num_nodes > 1:
        merged = materialize(
            _merge_bins(bins.withColumn("node", F.expr(f"node div {fan_in}")), capacity)
        )
        moves = (
            merged.select("bin", "host", "shift")
            if moves is None
            else _compose_moves(moves, merged)
        )
        bins = merged.filter((F.col("bin") == F.col("host")) & is_underfilled).select(
            "bin", "fill", "node"
        )
        num_nodes = -(-num_nodes // fan_in)

    residual = placements.filter(is_underfilled).join(moves, "bin", "left")
    packed = placements.filter(~is_underfilled).unionByName(
        residual, allowMissingColumns=True
    )
    placement_cols = {
        "sequence_id": F.coalesce("host", "bin"),
        "offset": F.col("offset") + F.coalesce("shift", F.lit(0)),
    }
    return unpack_row(packed.withColumns(placement_cols), *placement_cols)


def _merge_bins(bins: DataFrame, capacity: int) -> DataFrame:
    """Merge each node's bins into destination (``host``) bins in a single best-fit pass, regardless of their number.

    Bins with equal fill are interchangeable, so the task that plans a node only needs a count per fill.
    """

    def plan_node(key: tuple[pa.Scalar], fill_ranges: pa.Table) -> pa.Table:
        runs = _best_fit_runs(
            zip(*(fill_ranges[name].to_pylist() for name in ("fill", "start", "stop"))),
            capacity,
        )
        return pa.Table.from_pylist([{"node": key[0].as_py(), **run} for run in runs])

    numbered, _ = assign_row_numbers(bins, ["node", "fill", "bin"], "place")
    fill_ranges = numbered.groupBy("node", "fill").agg(
        F.min("place").alias("start"), (F.max("place") + 1).alias("stop")
    )
    schema = (
        "node bigint, fill bigint, start bigint, stop bigint, slot bigint, each bigint"
    )
    runs = fill_ranges.groupBy("node").applyInArrow(plan_node, schema)
    planned = numbered.join(runs, ["node", "fill"]).filter(
        "place >= start AND place < stop"
    )
    slot_window = Window.partitionBy("node", "slot").orderBy(F.desc("fill"), "bin")
    return planned.withColumn("slot", F.expr("slot + (place - start) div each")).select(
        "node",
        "bin",
        F.first("bin").over(slot_window).alias("host"),
        (F.sum("fill").over(slot_window) - F.col("fill")).alias("shift"),
        F.sum("fill").over(Window.partitionBy("node", "slot")).alias("fill"),
    )


def _compose_moves(moves: DataFrame, merged: DataFrame) -> DataFrame:
    """Update each original bin's destination and offset shift after another merge level."""
    next_moves = merged.select(
        F.col("bin").alias("host"), F.struct("host", "shift").alias("next")
    )
    shift = F.col("shift") + F.coalesce("next.shift", F.lit(0))
    return (
        moves.join(next_moves, "host", "left")
        .select("bin", F.coalesce("next.host", "host"), shift)
        .toDF(*moves.columns)
    )


def _best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item), its offset in the bin, and the bin's fill."""
    if ((sizes < 0) | (sizes > capacity)).any():
        raise ValueError(f"Lengths must lie between 0 and {capacity}")
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_index = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


def _best_fit_runs(
    items: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[dict[str, int]]:
    """Run best-fit decreasing on run-length encoded items: a ``fill`` shared by row numbers ``start`` to ``stop``.

    Each output run assigns a range of rows to consecutive bins starting at ``slot``, with ``each`` items per bin.
    """
    items = sorted(items, reverse=True)
    open_bins = [(capacity, 0, sum(stop - start for _, start, stop in items))]
    for fill, start, stop in items:
        while start < stop:
            free_space, slot, num_bins = open_bins.pop(bisect_left(open_bins, (fill,)))
            per_bin = min(free_space // fill, stop - start) if fill else stop - start
            num_used = min(num_bins, (stop - start) // per_bin)
            yield {
                "fill": fill,
                "start": start,
                "stop": start + num_used * per_bin,
                "slot": slot,
                "each": per_bin,
            }
            start += num_used * per_bin
            if free_space > per_bin * fill:
                insort(open_bins, (free_space - per_bin * fill, slot, num_used))
            if num_bins > num_used:
                insort(open_bins, (free_space, slot + num_used, num_bins - num_used))
