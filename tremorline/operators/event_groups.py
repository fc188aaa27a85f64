"""Spatiotemporal neighbour searches over events, without comparing all pairs or shuffling any pairs.

An earthquake swarm can put a third of a catalogue within range of each other, which makes a join on
nearby cells quadratic. Instead, probes (the query events) are sorted by location and time and
partitioned into tiles of equal row count, and each event is replicated to the tiles within its range.
Each task holds one tile and streams its events in chunks. It indexes them in a tree with groups of 4,
16 and so on, and descends into a group only when its bounds cannot decide the result for all members.
Results are exact: no event that could affect them is pruned.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorline.functions.events import MAGNITUDE_RANGE, has_valid_magnitude
from tremorline.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    to_cartesian,
    arc_to_chord,
    has_valid_position,
)
from tremorline.functions.numbers import INFINITY, truncating_div
from tremorline.functions.time import has_event_time
from tremorline.functions.zorder import z_order
from tremorline.operators.grid import (
    bounding_box_aggregates,
    cube,
    explode_nearby_cells,
)
from tremorline.operators.joins import JoinLookup
from tremorline.operators.nested_boxes import (
    BinFunction,
    MomentFunction,
    PairBounds,
    BoundsFunction,
    accumulate_predecessor_counts,
    update_min_cost_matches,
    kd_tree_order,
    encode_sparse_counts,
    to_point_array,
    aggregate_matches_by_lag,
)
from tremorline.operators.ordered import assign_row_numbers
from tremorline.session import materialize, apply_sql_settings

FAN_OUT = 4
# Limits on what a task holds in memory. Tiles are smaller when each probe stores a count per bin.
PROBES_PER_TILE = 2**16
COUNTS_PER_TILE = 2**25
EVENTS_PER_CHUNK = 2**17
STRONGEST_FIRST = (
    ("magnitude", "descending"),
    ("timestamp", "ascending"),
    ("id", "ascending"),
)
_POINT_COLUMNS = ("id", "timestamp", "magnitude", *AXES)
_CUBE_SIDE_KM = 256.0
_Z_ORDER_LEVELS = math.ceil(math.log2(2 * EARTH_RADIUS_KM / _CUBE_SIDE_KM))
# Each pass of the best-match search multiplies the per-tile candidate limit by this factor.
_PASS_GROWTH_FACTOR = 8
_SAMPLES_PER_TILE = 256

_SearchFn = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]]


def located_events(
    events: DataFrame, min_magnitude: float = MAGNITUDE_RANGE[0]
) -> DataFrame:
    """Return the events with a valid time, position and magnitude as Cartesian points."""
    valid_events = events.filter(
        has_event_time() & has_valid_position() & has_valid_magnitude(min_magnitude)
    )
    return valid_events.withColumns(to_cartesian()).select(*_POINT_COLUMNS)


class EventGroups:
    """Neighbour searches over :func:`located_events`. Probes need the columns of ``events`` and may have more."""

    def __init__(self, events: DataFrame):
        self.events = events.select(*_POINT_COLUMNS)
        parallelism = apply_sql_settings(
            events.sparkSession
        ).sparkContext.defaultParallelism
        self._least_tiles = max(
            parallelism, math.ceil(self.events.count() / EVENTS_PER_CHUNK)
        )

    def best_match(
        self,
        probes: DataFrame,
        reach_km: Callable[[Column], Column],
        window_ms: Callable[[Column], Column],
        cost_fn: BoundsFunction,
        tie_breakers: Sequence[tuple[str, str]] = (("id", "ascending"),),
        least_cost: Callable[[Column, Column, Column], Column] = lambda *_: F.lit(
            -INFINITY
        ),
    ) -> DataFrame:
        """Find each probe's lowest-cost earlier event, adding a ``matched`` flag and the ``match_id``.

        ``cost_fn`` returns a lower bound on the cost within a group, or infinity if no member can match, and
        is exact for a single event. ``reach_km`` and ``window_ms`` map an event's magnitude to the maximum
        distance and lag of a match. Equal costs are resolved by ``tie_breakers``. The result is materialized.

        ``least_cost`` gives a lower bound on the cost from a magnitude, a minimum lag and a minimum distance.
        A swarm fills many tiles within one window, so each tile receives only the earlier events with the lowest
        bounds. Probes for which a pruned event could still be the best match are searched again, using fewer
        tiles with more events each.
        """

        def lower_bound_for_box(box: Column) -> Column:
            lag = box["min_timestamp"] - F.col("timestamp")
            return F.when(
                lag > 0, least_cost(F.col("magnitude"), lag, _distance_to_box(box))
            ).otherwise(-INFINITY)

        min_part_bound = F.array_min(F.transform("parts", lower_bound_for_box))
        lower_bound = F.when(
            F.col("is_whole"), lower_bound_for_box(F.col("box"))
        ).otherwise(min_part_bound)
        search = _make_min_cost_search(cost_fn, tie_breakers)
        lags_ms = (1, window_ms(F.col("magnitude")))
        added_schema = (
            StructType()
            .add("matched", "boolean")
            .add("match_id", self.events.schema["id"].dataType)
        )
        added_schema = added_schema.add("_cost", "double")
        has_no_cutoff = F.col("_ceiling").isNull()
        is_resolved = has_no_cutoff | (F.col("_cost") <= F.col("_ceiling"))
        results = []
        min_tiles = self._least_tiles
        candidate_limit = PROBES_PER_TILE // 2
        while not results or not probes.isEmpty():
            tiled_probes, num_tiles = _assign_tiles(probes, min_tiles, PROBES_PER_TILE)
            candidates = _replicate_to_tiles(
                self.events, tiled_probes, reach_km, lags_ms
            ).withColumn("_bound", lower_bound)
            cutoffs = JoinLookup(
                _estimate_cost_cutoffs(candidates, candidate_limit), ["tile"]
            )
            tile_events = cutoffs.join(candidates, "left").filter(
                has_no_cutoff | (F.col("_bound") <= F.col("_ceiling"))
            )
            tile_probes = cutoffs.join(tiled_probes, "left").select(
                *probes.columns, "_ceiling", "tile"
            )
            matches = materialize(
                _run_tile_search(
                    tile_probes,
                    tile_events.select(*_POINT_COLUMNS, "tile"),
                    num_tiles,
                    search,
                    added_schema,
                )
            )
            results.append(matches.filter(is_resolved).drop("_ceiling", "_cost"))
            probes = matches.filter(~is_resolved).select(*probes.columns)
            min_tiles = math.ceil(min_tiles / _PASS_GROWTH_FACTOR)
            candidate_limit = candidate_limit * _PASS_GROWTH_FACTOR
        return reduce(lambda acc, df: acc.union(df), results)

    def cover(
        self,
        probes: DataFrame,
        reach_km: float,
        may_match: BoundsFunction,
        can_aggregate: BoundsFunction,
        lags_ms: Sequence[float] = (-INFINITY, INFINITY),
        mean_of: MomentFunction | None = None,
    ) -> DataFrame:
        """Aggregate each probe's matching events within ``reach_km`` into a few disjoint groups.

        Each row has the group's number of ``events``, its ``strongest`` member, which sorts by descending
        magnitude, then time, then id, and the ``total`` of the value that ``mean_of`` averages. ``may_match``
        is false when no member of a group matches, and is exact for a single event. ``can_aggregate`` is true
        when all members match and the caller does not need them individually. The first and last values of
        ``lags_ms`` bound the lag of a match, and the values in between are bin edges that no group crosses.
        """
        fan_out = FAN_OUT
        max_chord = arc_to_chord(reach_km)
        lag_edges = np.array(lags_ms[1:-1])
        strongest_columns = ["timestamp", "id", "magnitude"]

        def is_candidate(bounds: PairBounds) -> np.ndarray:
            return may_match(bounds) & (bounds.min_chord <= max_chord)

        def is_resolved(bounds: PairBounds) -> np.ndarray:
            in_same_lag_bin = np.digitize(bounds.min_lag_ms, lag_edges) == np.digitize(
                bounds.max_lag_ms, lag_edges
            )
            return (
                can_aggregate(bounds)
                & in_same_lag_bin
                & (bounds.max_chord <= max_chord)
            )

        def search(tile: pa.Table, chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
            for chunk in chunks:
                events = chunk.sort_by(list(STRONGEST_FIRST), null_placement="at_start")
                points = to_point_array(tile), to_point_array(events)
                probe_indices, strongest_indices, counts, totals = (
                    aggregate_matches_by_lag(
                        *points, fan_out, is_candidate, is_resolved, lag_edges, mean_of
                    )
                )
                if len(probe_indices):
                    strongest = (
                        events.select(strongest_columns)
                        .take(strongest_indices)
                        .to_struct_array()
                    )
                    column_names = [*tile.column_names, "strongest", "events", "total"]
                    yield pa.table(
                        [*tile.take(probe_indices).columns, strongest, counts, totals],
                        column_names,
                    )

        added_schema = StructType().add(
            "strongest", self.events.select(strongest_columns).schema
        )
        added_schema = added_schema.add("events", "long").add("total", "double")
        groups = self._by_tile(
            probes,
            self.events,
            lambda _: F.lit(reach_km),
            lags_ms,
            search,
            added_schema,
        )
        return groups.withColumn(
            "strongest",
            F.struct((-F.col("strongest.magnitude")).alias("rank"), "strongest.*"),
        )

    def count_predecessors(
        self,
        probes: DataFrame,
        reach_km: float,
        window_ms: int,
        bin_fn: BinFunction,
        bins: int,
    ) -> DataFrame:
        """Count each probe's earlier events within range, as ``bins`` and ``counts`` for ``decode_sparse_counts``."""
        max_chord = arc_to_chord(reach_km)

        def search(tile: pa.Table, chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
            tile, counts = tile.take(kd_tree_order(to_point_array(tile))), np.zeros(
                (len(tile), bins), np.uint32
            )
            for chunk in chunks:
                accumulate_predecessor_counts(
                    counts,
                    to_point_array(tile),
                    to_point_array(chunk),
                    max_chord,
                    window_ms,
                    bin_fn,
                )
            for name, values in encode_sparse_counts(counts).items():
                tile = tile.append_column(name, values)
            yield tile

        events = self.events.drop("id")
        added_schema = StructType().add("bins", "binary").add("counts", "binary")
        return self._by_tile(
            probes,
            events,
            lambda _: F.lit(reach_km),
            (1, window_ms),
            search,
            added_schema,
            bins,
        )

    def _by_tile(
        self,
        probes: DataFrame,
        events: DataFrame,
        reach_km: Callable[[Column], Column],
        lags_ms: Sequence[Column | float],
        search: _SearchFn,
        added_schema: StructType,
        bins: int = 1,
    ) -> DataFrame:
        """Run ``search`` on each tile of probes and the events in its range, appending the ``added_schema`` columns."""
        tiled_probes, num_tiles = _assign_tiles(
            probes, self._least_tiles, min(PROBES_PER_TILE, COUNTS_PER_TILE // bins)
        )
        tile_events = _replicate_to_tiles(
            events, tiled_probes, reach_km, lags_ms
        ).select(*events.columns, "tile")
        return _run_tile_search(
            tiled_probes.select(*probes.columns, "tile"),
            tile_events,
            num_tiles,
            search,
            added_schema,
        )


def _assign_tiles(
    probes: DataFrame, min_tiles: int, max_tile_size: int
) -> tuple[DataFrame, int]:
    """Return the probes with their ``tile`` and their cube's Z-order index (``curve``), and the number of tiles."""
    grid_coords = {
        f"_{axis}": F.floor((F.col(axis) + EARTH_RADIUS_KM) / _CUBE_SIDE_KM)
        for axis in AXES
    }
    z_index = z_order(_Z_ORDER_LEVELS, **dict.fromkeys(grid_coords, 1)).alias("curve")
    keyed = probes.withColumns(grid_coords).select(*probes.columns, z_index)
    numbered, num_probes = assign_row_numbers(
        keyed, ["curve", "timestamp", "id"], "place"
    )
    tile_size = min(num_probes // min_tiles + 1, max_tile_size)
    return (
        numbered.withColumn("tile", truncating_div("place", tile_size).cast("int")),
        num_probes // tile_size + 1,
    )


def _replicate_to_tiles(
    events: DataFrame,
    tiled_probes: DataFrame,
    reach_km: Callable[[Column], Column],
    lags_ms: Sequence[Column | float],
) -> DataFrame:
    """Return one row per event and ``tile`` in range, with the tile's bounding ``box`` and its ``parts`` in range."""

    def is_in_range(box: Column) -> Column:
        # Both checks are conservative: a chord is shorter than its arc, and 1 ms of slack covers window rounding.
        within_distance = _distance_to_box(box) <= F.col("reach_km")
        within_max_lag = (
            box["min_timestamp"] - F.col("timestamp") <= F.col("window_ms") + 1
        )
        meets_min_lag = box["max_timestamp"] - F.col("timestamp") >= lags_ms[0]
        return meets_min_lag & within_max_lag & within_distance

    boxes = JoinLookup(
        _bounding_boxes_by_cube(tiled_probes, reach_km(F.lit(MAGNITUDE_RANGE[1]))),
        ["cube"],
    )
    range_columns = {
        "cube": cube(_CUBE_SIDE_KM),
        "reach_km": reach_km(F.col("magnitude")),
        "window_ms": F.lit(lags_ms[-1]),
    }
    # The predicate on the parts is interpreted, so evaluate the code-generated one on the whole box first.
    joined = boxes.join(events.withColumns(range_columns)).withColumn(
        "is_whole", F.size("parts") == 1
    )
    candidates = joined.filter(
        is_in_range(F.col("box")) & (F.col("is_whole") | F.exists("parts", is_in_range))
    )
    return candidates.withColumn("parts", F.filter("parts", is_in_range))


def _distance_to_box(box: Column) -> Column:
    """Return the Euclidean distance from the row's point to the nearest point of a bounding box."""
    deltas = (
        F.greatest(
            box[f"min_{axis}"] - F.col(axis), F.col(axis) - box[f"max_{axis}"], F.lit(0)
        )
        for axis in AXES
    )
    return F.sqrt(sum(delta**2 for delta in deltas))


def _estimate_cost_cutoffs(candidates: DataFrame, candidate_limit: int) -> DataFrame:
    """Estimate a cost cutoff (``_ceiling``) that keeps about ``candidate_limit`` finite bounds per oversized ``tile``.

    Sampling is safe because the cutoff only affects which pass resolves a probe, not its result.
    """
    sample_interval = math.ceil(candidate_limit / _SAMPLES_PER_TILE)
    sampled = candidates.filter(
        (F.xxhash64("id", "timestamp") % sample_interval == 0)
        & (F.col("_bound") > -INFINITY)
    )
    row_number = F.row_number().over(Window.partitionBy("tile").orderBy("_bound"))
    ranked = sampled.select(
        "tile", F.col("_bound").alias("_ceiling"), row_number.alias("place")
    )
    return ranked.filter(F.col("place") == candidate_limit // sample_interval).drop(
        "place"
    )


def _run_tile_search(
    probes: DataFrame,
    events: DataFrame,
    num_tiles: int,
    search: _SearchFn,
    added_schema: StructType,
) -> DataFrame:
    """Co-partition probes and events by ``tile``, one partition per tile, and run ``search`` on each."""
    combined = probes.withColumn("is_event", F.lit(False)).unionByName(
        events.withColumn("is_event", F.lit(True)), allowMissingColumns=True
    )
    partitioned = (
        combined.repartitionById(num_tiles, F.col("tile"))
        .sortWithinPartitions("is_event")
        .drop("tile")
    )
    return partitioned.mapInArrow(
        _make_chunked_task(search),
        StructType([*probes.drop("tile").schema, *added_schema]).toNullable(),
    )


def _make_min_cost_search(
    cost_fn: BoundsFunction, tie_breakers: Sequence[tuple[str, str]]
) -> _SearchFn:
    """Build a search that adds ``matched``, ``match_id`` and ``_cost``, carrying the best matches across chunks."""
    fan_out = FAN_OUT

    def search(tile: pa.Table, chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        events = tile.slice(0, 0)
        best_costs = np.full(len(tile), np.inf)
        best_indices = np.zeros(len(tile), int)
        for chunk in chunks:
            unique_indices, inverse = np.unique(
                best_indices[best_costs < np.inf], return_inverse=True
            )
            events = pa.concat_tables([events.take(unique_indices), chunk])
            order = pc.sort_indices(
                events, list(tie_breakers), null_placement="at_start"
            )
            events, best_indices = events.take(order), np.full(len(tile), len(events))
            best_indices[best_costs < np.inf] = np.argsort(order.to_numpy())[inverse]
            update_min_cost_matches(
                to_point_array(tile),
                to_point_array(events),
                fan_out,
                cost_fn,
                best_costs,
                best_indices,
            )
        match_ids = events["id"].take(pa.array(best_indices, mask=best_costs == np.inf))
        column_names = [*tile.column_names, "matched", "match_id", "_cost"]
        yield pa.table(
            [*tile.columns, best_costs < np.inf, match_ids, best_costs], column_names
        )

    return search


def _bounding_boxes_by_cube(tiled_probes: DataFrame, reach_km: Column) -> DataFrame:
    """For each ``cube`` and ``tile``, return the spatiotemporal bounding ``box`` of the tile's probes near the cube.

    The box can enclose a swarm that is far from all of those probes, so ``parts`` lists tighter boxes,
    one per cube, in descending order of probe count.
    """
    time_bounds = F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias(
        "max_timestamp"
    )
    parts = tiled_probes.groupBy("tile", "curve").agg(
        F.count("*").alias("probes"), *bounding_box_aggregates(), *time_bounds
    )
    bound_exprs = (
        f"{agg}({agg}_{name}) AS {agg}_{name}"
        for name in (*AXES, "timestamp")
        for agg in ("min", "max")
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(*parts.drop("tile", "curve").columns)), asc=False
    )
    parts_by_cube = explode_nearby_cells(
        parts, _CUBE_SIDE_KM, reach_km, "min_{axis}", "max_{axis}"
    )
    return parts_by_cube.groupBy("cube", "tile").agg(
        F.struct(*map(F.expr, bound_exprs)).alias("box"), sorted_parts.alias("parts")
    )


def _make_chunked_task(
    search: _SearchFn,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a task that reads a tile's probes, which are sorted first, then streams its events to ``search``."""
    chunk_size = EVENTS_PER_CHUNK

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch.drop_columns("is_event"))
            if sum(map(len, buffer)) >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe_batches, event_batches = [], []
        for batch in batches:
            probe_batches.append(
                batch.slice(0, batch["is_event"].false_count).drop_columns("is_event")
            )
            if len(probe_batches[-1]) < len(batch):
                event_batches.append(batch.slice(len(probe_batches[-1])))
                break
        if probe_batches:
            for result in search(
                pa.Table.from_batches(probe_batches),
                iter_chunks(chain(event_batches, batches)),
            ):
                yield from result.to_batches()

    return process_partition
