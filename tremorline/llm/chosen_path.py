"""Candidate search for the chosen-path join (Christiani, Pagh and Sivertsen, 2018), using set sketches.

Each run starts with all sets in one bucket. A bucket samples a few sketch positions and sends each
set to one child bucket per position, keyed by the set's token at that position. The branching factor
is chosen so that a candidate pair shares one child bucket in expectation, while less similar pairs
separate quickly. All runs are processed together, several tree levels per shuffle.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorline.llm.shingles import SKETCH_SIZE, SKETCH_TYPE
from tremorline.operators.joins import JoinLookup, lookup_join
from tremorline.session import materialize

SKETCHES_PER_TILE = 4_096
_LEVELS_PER_SHUFFLE = 3
_PAIRS_PER_ESTIMATE = 8


class SearchPlan(NamedTuple):
    """Search parameters. Sketches that match in at least ``min_agreement`` positions form a candidate pair."""

    bucket_size: int
    depth: int
    runs: int
    min_agreement: int
    branching: float


def plan_search(
    num_sets: int, threshold: float, recall: float, bucket_size: int
) -> SearchPlan:
    """Plan enough runs to find a pair exactly at the threshold with probability ``recall``.

    The guarantee accounts for sketch error and holds even if the pair's buckets are split to the maximum depth.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    depth = _LEVELS_PER_SHUFFLE * math.ceil(
        math.log2(max(num_sets / bucket_size, 2)) / _LEVELS_PER_SHUFFLE
    )
    match_counts = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array([float(math.comb(SKETCH_SIZE, k)) for k in match_counts])
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SKETCH_SIZE - match_counts)
    )
    min_agreement = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 2))
    if not min_agreement:
        raise ValueError(
            "The sketches are too coarse for such a recall at so low a threshold"
        )

    branching = SKETCH_SIZE / min_agreement
    min_branches, extra_branch_prob = divmod(branching, 1)
    collision_prob = np.ones(len(match_counts))
    for _ in range(depth):
        per_branch_prob = collision_prob * match_counts / SKETCH_SIZE
        collision_prob = 1 - (1 - per_branch_prob) ** min_branches * (
            1 - extra_branch_prob * per_branch_prob
        )
    runs = 1
    while (match_pmf * (1 - (1 - collision_prob) ** runs))[
        min_agreement:
    ].sum() < recall:
        runs += 1
    return SearchPlan(bucket_size, depth, runs, min_agreement, branching)


def find_candidate_edges(sets_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return edges ``a``-``b`` connecting each ``node``, directly or transitively, to those with a similar ``sketch``.

    Buckets are searched by brute force, but emit at most one edge per member rather than every pair.
    Members that are already connected through their bucket's pivot are not compared with each other.
    """
    sketches_df = sets_df.select("node", "sketch")
    leaves_df = _build_leaf_buckets(sketches_df, plan)
    # Different paths often lead to buckets with identical members, so deduplicate buckets before comparing.
    bucket_stats_df = leaves_df.groupBy("path").agg(
        F.count("*").alias("load"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.count("pivot").alias("in_core"),
    )
    unique_buckets_df = bucket_stats_df.groupBy("load", "members").agg(
        F.min("path").alias("path"), F.min_by("in_core", "path").alias("in_core")
    )
    flagged_df = leaves_df.select("path", "node", F.isnotnull("pivot").alias("is_core"))
    members_df = lookup_join(
        flagged_df, unique_buckets_df.filter("in_core < load").drop("members"), ["path"]
    ).join(sketches_df, "node")

    def compare_sketches(bucket: pa.Table) -> pa.Table:
        bucket = sort_by_node(bucket)
        tokens = _sketches_to_numpy(bucket["sketch"])
        roots = find_component_roots(
            len(bucket),
            lambda i, others: (tokens[others] == tokens[i]).sum(1)
            >= plan.min_agreement,
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "a": bucket["node"].take(non_roots),
                "b": bucket["node"].take(roots[non_roots]),
            }
        )

    node_type = sets_df.schema["node"].dataType
    non_core_tiles, core_tiles = (
        F.ceil(F.expr(count_expr) / SKETCHES_PER_TILE)
        for count_expr in ("load - in_core", "in_core")
    )
    tile_pairs = group_by_tile_pair(members_df, "path", non_core_tiles, core_tiles)
    edges_df = tile_pairs.applyInArrow(
        compare_sketches, StructType().add("a", node_type).add("b", node_type)
    )
    return edges_df.union(
        leaves_df.filter(F.isnotnull("pivot")).select("node", "pivot")
    )


def group_by_tile_pair(
    members_df: DataFrame, group_col: str, non_core_tiles: Column, core_tiles: Column
) -> GroupedData:
    """Hash-partition each group into tiles and group by unordered tile pair, so no task holds a large group.

    Members flagged ``is_core`` are already known to be linked to each other. Core tiles are therefore
    paired only with non-core tiles, and a group with only core members is not shuffled.
    """
    is_core = F.col("is_core")
    node_hash = F.xxhash64("node")
    tile = F.when(is_core, non_core_tiles + F.pmod(node_hash, core_tiles)).otherwise(
        F.pmod(node_hash, non_core_tiles)
    )
    num_paired_tiles = F.when(is_core, non_core_tiles).otherwise(
        non_core_tiles + core_tiles
    )
    tiled_df = members_df.filter(non_core_tiles > 0).withColumn("tile", tile)
    replicated_df = tiled_df.withColumn(
        "other_tile", F.explode(F.sequence(F.lit(0), num_paired_tiles - 1))
    )
    pair_cols = {
        "low_tile": F.least("tile", "other_tile"),
        "high_tile": F.greatest("tile", "other_tile"),
    }
    return replicated_df.withColumns(pair_cols).groupBy(group_col, *pair_cols)


def sort_by_node(table: pa.Table) -> pa.Table:
    nodes = pa.Table.from_struct_array(table["node"])
    return table.take(
        pc.sort_indices(nodes, [(name, "ascending") for name in nodes.column_names])
    )


def find_component_roots(
    num_items: int, is_neighbour: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest index in each item's connected component. Visited items are not compared again."""
    roots = np.arange(num_items)
    unvisited = np.arange(num_items)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            neighbour_mask = is_neighbour(frontier.pop(), unvisited)
            roots[unvisited[neighbour_mask]] = root
            frontier.extend(unvisited[neighbour_mask])
            unvisited = unvisited[~neighbour_mask]
    return roots


def _build_leaf_buckets(sketches_df: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return the ``path``, ``node`` and ``pivot`` of each member of every leaf bucket with two or more members.

    Splitting stops when a bucket is small, or dense: its members are so similar that a split would only replicate them.
    In a dense bucket, one sampled member is the ``pivot`` of all members whose sketches are similar to its own.
    """

    @F.arrow_udf("boolean")
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (_sketches_to_numpy(left) == _sketches_to_numpy(right)).sum(1)
            >= plan.min_agreement
        )

    pivot = F.when(are_similar("sketch", "drawn.sketch"), F.col("drawn.node")).alias(
        "pivot"
    )
    null_pivot = F.lit(None).cast(sketches_df.schema.toNullable()["node"].dataType)
    nodes_df = sketches_df.withColumn(
        "path", F.explode(F.sequence(F.lit(1), F.lit(plan.runs)))
    )
    leaf_dfs = []
    for remaining_levels in reversed(range(0, plan.depth, _LEVELS_PER_SHUFFLE)):
        for _ in range(_LEVELS_PER_SHUFFLE):
            nodes_df = _split_buckets(nodes_df, plan.branching)
        bucket_sizes_df = (
            nodes_df.groupBy("path").agg(F.count("*").alias("load")).filter("load > 1")
        )
        members_df = materialize(
            lookup_join(nodes_df.drop("sketch"), bucket_sizes_df, ["path"])
        )
        oversized_df = members_df.filter(F.col("load") > plan.bucket_size).drop("load")
        members_df = members_df.withColumn("pivot", null_pivot)
        if not remaining_levels or oversized_df.isEmpty():
            leaf_dfs.append(members_df)
            break
        oversized_df = materialize(oversized_df.join(sketches_df, "node"))
        dense_lookup = JoinLookup(
            _find_dense_buckets(oversized_df, plan.min_agreement), ["path"]
        )
        leaf_dfs.append(members_df.filter(F.col("load") <= plan.bucket_size))
        leaf_dfs.append(
            materialize(dense_lookup.join(oversized_df).select("path", "node", pivot))
        )
        nodes_df = dense_lookup.join(oversized_df, "left_anti")
    return reduce(
        DataFrame.unionByName,
        (leaf_df.select("path", "node", "pivot") for leaf_df in leaf_dfs),
    )


def _find_dense_buckets(members_df: DataFrame, min_agreement: int) -> DataFrame:
    """Return buckets whose sampled pairs average at least ``min_agreement`` matches. Affects only performance."""
    member = F.struct("node", "sketch")
    sampled_sketches = F.col("sample.sketch")
    sampled_members = (
        F.min_by(member, F.xxhash64(F.lit(seed), "path", "node"))
        for seed in range(2 * _PAIRS_PER_ESTIMATE)
    )
    samples_df = members_df.groupBy("path").agg(
        F.array(*sampled_members).alias("sample")
    )
    total_matches = sum(
        _count_sketch_matches(sampled_sketches[2 * i], sampled_sketches[2 * i + 1])
        for i in range(_PAIRS_PER_ESTIMATE)
    )
    return samples_df.filter(
        total_matches >= _PAIRS_PER_ESTIMATE * min_agreement
    ).select("path", F.get("sample", 0).alias("drawn"))


def _count_sketch_matches(left: Column, right: Column) -> Column:
    positions = F.sequence(F.lit(0), F.lit(SKETCH_SIZE - 1))
    return F.size(
        F.filter(
            positions,
            lambda place: _sketch_value_at(left, place)
            == _sketch_value_at(right, place),
        )
    )


def _split_buckets(nodes_df: DataFrame, branching: float) -> DataFrame:
    """Assign each set to its child buckets. All randomness comes from hashing the path, so retries are deterministic."""
    random_fraction = F.pmod(F.xxhash64("path"), F.lit(2**20)) / 2**20
    branched_df = nodes_df.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.floor(branching + random_fraction)))
    )
    branch_hash = F.xxhash64("path", "branch")
    token = _sketch_value_at(
        F.col("sketch"), F.pmod(branch_hash, F.lit(SKETCH_SIZE)).cast("int")
    )
    return branched_df.withColumn("path", F.xxhash64(branch_hash, token)).drop("branch")


def _sketches_to_numpy(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(sketches.to_numpy(zero_copy_only=False)), SKETCH_TYPE
    ).reshape(-1, SKETCH_SIZE)


def _sketch_value_at(sketch: Column, place: Column) -> Column:
    return F.substring(sketch, place * SKETCH_TYPE.itemsize + 1, SKETCH_TYPE.itemsize)
