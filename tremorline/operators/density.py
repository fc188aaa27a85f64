"""Exact density-based clustering (DBSCAN) of points on the globe, in near-linear time.

Space is partitioned into grid cells small enough that all points in a cell are neighbours (Gan and
Tao, 2015). A dense cell then contains only core points and is collapsed into one graph node (``unit``),
regardless of its size. In sparse cells, each of the few distinct positions is its own node, and only
these need a neighbour search. A node is identified by its smallest point id, so the label of a
connected component is also its cluster id.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.functions.geo import AXES, arc_to_chord, vector_length
from tremorline.operators.graph import connected_components
from tremorline.operators.grid import (
    bounding_box_aggregates,
    cube,
    explode_nearby_cells,
)
from tremorline.operators.joins import JoinLookup, lookup_join
from tremorline.session import materialize, run_concurrently, repartition_if_small

# Two subcells are compared by brute force once that takes at most this many distance computations.
MAX_DIRECT_COMPARISONS = 65_536
# Each level splits a subcell four ways per axis. At the maximum level, a subcell is a single position.
_MAX_SUBDIVISION_LEVEL = 20


def density_clusters(
    points: DataFrame,
    radius_km: float,
    min_points: int,
    max_direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Return the ``role`` (core, border or noise) and ``cluster_id`` of each point (``id``, ``x``, ``y``, ``z``).

    A core point has at least ``min_points`` within the radius, including itself. A border point is not
    core but has a core neighbour, and is assigned the smallest cluster id among its core neighbours.
    """
    max_chord = arc_to_chord(radius_km)
    cell_size = max_chord / math.sqrt(3) * (1 - 1e-9)
    points = points.withColumn("cell", cube(cell_size))
    positions = materialize(
        points.groupBy("cell", *AXES).agg(
            F.count("*").alias("copies"), F.min("id").alias("id")
        )
    )
    cells = positions.groupBy("cell").agg(
        F.sum("copies").alias("load"), F.min("id").alias("cell_unit")
    )
    dense_cells = JoinLookup(
        cells.filter(F.col("load") >= min_points).drop("load"), ["cell"]
    )
    positions = dense_cells.join(
        repartition_if_small(positions, "id"), "left"
    ).withColumns(
        {
            "unit": F.coalesce("cell_unit", "id"),
            "crowded": F.col("cell_unit").isNotNull(),
        }
    )

    neighbour_pairs, dense_edges = run_concurrently(
        points.sparkSession,
        [
            lambda: materialize(_count_sparse_neighbours(positions, max_chord)),
            lambda: _find_dense_links(
                positions.filter("crowded"),
                max_chord,
                cell_size,
                max_direct_comparisons,
            ),
        ],
    )
    neighbour_counts = neighbour_pairs.groupBy("a").agg(
        F.sum("copies").alias("neighbours")
    )
    sparse_core_nodes = neighbour_counts.filter(
        F.col("neighbours") >= min_points
    ).select(F.col("a").alias("node"))
    core_nodes = materialize(
        sparse_core_nodes.union(dense_cells.rows.select("cell_unit"))
    )
    edges_to_core = neighbour_pairs.join(
        core_nodes.withColumnRenamed("node", "b"), "b", "left_semi"
    )
    sparse_edges = edges_to_core.join(
        core_nodes.withColumnRenamed("node", "a"), "a", "left_semi"
    ).select("a", "b")

    core_labels = materialize(
        core_nodes.join(
            connected_components(sparse_edges.union(dense_edges)), "node", "left"
        ).select(
            F.col("node").alias("unit"),
            F.lit("core").alias("role"),
            F.coalesce("component", "node").alias("cluster_id"),
        )
    )
    border_labels = (
        neighbour_pairs.join(
            core_nodes.withColumnRenamed("node", "a"), "a", "left_anti"
        )
        .join(core_labels.withColumnRenamed("unit", "b"), "b")
        .groupBy(F.col("a").alias("unit"))
        .agg(F.lit("border").alias("role"), F.min("cluster_id").alias("cluster_id"))
    )
    return _label_points(points, positions, core_labels.unionByName(border_labels))


def _count_sparse_neighbours(positions: DataFrame, max_chord: float) -> DataFrame:
    """For each sparse node ``a``, count the points (``copies``) of each node ``b`` within ``max_chord``."""
    sparse = positions.filter(~F.col("crowded")).select(
        *AXES, F.struct("unit", *AXES).alias("sparse")
    )
    sparse_by_cube = explode_nearby_cells(sparse, 2 * max_chord, max_chord).select(
        "cube", "sparse"
    )
    pairs = lookup_join(
        positions.withColumn("cube", cube(2 * max_chord)), sparse_by_cube, ["cube"]
    )
    in_range = pairs.filter(vector_length("sparse.{axis} - {axis}") <= max_chord)
    return in_range.groupBy(
        F.col("sparse.unit").alias("a"), F.col("unit").alias("b")
    ).agg(F.sum("copies").alias("copies"))


def _find_dense_links(
    positions: DataFrame,
    max_chord: float,
    cell_size: float,
    max_direct_comparisons: int,
) -> DataFrame:
    """Return the edges between dense nodes ``a`` and ``b`` that have a pair of points within ``max_chord``.

    One representative point per node confirms most edges, and bounding boxes prune most other pairs.
    The remaining pairs are subdivided and tested again, so only their facing boundaries are compared.
    """
    cells = materialize(_build_subcells(positions, cell_size, 0, 0))
    left = cells.select(F.col("patch").alias("left"))
    right = cells.select(
        F.col("patch").alias("right"), *(f"patch.point.{axis}" for axis in AXES)
    )
    pairs = (
        explode_nearby_cells(
            left,
            4 * max_chord,
            max_chord + cell_size,
            "left.min_{axis}",
            "left.max_{axis}",
        )
        .join(right.select("right", cube(4 * max_chord).alias("cube")), "cube")
        .select(
            F.col("left.unit").alias("a"),
            F.col("right.unit").alias("b"),
            "left",
            "right",
        )
        .filter(F.col("a") < F.col("b"))
    )
    box_distance = vector_length(
        "greatest(left.min_{axis} - right.max_{axis}, right.min_{axis} - left.max_{axis}, 0)"
    )
    is_connected = vector_length("left.point.{axis} - right.point.{axis}") <= max_chord
    edges, level = [], 0
    while level < _MAX_SUBDIVISION_LEVEL:
        pairs = materialize(pairs.filter(box_distance <= max_chord))
        edges.append(pairs.filter(is_connected).select("a", "b").distinct())
        pairs = pairs.join(edges[-1], ["a", "b"], "left_anti")
        comparisons = pairs.agg(
            F.max(F.col("left.sites").cast("double") * F.col("right.sites"))
        ).first()[0]
        if comparisons is None:
            return reduce(DataFrame.union, edges)
        next_level = (
            _MAX_SUBDIVISION_LEVEL
            if comparisons <= max_direct_comparisons
            else level + 1
        )
        subcells = _build_subcells(positions, cell_size, next_level, level)
        for side in ("left", "right"):
            keyed = pairs.withColumn("parent", F.col(f"{side}.key")).drop(side)
            pairs = (
                keyed.join(subcells.withColumnRenamed("patch", side), "parent")
                .drop("parent")
                .filter(box_distance <= max_chord)
            )
        level = next_level
    return reduce(
        DataFrame.union, [*edges, pairs.filter(is_connected).select("a", "b")]
    )


def _build_subcells(
    positions: DataFrame, cell_size: float, level: int, parent_level: int
) -> DataFrame:
    """Return each non-empty subcell's ``parent`` key and a ``patch`` struct with its bounding box and one point."""
    summaries = positions.groupBy(
        "unit",
        _subcell_key(cell_size, parent_level).alias("parent"),
        _subcell_key(cell_size, level).alias("key"),
    ).agg(
        F.count("*").alias("sites"),
        F.min_by(F.struct(*AXES), "id").alias("point"),
        *bounding_box_aggregates(),
    )
    return summaries.select(
        "parent", F.struct(*summaries.drop("parent").columns).alias("patch")
    )


def _subcell_key(cell_size: float, level: int) -> Column:
    if level == _MAX_SUBDIVISION_LEVEL:
        return F.struct(*AXES)
    return F.struct(
        *(F.floor(F.col(axis) / cell_size * 4**level).alias(axis) for axis in AXES)
    )


def _label_points(
    points: DataFrame, positions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Propagate each node's label to its points. A dense cell has one node; a sparse cell has one per position."""
    position = F.struct(*AXES)
    nodes = positions.select(
        "cell", "unit", F.when(~F.col("crowded"), position).alias("position")
    ).distinct()
    label = F.struct("position", "role", "cluster_id")
    labels_by_cell = (
        nodes.join(labels, "unit")
        .groupBy("cell")
        .agg(F.collect_list(label).alias("labels"))
    )
    point_label = F.get(
        F.filter(
            "labels",
            lambda node: node["position"].isNull() | (node["position"] == position),
        ),
        0,
    )
    labelled = lookup_join(points, labels_by_cell, ["cell"], "left").select(
        "id", point_label.alias("label")
    )
    return labelled.select(
        "id", F.coalesce("label.role", F.lit("noise")).alias("role"), "label.cluster_id"
    )
