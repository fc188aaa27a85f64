"""Connected components and tree roots, computed in a number of iterations logarithmic in the graph size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.operators.joins import JoinLookup, lookup_join
from tremorline.session import materialize

# Number of forest rows that a task buffers in memory at a time.
LINKS_PER_BLOCK = 2**18
_TRAVERSAL_STATE_COLUMNS = ("root_id", "generation", "arrived")
_POINTER_JUMPS_PER_ITERATION = 3
# A second iteration with the same ordering completes every star contraction that the first one started.
_ITERATIONS_PER_ORDERING = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with the smallest node of its ``component``.

    Each iteration contracts every node into the lowest-ranked node of its neighbourhood, until no edges
    remain. Nodes are ranked by id at first and pseudo-randomly afterwards, which removes a constant
    fraction of them regardless of graph topology (Bögeholz, Brand and Todor, 2020). Nodes that have
    only self-loops are omitted.
    """
    remaining_edges = materialize(_normalize_edges(edges))
    contractions: list[JoinLookup] = []
    while not remaining_edges.isEmpty():
        representatives = JoinLookup(
            _choose_representatives(
                remaining_edges, order=len(contractions) // _ITERATIONS_PER_ORDERING
            ),
            ["_node"],
        )
        contractions.append(representatives)
        remaining_edges = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining_edges, "a", representatives),
                    "b",
                    representatives,
                )
            )
        )

    labels = (contractions[0].rows if contractions else remaining_edges).toDF(
        "node", "component"
    )
    for representatives in contractions[1:]:
        labels = _relabel_nodes(labels, "component", representatives)
    if len(contractions) <= _ITERATIONS_PER_ORDERING:
        # When nodes are ranked by id, the final representative is already the smallest node.
        return labels
    labels = materialize(labels)
    min_nodes = labels.groupBy(F.col("component").alias("_node")).agg(
        F.min("node").alias("_leader")
    )
    return _relabel_nodes(labels, "component", JoinLookup(min_nodes, ["_node"]))


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root_id`` and depth (``generation``) to a forest defined by ``id`` and ``parent_id``.

    Each task first resolves parent links locally. Only nodes referenced from another block need
    distributed pointer jumping; all other unresolved rows then reach their root in a single jump.
    """
    is_root = F.col("parent_id").isNull()
    initial_columns = {
        "root_id": F.coalesce("parent_id", "id"),
        "generation": (~is_root).cast("int"),
        "arrived": is_root,
    }
    initial_state = parents.withColumns(initial_columns)
    state = materialize(
        initial_state.mapInArrow(_make_local_root_resolver(), initial_state.schema)
    )
    unresolved = state.filter(~F.col("arrived"))
    if unresolved.isEmpty():
        return state.drop("arrived")
    boundary_ids = unresolved.select(F.col("root_id").alias("id")).distinct()
    boundary_state = _resolve_roots_by_pointer_jumping(
        lookup_join(
            state.select("id", *_TRAVERSAL_STATE_COLUMNS),
            boundary_ids,
            ["id"],
            "left_semi",
        )
    )
    return (
        state.filter("arrived")
        .union(
            _advance_pointers(
                unresolved,
                JoinLookup(_build_ancestor_lookup(boundary_state), ["root_id"]),
            )
        )
        .drop("arrived")
    )


def _make_local_root_resolver() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a ``mapInArrow`` function that points each row at its root, or its first ancestor outside the block."""
    block_size = LINKS_PER_BLOCK

    def resolve_block(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        parent_idx = (
            pc.index_in(table["parent_id"], table["id"], skip_nulls=True)
            .fill_null(-1)
            .to_numpy()
        )
        ancestor_idx, hops = np.where(
            parent_idx < 0, np.arange(len(table)), parent_idx
        ), (parent_idx >= 0).astype(np.int32)
        for _ in range(len(table).bit_length()):
            ancestor_idx, hops = ancestor_idx[ancestor_idx], hops + hops[ancestor_idx]
        columns = {
            name: (
                table[name].take(ancestor_idx)
                if name in _TRAVERSAL_STATE_COLUMNS
                else table[name]
            )
            for name in table.column_names
        }
        columns["generation"] = pc.add(columns["generation"], hops)
        return pa.table(columns, table.schema).to_batches()

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_size:
                yield from resolve_block(buffer)
                buffer = []
        if buffer:
            yield from resolve_block(buffer)

    return resolve_partition


def _resolve_roots_by_pointer_jumping(initial_state: DataFrame) -> DataFrame:
    """Resolve every row to its root. Each iteration quadruples the jump length and advances only unresolved rows."""
    state = materialize(initial_state.hint("rebalance"))
    while not (unresolved := state.filter(~F.col("arrived"))).isEmpty():
        ancestors = JoinLookup(
            _build_ancestor_lookup(state).join(
                unresolved.select("root_id").distinct(), "root_id"
            ),
            ["root_id"],
        )
        for _ in range(_POINTER_JUMPS_PER_ITERATION):
            unresolved = _advance_pointers(unresolved, ancestors)
        state = materialize(state.filter("arrived").union(unresolved).hint("rebalance"))
    return state


def _build_ancestor_lookup(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("id").alias("root_id"),
        F.struct(*_TRAVERSAL_STATE_COLUMNS).alias("onward"),
    )


def _advance_pointers(unresolved: DataFrame, ancestors: JoinLookup) -> DataFrame:
    """Perform one pointer jump: replace each row's pointer with its current ancestor's, and add their depths."""
    jump_columns = {name: F.col(f"onward.{name}") for name in _TRAVERSAL_STATE_COLUMNS}
    jump_columns["generation"] += F.col("generation")
    updates = {name: F.coalesce(value, name) for name, value in jump_columns.items()}
    return (
        ancestors.join(unresolved, "left")
        .withColumns(updates)
        .select(*unresolved.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _choose_representatives(edges: DataFrame, order: int) -> DataFrame:
    def rank_key(endpoint: str) -> Column:
        priority = F.xxhash64(F.lit(order), endpoint) if order else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(endpoint).alias("id"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("_node"),
        F.least(rank_key("a"), rank_key("b")).alias("offer"),
    )
    return candidates.groupBy("_node").agg(F.min("offer")["id"].alias("_leader"))


def _relabel_nodes(
    df: DataFrame, column: str, representatives: JoinLookup
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmatched nodes unchanged."""
    joined = representatives.join(df.withColumn("_node", F.col(column)), "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)
