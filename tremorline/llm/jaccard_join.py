"""Self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated before the search. The chosen-path search groups the distinct
sets into candidate clusters, and exact similarities are computed within each cluster, one tile pair
at a time. Links are counted inside tasks rather than emitted as pairs, so the row count grows only
linearly with the size of a duplicate group.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of a
cluster's centre (its core) are linked to each other. Those links are counted with a simple aggregation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tremorline.llm.batches import slice_batches, iter_text_slices
from tremorline.llm.chosen_path import (
    find_candidate_edges,
    find_component_roots,
    sort_by_node,
    plan_search,
    group_by_tile_pair,
)
from tremorline.llm.columns import document_text, unpack_row, pack_row
from tremorline.llm.shingles import (
    consensus_shingles,
    build_shingle_sets,
    similarities,
    similarity,
    sketch,
)
from tremorline.operators.dedup import top_n_per_key
from tremorline.operators.graph import connected_components
from tremorline.operators.joins import JoinLookup, lookup_join
from tremorline.session import materialize

SETS_PER_TILE = 512
SHINGLES_PER_TILE = 500_000
_SLICE_BYTES = 2 * 2**20
# Members sampled to compute a cluster's centre. The choice of centre affects performance, but not the links found.
_CONSENSUS_SAMPLE_SIZE = 9
# Prevents floating-point rounding from including a set that lies just outside the core.
_FLOAT_TOLERANCE = 1e-9


class JoinSettings(NamedTuple):
    """Documents are linked when their lowercased ``shingle_words``-word shingles have similarity >= ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability at least ``recall``,
    and more similar pairs with higher probability. Buckets of up to ``bucket_size`` sets are searched by brute force.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = 256


def find_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``, the number of other rows linked to it.

    A class is a connected component, identified by its smallest non-null id. Texts shorter than one
    shingle link only to texts with the same words, and null or wordless texts are never linked. Long
    texts are not truncated, and the threshold is inclusive. Identical rows count as duplicates of each
    other, other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs_df, settings).select(
        "node.doc_id", F.col("keeper.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one full row per :func:`find_near_duplicates` class, chosen from those whose id equals the class id."""
    linked_df = _cluster_documents(docs_df, settings).filter("n_links > 0")
    keep_lookup = JoinLookup(
        linked_df.select(
            "node", (F.col("node") == F.col("keeper")).alias("stays")
        ).distinct(),
        ["node"],
    )
    packed_df = docs_df.select(pack_row(), _node())
    canonical_df = keep_lookup.join(packed_df).filter("stays").dropDuplicates(["node"])
    return unpack_row(
        keep_lookup.join(packed_df, "left_anti")
        .select("row")
        .union(canonical_df.select("row"))
    )


def _node() -> Column:
    """Build a key that identifies a row's text even if ids are null or duplicated. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("node")


def _cluster_documents(docs_df: DataFrame, settings: JoinSettings) -> DataFrame:
    texts_df = docs_df.select(_node(), document_text().alias("text"))
    sketches_df = materialize(_sketch_texts(texts_df, settings.shingle_words))
    representative = F.min(F.struct("node", "size", "sketch")).alias("first")
    sets_df = (
        sketches_df.filter("size > 0")
        .groupBy("set_hash")
        .agg(representative, F.count("*").alias("copies"))
    )
    sets_df = materialize(sets_df.select("set_hash", "copies", "first.*"))

    plan = plan_search(
        sets_df.count(), settings.threshold, settings.recall, settings.bucket_size
    )
    clusters_df = connected_components(find_candidate_edges(sets_df, plan)).toDF(
        "node", "cluster"
    )
    verified_df = materialize(
        _verify_candidates(
            lookup_join(sets_df.drop("sketch"), clusters_df, ["node"]),
            texts_df,
            settings,
        )
    )
    components_df = connected_components(
        verified_df.select("node", "root").toDF("a", "b")
    )

    same_set_links_df = sets_df.select(
        "node", "set_hash", (F.col("copies") - 1).alias("n_links")
    )
    links_df = (
        verified_df.drop("root").unionByName(same_set_links_df).filter("n_links > 0")
    )
    link_counts_df = (
        links_df.groupBy("node", "set_hash")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components_df, "node", "left")
    )
    assignments_df = link_counts_df.select(
        "set_hash", F.coalesce("component", "node").alias("keeper"), "n_links"
    )
    return lookup_join(
        sketches_df.select("node", "set_hash"), assignments_df, ["set_hash"], "left"
    ).select(
        "node",
        F.coalesce("keeper", "node").alias("keeper"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _sketch_texts(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            column_funcs = {"set_hash": xxh3_128_digest, "size": len, "sketch": sketch}
            columns = {
                name: list(map(func, shingle_sets))
                for name, func in column_funcs.items()
            }
            yield pa.record_batch({"node": batch["node"], **columns})

    added_fields = StructType.fromDDL("set_hash binary, size bigint, sketch binary")
    return texts_df.mapInArrow(
        sketch_batches, StructType([texts_df.schema["node"], *added_fields])
    )


def _verify_candidates(
    members_df: DataFrame, texts_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return partial counts of each member's ``n_links`` to other sets, each with a ``root`` it is connected to."""

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        tile_pair = sort_by_node(tile_pair)
        shingle_sets = build_shingle_sets(
            tile_pair["text"].combine_chunks(), settings.shingle_words
        )
        is_linked = similarities(shingle_sets) >= settings.threshold
        np.fill_diagonal(is_linked, False)
        roots = find_component_roots(
            len(tile_pair), lambda i, others: is_linked[i, others]
        )
        # Pairs within a tile appear in many tasks, so count them only where the tile is paired with itself.
        is_counted = is_linked & (
            tile_pair["other_tile"].to_numpy()[:, None] == tile_pair["tile"].to_numpy()
        )
        columns = [
            tile_pair["node"],
            tile_pair["set_hash"],
            tile_pair["node"].take(roots),
            is_counted @ tile_pair["copies"].to_numpy(),
        ]
        return pa.table(columns, names=schema.names)

    node_type = members_df.schema["node"].dataType
    schema = (
        StructType()
        .add("node", node_type)
        .add("set_hash", "binary")
        .add("root", node_type)
        .add("n_links", "long")
    )
    members_df = _mark_core_members(
        materialize(
            lookup_join(texts_df, members_df, ["node"]).dropDuplicates(["node"])
        ),
        settings,
    )
    is_core = F.col("is_core")
    cluster_stats_df = members_df.groupBy("cluster").agg(
        _count_tiles(~is_core).alias("rim_tiles"),
        _count_tiles(is_core).alias("core_tiles"),
        F.min(F.when(is_core, F.col("node"))).alias("root"),
        F.sum(F.when(is_core, F.col("copies"))).alias("in_core"),
    )
    members_df = lookup_join(members_df, cluster_stats_df, ["cluster"])
    core_links_df = members_df.filter(is_core).select(
        "node", "set_hash", "root", F.col("in_core") - F.col("copies")
    )
    tile_pairs = group_by_tile_pair(
        members_df.drop("root", "in_core"),
        "cluster",
        F.col("rim_tiles"),
        F.col("core_tiles"),
    )
    return tile_pairs.applyInArrow(compare_tiles, schema).union(core_links_df)


def _mark_core_members(members_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add the ``is_core`` flag. Single-tile clusters are compared in one step anyway, so they need no core."""
    min_core_similarity = (1 + settings.threshold) / 2 + _FLOAT_TOLERANCE

    def compute_centre(sample: pa.Table) -> pa.Table:
        centre = consensus_shingles(
            build_shingle_sets(sample["text"].combine_chunks(), settings.shingle_words)
        )
        return pa.table(
            {"cluster": sample["cluster"][:1], "centre": [centre.tobytes()]}
        )

    @F.arrow_udf("boolean")
    def is_near_centre(texts: pa.Array, centres: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles
            for text_slice in iter_text_slices(texts)
            for shingles in build_shingle_sets(
                texts[text_slice], settings.shingle_words
            )
        )
        centre_sets = (np.frombuffer(centre.as_py(), np.uint64) for centre in centres)
        return pa.array(
            [
                score >= min_core_similarity
                for score in map(similarity, shingle_sets, centre_sets)
            ],
            pa.bool_(),
        )

    cluster_sizes_df = members_df.groupBy("cluster").agg(
        _count_tiles(F.lit(True)).alias("tiles"), F.count("*").alias("sets")
    )
    multi_tile_df = lookup_join(
        members_df.select("cluster", "node", "text"),
        cluster_sizes_df.filter("tiles > 1"),
        ["cluster"],
    )
    # Downsample first, or every partition would send its own top N rows of a large cluster to a single task.
    downsampled_df = multi_tile_df.filter(
        F.pmod(F.xxhash64("node"), F.col("sets")) < 2 * _CONSENSUS_SAMPLE_SIZE
    )
    samples_by_cluster = top_n_per_key(
        downsampled_df, ["cluster"], ["node"], _CONSENSUS_SAMPLE_SIZE
    ).groupBy("cluster")
    centres_df = samples_by_cluster.applyInArrow(
        compute_centre,
        StructType([members_df.schema["cluster"]]).add("centre", "binary"),
    )
    core_flags_df = lookup_join(multi_tile_df, centres_df, ["cluster"]).select(
        "node", is_near_centre("text", "centre").alias("is_core")
    )
    return lookup_join(members_df, core_flags_df, ["node"], "left").fillna(
        {"is_core": False}
    )


def _count_tiles(condition: Column) -> Column:
    """Return the number of tiles needed for the cluster members that match ``condition``."""
    total_shingles = F.sum(F.when(condition, F.col("size")))
    return F.ceil(
        F.greatest(
            F.count_if(condition) / SETS_PER_TILE, total_shingles / SHINGLES_PER_TILE
        )
    )
