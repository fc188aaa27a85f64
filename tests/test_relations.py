"""Test clustering, graph algorithms and neighbourhood searches against brute force, including on dense data."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import NOW_MS, make_event, make_df, write_dataset
from tests.comparison import (
    assert_same_rows,
    distances_km,
    get_query_plan,
    run_sql,
    to_unit_vectors,
)
from tremorline.expected import load_expected_sql
from tremorline.operators import event_groups, graph
from tremorline.operators.graph import connected_components, find_roots
from tremorline.operators.nested_boxes import decode_sparse_counts
from tremorline.plans.seismicity import triggers
from tremorline.plans.seismicity.aftershocks import (
    aftershock_decay_fit,
    aftershock_summary,
    fit_omori_decay,
)
from tremorline.plans.seismicity.clusters import epicentre_clusters
from tremorline.plans.seismicity.triggers import aftershock_trees, catalog_decluster
from tremorline.sources.datasets import load
from tremorline.sources.table import Table


def reference_connected_components(adjacency: dict) -> dict:
    """Label each node with the smallest node in its connected component."""
    labels = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack.extend(
                    neighbour
                    for neighbour in adjacency[node]
                    if neighbour not in labels
                )
    return labels


def brute_force_clusters(data_dir: str) -> dict:
    events = run_sql(
        f"SELECT * FROM ({load_expected_sql('stored_events')}) WHERE located ORDER BY id",
        data_dir,
    )
    ids = events["id"].to_pylist()
    points = to_unit_vectors(events)
    neighbours = [np.flatnonzero(distances_km(points, point) <= 10) for point in points]
    is_core = np.array([len(indices) >= 5 for indices in neighbours])
    core_neighbours = [indices[is_core[indices]].tolist() for indices in neighbours]
    labels = reference_connected_components(
        {i: core_neighbours[i] for i in np.flatnonzero(is_core).tolist()}
    )
    return {
        event_id: (
            ("core" if core else "border", ids[min(map(labels.get, indices))])
            if indices
            else ("noise", None)
        )
        for event_id, core, indices in zip(ids, is_core, core_neighbours, strict=True)
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(300)]
    edges += [("star", f"ray{i}") for i in range(300)] + [("loop", "loop")]
    edges += [(f"n{rng.randrange(400)}", f"m{rng.randrange(400)}") for _ in range(400)]
    adjacency = {}
    for a, b in edges:
        if a != b:
            adjacency.setdefault(a, []).append(b)
            adjacency.setdefault(b, []).append(a)
    actual = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert sorted(actual) == sorted(reference_connected_components(adjacency).items())


def test_find_roots_on_long_chains(spark):
    parent_id = F.when(F.col("id") % 500 > 0, F.col("id") - 1)
    rows = find_roots(spark.range(1_001).withColumn("parent_id", parent_id)).collect()
    assert sorted((row.id, row.root_id, row.generation) for row in rows) == [
        (node_id, node_id - node_id % 500, node_id % 500) for node_id in range(1_001)
    ]


def test_find_roots_materializes_deep_trees_about_once(spark, monkeypatch):
    materialized_dfs = []
    materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda rows: materialized_dfs.append(materialize(rows)) or materialized_dfs[-1],
    )
    chain_df = spark.range(0, 5_000, 1, 4).withColumn(
        "parent_id", F.when(F.col("id") > 0, F.col("id") - 1)
    )
    assert sorted(find_roots(chain_df).collect()) == [
        (i, i - 1 if i else None, 0, i) for i in range(5_000)
    ]
    assert sum(df.count() for df in materialized_dfs) < 5_100


def test_find_roots_on_forest_spanning_partitions_and_blocks(
    spark, set_option, monkeypatch
):
    monkeypatch.setattr(graph, "LINKS_PER_BLOCK", 50)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rng = random.Random(2)
    expected = [("", None, "", 0)]
    for node_id in map(str, range(400)):
        parent, _, root, generation = rng.choice(expected[-8:])
        expected.append(
            (node_id, None, node_id, 0)
            if rng.random() < 0.05
            else (node_id, parent, root, generation + 1)
        )
    edges_df = spark.createDataFrame(
        [row[:2] for row in rng.sample(expected, 401)], "id string, parent_id string"
    )
    assert sorted(find_roots(edges_df.repartition(3)).collect()) == sorted(expected)


def test_dense_cluster_is_covered_by_far_fewer_groups_than_pairs(spark):
    events_df = spark.range(20_000).select(
        F.col("id").cast("string"),
        (NOW_MS + F.col("id") * 1_000).alias("timestamp"),
        *(F.lit(3.0).alias(name) for name in ("magnitude", "longitude", "latitude")),
    )
    groups = event_groups.EventGroups(event_groups.located_events(events_df))
    predecessors_df = groups.cover(
        groups.events,
        50,
        lambda span: span.max_lag_ms > 0,
        lambda span: span.min_lag_ms > 0,
    )
    num_rows, num_pairs = predecessors_df.agg(F.count("*"), F.sum("events")).first()
    assert num_pairs == math.comb(20_000, 2) and num_rows < num_pairs / 100


def make_colocated_events(spark, count: int) -> event_groups.EventGroups:
    """Build event groups from events with the same magnitude and location, spaced one second apart."""
    constant_exprs = (
        f"3D AS {name}" for name in ("magnitude", "longitude", "latitude")
    )
    events_df = spark.range(count).selectExpr(
        "string(id) AS id", "id * 1000 AS timestamp", *constant_exprs
    )
    return event_groups.EventGroups(event_groups.located_events(events_df))


def test_predecessor_counts_are_exact_across_chunks_and_compactly_encoded(
    spark, small_tiles
):
    groups = make_colocated_events(spark, 500)
    counts_df = groups.count_predecessors(
        groups.events, 50, 299_000, lambda _, lag, chord: (lag // 1e5).astype(int), 3
    )
    (batch,), actual = counts_df.orderBy(
        "timestamp"
    ).toArrow().combine_chunks().to_batches(), np.zeros((500, 3))
    row_indices, bins, counts = decode_sparse_counts(batch)
    actual[row_indices, bins] = counts
    assert (
        actual
        == [
            np.bincount(np.arange(1, min(n, 299) + 1) // 100, minlength=3)
            for n in range(500)
        ]
    ).all()
    assert batch.select(["bins", "counts"]).nbytes < 500 * 30


def sorting_steps(rows) -> list[str]:
    return re.findall(
        r"^\(\d+\) (SortMergeJoin|Window)\b", get_query_plan(rows), re.MULTILINE
    )


def assert_swarm_replication_bounded(spark, data_dir, monkeypatch, query) -> None:
    """Assert correct results and bounded replication for a swarm that fills 24 tiles within one week.

    The swarm's spatial outliers depend on events that the first pass does not shuffle.
    """
    rng, rows = random.Random(5), []
    for i in range(1_200):
        stddev_deg = 0.6 if i % 40 == 0 else 0.001
        location = {
            "longitude": 20 + rng.gauss(0, stddev_deg),
            "latitude": 10 + rng.gauss(0, stddev_deg),
        }
        timestamp = NOW_MS + rng.randrange(5_000) * 60_000
        magnitude = round(3 + rng.expovariate(2.3), 2)
        rows.append(
            make_event(f"e{i}", timestamp=timestamp, magnitude=magnitude, **location)
        )
    write_dataset(data_dir, earthquakes=rows)
    shuffled_dfs, df_class = [], type(spark.range(0))
    repartition_by_id = df_class.repartitionById
    monkeypatch.setattr(
        df_class,
        "repartitionById",
        lambda rows, *args: shuffled_dfs.append(rows) or repartition_by_id(rows, *args),
    )
    assert_same_rows(
        query(spark, data_dir), run_sql(load_expected_sql(query.__name__), data_dir)
    )
    assert sum(df.filter("is_event").count() for df in shuffled_dfs) < 5 * len(rows)
    assert len(shuffled_dfs) > 1 and not any(map(sorting_steps, shuffled_dfs))


def test_few_independent_events_are_written_without_shuffling_the_catalogue(
    spark, folder, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        make_event("shock", magnitude=7.0, timestamp=0),
        *(make_event(f"e{n}", timestamp=n + 1) for n in range(20)),
    ]
    events_df = make_df(spark, "earthquakes", rows)
    table = Table(spark, folder)
    plans = []
    monkeypatch.setattr(
        table,
        "replace",
        lambda df: plans.append(get_query_plan(df)) or Table.replace(table, df),
    )
    triggers.write_declustered_catalog(events_df, table)
    assert table.read().collect() == events_df.filter("id = 'shock'").collect()
    assert [re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE) for plan in plans] == [
        []
    ]


@pytest.mark.parametrize("query", [aftershock_summary, aftershock_decay_fit])
def test_aftershock_results_are_independent_of_tile_and_chunk_size(
    spark, awkward_dir, request, query
):
    expected = query(spark, awkward_dir).toArrow()
    request.getfixturevalue("small_tiles")
    assert_same_rows(query(spark, awkward_dir), expected)


def test_cover_aggregates_to_one_row_per_probe(spark):
    groups = make_colocated_events(spark, 5_000)
    predecessors_df = groups.cover(
        groups.events,
        50,
        lambda span: span.max_lag_ms > 0,
        lambda span: span.min_lag_ms > 0,
        mean_of=lambda mean, variance, *_: variance == 0,
    )
    num_rows, num_pairs, num_singletons = predecessors_df.agg(
        F.count("*"), F.sum("events"), F.sum("total")
    ).first()
    assert (num_rows, num_pairs) == (
        4_999,
        math.comb(5_000, 2),
    ) and num_singletons < num_pairs / 100


def test_cover_provides_first_four_moments_of_group_delays(spark):
    def mean_fourth_power(mean, m2, m3, m4):
        return mean**4 + 6 * mean**2 * m2 + 4 * mean * m3 + m4

    rows = [make_event(f"{n}", timestamp=n * n) for n in range(50)]
    groups = event_groups.EventGroups(
        event_groups.located_events(make_df(spark, "earthquakes", rows))
    )
    cover_df = groups.cover(
        groups.events.filter("id = '0'"),
        50,
        lambda _: True,
        lambda _: True,
        mean_of=mean_fourth_power,
    )
    assert [row.total for row in cover_df.collect()] == [
        pytest.approx(sum(n**8 for n in range(50)), rel=1e-12)
    ]


def fit_exponent_mle(delays: np.ndarray) -> float:
    def log_likelihood(p):
        return -p * np.log(delays + 0.02).mean() - math.log(
            (7.02 ** (1 - p) - 0.02 ** (1 - p)) / (1 - p)
        )

    low, high = 0.2, 3.0
    while high - low > 1e-9:
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return low


@pytest.mark.parametrize(("delay_ms", "exponent"), [(1, 3.0), (7 * 86_400_000, 0.2)])
def test_decay_fit_clamps_exponent_to_bounds(spark, delay_ms, exponent):
    rows = [
        make_event("shock", magnitude=7.0, timestamp=0),
        *(make_event(f"e{n}", timestamp=delay_ms) for n in range(100)),
    ]
    assert fit_omori_decay(make_df(spark, "earthquakes", rows)).collect() == [
        ("shock", 7.0, 100, exponent)
    ]
