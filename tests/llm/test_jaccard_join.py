"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    replace_words,
    make_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tremorline.expected import load_expected_sql
from tremorline.llm import chosen_path, jaccard_join
from tremorline.llm.chosen_path import plan_search, group_by_tile_pair
from tremorline.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tremorline.llm.queries import load_table, near_duplicates


def make_threshold_pair(pair_id: int) -> list[str]:
    """Return two texts that share 40 of their 45 shingles, for a Jaccard similarity of 40/50."""
    words = [f"p{pair_id}w{i}" for i in range(54)]
    return [" ".join(words[:49]), " ".join(words[5:])]


def test_near_duplicates_match_expected_sql(spark, corpus_dir):
    assert_same_rows(
        near_duplicates(spark, corpus_dir),
        run_sql(load_expected_sql("near_duplicates"), corpus_dir),
    )


def test_dense_clusters_and_chains_spanning_many_tiles(
    spark, folder, monkeypatch, many_partitions
):
    monkeypatch.setattr(chosen_path, "SKETCHES_PER_TILE", 25)
    monkeypatch.setattr(jaccard_join, "SETS_PER_TILE", 15)
    rng = random.Random(0)
    words = prose(1, 400).split()
    dense_cluster = [
        replace_words(prose(0, 150), *rng.sample(range(150), rng.randrange(4)))
        for _ in range(90)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    shared_prefix_texts = [
        f"{prose(2, 60)} {prose(seed, 25)}" for seed in range(100, 180)
    ]
    texts = [
        *dense_cluster,
        *chain,
        *shared_prefix_texts,
        *make_threshold_pair(0),
        f"{make_threshold_pair(0)[0]} and more",
    ]
    write_corpus(folder, documents=list(enumerate(rng.sample(texts, len(texts)))))
    result = find_near_duplicates(
        load_table(spark, folder), JoinSettings(bucket_size=3)
    )
    assert_same_rows(result, run_sql(load_expected_sql("near_duplicates"), folder))


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "similarities", None)
    texts = [f"{prose(0, 200)} visitor{i}" for i in range(600)]
    result = find_near_duplicates(make_df(spark, enumerate([*texts, texts[7]])))
    assert result.groupBy("class_id", "n_links").count().collect() == [(0, 600, 601)]


def test_core_tiles_are_paired_only_with_non_core_tiles(spark):
    members = spark.range(200).selectExpr(
        "0 AS cluster", "id AS node", "id < 100 AS is_core"
    )
    tile_pairs = (
        group_by_tile_pair(members, "cluster", F.lit(2), F.lit(3))
        .count()
        .select("low_tile", "high_tile")
    )
    assert sorted(tile_pairs.collect()) == [
        (low, high) for low in range(2) for high in range(low, 5)
    ]
    assert (
        group_by_tile_pair(members.filter("is_core"), "cluster", F.lit(0), F.lit(3))
        .count()
        .isEmpty()
    )


@pytest.mark.parametrize("recall", [0.7, 0.9999])
def test_meets_target_recall_for_pairs_exactly_at_threshold(spark, recall):
    docs = make_df(
        spark,
        enumerate(
            text for pair_id in range(1_000) for text in make_threshold_pair(pair_id)
        ),
    )
    num_linked = (
        find_near_duplicates(docs, JoinSettings(recall=recall))
        .filter("n_links = 1")
        .count()
    )
    assert num_linked >= round(recall * 2_000)


def test_run_count_increases_with_recall_and_set_count():
    runs = [
        plan_search(num_sets, 0.8, recall, 256).runs
        for num_sets, recall in [(999, 0.9), (999, 0.999), (10**10, 0.999)]
    ]
    assert (
        runs[0] < runs[1] < runs[2] < 100
        and plan_search(10**10, 1.0, 0.999, 256).runs == 1
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text = prose(0)
    rows = [
        (None, replace_words(text, 0)),
        (5, text),
        (5, text),
        (7, text.upper()),
        (5, prose(1)),
        (8, None),
        (9, " "),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (None, "too short"), (None, "Too  short")])
    )
    assert find_near_duplicates(docs).orderBy("n_links", "doc_id").collect() == [
        *[(5, 5, 0), (8, 8, 0), (9, 9, 0)],
        *[(None, None, 1)] * 2,
        *[(None, 5, 3), (5, 5, 3), (5, 5, 3), (7, 5, 3)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        5,
        5,
        8,
        9,
    ]
