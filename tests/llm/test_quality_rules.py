"""Tests for text metrics against reference SQL, and for quality thresholds per language and source."""

import re

from tests.comparison import assert_same_rows, get_query_plan, run_sql
from tests.llm.corpora import make_df, junk, prose, read_rows, with_conflicting_columns
from tremorline.expected import load_expected_sql
from tremorline.llm.quality_rules import (
    apply_thresholds,
    fit_thresholds,
    compute_text_metrics,
)
from tremorline.llm.queries import quality_verdicts


def run_quality_rules(docs_df):
    metrics_df = compute_text_metrics(docs_df)
    return apply_thresholds(metrics_df, fit_thresholds(metrics_df))


def make_symbol_heavy_text(seed: int) -> str:
    return " ".join(f"#{word}" for word in prose(seed).split())


def test_metrics_match_reference_sql_without_python_udfs(spark, corpus_dir):
    result_df = quality_verdicts(spark, corpus_dir)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df))
    assert_same_rows(
        result_df.drop("kept", "failed_rules"),
        run_sql(load_expected_sql("text_measures"), corpus_dir),
    )
    assert result_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_metrics_match_hand_computed_values(spark):
    metrics = compute_text_metrics(
        make_df(spark, [(1, "a b c d\n \nÉ <b>\n \na b c d\na b")]), min_words=1
    ).first()
    assert metrics[4:] == (12, 14, 2, 1, 4, 1, 8, True)


def test_drops_low_quality_documents_and_keeps_clean_ones(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = [
        row
        for row in quality_verdicts(spark, sample_dir).collect()
        if row.doc_id in labels
    ]
    assert sum(
        row.kept != labels[row.doc_id] for row in rows if not row.base_failed
    ) <= 0.01 * len(rows)


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    baseline_docs = [
        (0, make_symbol_heavy_text(seed), "markup", "wiki") for seed in range(40)
    ]
    baseline_docs += [(0, prose(seed), "aa", None) for seed in range(1_500)]
    baseline_docs += [
        (0, make_symbol_heavy_text(seed), "aa", "forum") for seed in range(40)
    ]
    groups = [
        ("markup", "wiki"),
        ("aa", "forum"),
        ("markup", "tiny"),
        ("aa", None),
        ("aa", "tiny"),
        (None, None),
    ]
    test_docs = [
        (doc_id, make_symbol_heavy_text(99), *group)
        for doc_id, group in enumerate(groups, 1)
    ]
    rejected_df = (
        run_quality_rules(make_df(spark, baseline_docs + test_docs))
        .where("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert sorted(rejected_df.collect()) == [
        (4, ["symbols"]),
        (5, ["symbols"]),
        (6, ["symbols"]),
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, prose(0))] * 9 + [(1, junk(0)), (2, None)])
    )
    verdicts = (
        run_quality_rules(docs_df)
        .orderBy("doc_id")
        .select("words", "limits", "kept")
        .collect()
    )
    assert verdicts == [("mine", "mine", True)] * 9 + [("mine", "mine", False)] * 2
