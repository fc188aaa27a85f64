"""Test exact deduplication against reference SQL, and the error rates of its Bloom filter."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_query_plan, run_sql
from tests.llm.corpora import make_df, with_conflicting_columns
from tremorline.expected import load_expected_sql
from tremorline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_duplicate_candidates,
)
from tremorline.llm.queries import exact_duplicates


def test_exact_duplicates_match_expected_sql_without_python_udfs(spark, corpus_dir):
    result = exact_duplicates(spark, corpus_dir)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result))
    assert_same_rows(result, run_sql(load_expected_sql("exact_duplicates"), corpus_dir))


@pytest.mark.parametrize(("blocks", "false_positives"), [(2**21, 0.03), (1, 1)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, blocks, false_positives
):
    group_sizes = [*range(2, 20), 128, 256, 4_096]
    groups_df = spark.range(1).select(F.explode(F.lit(group_sizes)).alias("size"))
    keys_df = spark.range(20_000).union(
        groups_df.select(F.explode(F.array_repeat(-F.col("size"), F.col("size"))))
    )
    unique_df, candidates_df = split_duplicate_candidates(keys_df, F.col("id"), blocks)
    num_duplicates, num_false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 0), F.count_if(F.col("id") >= 0)
    ).first()
    assert (
        num_duplicates == sum(group_sizes)
        and num_false_positives <= false_positives * 20_000
    )
    assert unique_df.count() == 20_000 - num_false_positives
    assert "hashpartitioning" not in get_query_plan(unique_df)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (1, "A"),
        (None, "a"),
        (None, None),
        (None, ""),
        (2, "other"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    result = (
        find_exact_duplicates(docs)
        .orderBy("group_size", "doc_id", "kept")
        .drop("text_sha256")
        .collect()
    )
    assert result == [
        (2, 2, 1, True),
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, False),
        (2, 2, 4, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(
        (row.text or "", row.doc_id) for row in deduplicated_df.collect()
    ) == [("", None), ("a", 2), ("other", 2)]
