"""Tests for URL filtering against reference SQL and brute force, and for Bloom filter cascade exactness."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_query_plan, run_sql
from tests.llm.corpora import make_df, with_conflicting_columns
from tremorline.expected import load_expected_sql
from tremorline.llm.bloom_cascade import check_membership, build_cascade
from tremorline.llm.queries import url_verdicts
from tremorline.llm.url_filter import apply_url_rules

RULE_SCHEMA = "host string, path string, verdict string"


def test_verdicts_match_reference_sql_without_join_or_shuffle(spark, corpus_dir):
    result_df = url_verdicts(spark, corpus_dir)
    assert "Join" not in get_query_plan(result_df) and "Exchange" not in get_query_plan(
        result_df
    )
    assert_same_rows(result_df, run_sql(load_expected_sql("url_verdicts"), corpus_dir))


def test_multi_level_cascade_has_no_false_positives_or_negatives(spark):
    universe_df = spark.range(30_000).select(F.col("id").alias("key"))
    members_df = spark.range(0, 40_000, 10).select(F.col("id").alias("key"))
    levels = build_cascade(members_df.union(members_df), universe_df, 30_000)
    membership_df = universe_df.select(
        "key", check_membership(spark, levels, F.array("key"))[0].alias("is_listed")
    )
    assert membership_df.filter("is_listed != (key % 10 = 0)").isEmpty()
    assert len(levels) > 2 and sum(level.words.nbytes for level in levels) < 2 * 4_000
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members_df, universe_df, 30_000, max_bytes=100)


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        path_chars = rng.choices("/xy", k=rng.randrange(4))
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    pages_df = make_df(
        spark,
        enumerate(
            "https://{}{}?q".format(*generate_host_and_path()) for _ in range(2_000)
        ),
        "pages",
    )
    for row in apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default="unknown"
    ).collect():
        matching_rules = (
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        )
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "unknown", None)
        )[2:]


def test_handles_edge_case_rules_duplicate_pages_and_conflicting_columns(spark):
    rules = [
        ("Bad.Example", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("example", "/", None),
    ]
    long_url = f"http://{'a.' * 5_000}example/{'b/' * 50_000}"
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            [(None, "ftp://BAD.example")] * 2 + [(1, None), (2, long_url)],
            "pages",
        )
    )
    result_df = apply_url_rules(
        pages_df, with_conflicting_columns(spark.createDataFrame(rules, RULE_SCHEMA))
    )
    verdicts = result_df.orderBy("page_id").select("key", "rule", "verdict").collect()
    assert (
        verdicts
        == [("mine", "bad.example", "block")] * 2 + [("mine", None, "allow")] * 2
    )
    assert (
        apply_url_rules(pages_df, spark.createDataFrame([], RULE_SCHEMA))
        .filter("verdict = 'allow'")
        .count()
        == 4
    )
