"""Test physical plans for the optimizations that matter at scale, such as pushdown and pruning."""

import re

import pytest

from tests.comparison import QUERIES, get_query_plan
from tremorline.operators.search import filter_by_lookback
from tremorline.plans.catalog.loading import create_scratch_table
from tremorline.sources.datasets import PERIOD_END, load


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(QUERIES[name](spark, sample_dir))


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("time_range_scan", "GreaterThanOrEqual(timestamp,1704844800000)"),
        ("magnitude_range_scan", "LessThan(magnitude,6.0)"),
        ("bbox_scan", "GreaterThanOrEqual(longitude,170.0)"),
        ("lookback_filter", "GreaterThanOrEqual(created_at,"),
    ],
)
def test_lookups_use_single_scan_with_predicate_pushdown_and_column_pruning(
    plan, name, condition
):
    plan_text = plan(name)
    assert condition in re.search(r"PushedFilters: .*", plan_text)[0]
    assert "url" not in re.search(r"ReadSchema: .*", plan_text)[0]
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 0)


def test_lookback_filter_prunes_older_partitions(spark, sample_dir):
    recent_df = filter_by_lookback(
        create_scratch_table(load(spark, sample_dir, "earthquakes")).read(),
        24,
        PERIOD_END,
    )
    assert re.search(
        r"PartitionFilters: .*created_date#\d+ >= 2024-01-30", get_query_plan(recent_df)
    )


@pytest.mark.parametrize(
    "name",
    ["feature_flatten", "fresh_filter", "message_decode", "topic_table_reconcile"],
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


def test_latest_table_uses_top_k_instead_of_full_sort(plan):
    assert count_plan_nodes(plan("latest_table"), "TakeOrderedAndProject") == 1


@pytest.mark.parametrize("name", ["strongest_by_region", "map_sample", "recent_events"])
def test_per_group_limits_apply_before_the_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize("name", ["summary_stats", "recent_events"])
def test_all_lookbacks_share_one_scan(plan, name):
    assert count_plan_nodes(plan(name), "Scan") == 1
