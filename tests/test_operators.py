"""Test skew-resistant operators against their built-in equivalents, and column functions on edge cases."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tremorline import session
from tremorline.functions.events import DEPTH_SCALE, MAGNITUDE_SCALE
from tremorline.functions.numbers import format_decimal
from tremorline.functions.time import (
    VALID_TIMESTAMP_RANGE_MS,
    event_hour,
    event_second,
    event_time,
    utc_text,
)
from tremorline.functions.zorder import z_order
from tremorline.operators import joins
from tremorline.operators.charts import histogram
from tremorline.operators.ordered import ChunkedWindow, assign_row_numbers
from tremorline.operators.quantiles import median, percentile, rank_values


def make_single_column_df(spark, name: str, values: list, sql_type: str = "double"):
    return (
        spark.range(1)
        .select(F.explode(F.lit(values)).alias(name))
        .select(F.col(name).cast(sql_type))
    )


def make_skewed_df(spark, num_rows: int = 600):
    """Build a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(num_rows).withColumn("key", F.col("id") % 2 * (F.col("id") % 50))


def test_chunked_window_matches_builtin_window(spark, many_partitions):
    df = make_skewed_df(spark).withColumn(
        "value", F.when(F.col("id") % 97 < 9, F.col("id"))
    )
    value = F.col("value")
    window_spec = Window.partitionBy("key").orderBy("id")
    chunked_window = ChunkedWindow(["key"], ["id"])
    actual_df = chunked_window.annotate(
        df,
        before=chunked_window.previous(value),
        after=chunked_window.following(value),
        running=chunked_window.running_sum(F.col("id")),
        total=chunked_window.group_sum(value),
    )
    expected_cols = {
        "before": F.last(value, ignorenulls=True).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "after": F.first(value, ignorenulls=True).over(
            window_spec.rowsBetween(1, Window.unboundedFollowing)
        ),
        "running": F.sum("id").over(window_spec),
        "total": F.sum(value).over(Window.partitionBy("key")),
    }
    assert_same_rows(actual_df, df.withColumns(expected_cols).toArrow())


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    numbered_df, count = assign_row_numbers(spark.range(5_000), [F.desc("id")], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert count == numbered_df.filter("place + id = 4999").count() == 5_000


def test_order_statistics_are_exact_across_signs_and_scales(spark, many_partitions):
    rng = random.Random(0)
    values = (
        [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(150)]
        + [0.0, 5e-324]
        + [1.0] * 48
    )
    ranked_df = rank_values(
        make_single_column_df(spark, "value", values).withColumn(
            "key", F.isnan("value")
        ),
        ["key"],
    )
    expected = np.percentile(values, [1, 50, 95, 100], method="inverted_cdf")
    assert ranked_df.agg(median(), *map(percentile, (1, 50, 95, 100))).first() == (
        np.median(values),
        *expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how):
    df = make_skewed_df(spark).withColumn("key", F.nullif("key", F.lit(7)))
    lookup_df = spark.range(40).select(
        (F.col("id") % 30).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).toArrow(),
    )


def test_salting_distributes_hot_key_across_partitions(
    spark, nothing_is_small, set_option
):
    set_option("spark.sql.adaptive.enabled", "false")
    joined_df = joins.lookup_join(
        make_skewed_df(spark, 4_000), spark.range(50).toDF("key"), ["key"]
    )
    partition_counts = (
        joined_df.filter("key = 0").groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 2_000 / 3


def test_salting_distributes_key_with_few_input_rows_but_large_join_output(
    spark, monkeypatch, set_option
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1_000)
    set_option("spark.sql.adaptive.enabled", "false")
    left_df, right_df = (
        spark.range(200).select(F.lit(0).alias("key"), F.col("id").alias(name))
        for name in "ab"
    )
    partition_counts = (
        joins.salted_join(left_df, right_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts)
        == 40_000
        > 3 * max(row["count"] for row in partition_counts)
    )


def test_broadcast_size_check_includes_nested_strings(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    small_df, large_df = (
        spark.range(10).select(F.array(F.struct(F.lit("x" * size))).alias("deep"))
        for size in (10, 2_000)
    )
    assert joins.can_broadcast(small_df) and not joins.can_broadcast(large_df)


def test_magnitude_and_depth_class_boundaries(spark):
    magnitudes = {
        -1.0: "Micro",
        1.99: "Micro",
        2.0: "Minor",
        4.0: "Light",
        5.0: "Moderate",
        6.0: "Strong",
    }
    magnitudes |= {
        7.0: "Major",
        7.99: "Major",
        8.0: "Great",
        None: "Great",
        np.nan: "Great",
    }
    depths = {
        -3.0: "Shallow",
        69.9: "Shallow",
        70.0: "Intermediate",
        300.0: "Deep",
        None: "Deep",
    }
    for scale, cases in [(MAGNITUDE_SCALE, magnitudes), (DEPTH_SCALE, depths)]:
        labels = (
            make_single_column_df(spark, "x", list(cases))
            .select(scale.classify("x"))
            .collect()
        )
        assert [label for (label,) in labels] == list(cases.values())


def test_event_times_at_timestamp_range_boundaries(spark):
    min_ms, max_ms = VALID_TIMESTAMP_RANGE_MS
    df = make_single_column_df(
        spark, "timestamp", [-1_500, min_ms, max_ms, min_ms - 1, 2**63 - 1], "bigint"
    )
    assert df.select(
        *map(utc_text, (event_time(), event_second(), event_hour()))
    ).collect() == [
        ("1969-12-31 23:59:58", "1969-12-31 23:59:59", "1969-12-31 23:00:00"),
        ("0001-01-01 00:00:00",) * 3,
        ("9999-12-31 23:59:59", "9999-12-31 23:59:59", "9999-12-31 23:00:00"),
        ("N/A",) * 3,
        ("N/A",) * 3,
    ]


@pytest.mark.parametrize("places", [1, 2])
def test_format_decimal_matches_python_formatting(spark, places):
    df = (
        spark.range(-3_000, 9_000)
        .select((F.col("id") / 1_000).alias("x"))
        .select("x", format_decimal("x", places))
    )
    assert [text for x, text in df.collect() if text != f"{x:.{places}f}"] == []


@pytest.mark.parametrize(
    ("values", "width", "bins"),
    [
        ([0, 0.6, 4], 0.2, [0, 3, 20]),
        ([0, 4.01], 0.5, [0, 8]),
        ([-2.5, -2.5], 1, [-3]),
        ([0, 1], 0.05, [0, 20]),
    ],
)
def test_histogram_bin_widths_and_edges(spark, values, width, bins):
    rows = sorted(
        histogram(
            make_single_column_df(spark, "x", [*values, np.nan, np.inf, None]), "x"
        ).collect()
    )
    assert [(row.bin, row.bin_start) for row in rows] == [
        (bin_index, bin_index * width) for bin_index in bins
    ]


def test_histogram_does_not_overflow_on_extreme_doubles(spark):
    rows = sorted(
        histogram(make_single_column_df(spark, "x", [-1e308, 1e308]), "x").collect()
    )
    assert [(row.bin, row.bin_start) for row in rows] == [
        (-10, -10 * 1e307),
        (10, 10 * 1e307),
    ]


def test_z_order_interleaves_bits(spark):
    df = spark.range(1).select(
        F.lit(0b11_00_10_01).alias("a"), F.lit(0b0110).alias("b")
    )
    assert df.select(z_order(4, a=2, b=1)).first()[0] == 0b110_001_101_010


def test_scratch_dir_is_created_under_shared_dir(spark):
    assert session.create_scratch_dir(spark).startswith(session.get_shared_dir(spark))


def test_shared_dir_does_not_fall_back_to_local_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_apply_sql_settings_preserves_user_overrides(spark, set_option):
    set_option("spark.sql.codegen.hugeMethodLimit", "9000")
    assert (
        session.apply_sql_settings(spark).conf.get("spark.sql.codegen.hugeMethodLimit")
        == "9000"
    )
