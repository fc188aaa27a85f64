"""Tests for sketch error bounds, deterministic sampling and map marker clustering."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_event, make_df
from tests.comparison import run_sql
from tremorline.operators.frequent import frequent_items
from tremorline.plans.maps.layers import (
    map_marker_clusters,
    map_sample,
    marker_clusters,
    stratified_sample,
)
from tremorline.plans.maps.places import frequent_localities
from tremorline.plans.seismicity.statistics import QUANTILES, approx_quantiles
from tremorline.sources.datasets import load

LOCATED_EVENTS_SQL = "FROM {{stored_events}} WHERE located"
DATED_MESSAGES_SQL = (
    "(SELECT make_timestamp(epoch_us(timestamp))::DATE AS day, key FROM quake_messages)"
)


def test_finds_all_frequent_localities(spark, any_dir):
    places = run_sql("SELECT place FROM earthquakes WHERE place IS NOT NULL", any_dir)[
        "place"
    ].to_pylist()
    localities = [
        name
        for place in places
        if (name := place.lower().partition(" of ")[2].strip(" "))
    ]
    total = len(localities)
    rows_by_locality = {
        row.locality: row for row in frequent_localities(spark, any_dir).collect()
    }
    for name, count in zip(
        *np.unique(np.array(localities, dtype=object), return_counts=True), strict=True
    ):
        if row := rows_by_locality.pop(name, None):
            assert (
                row.total == total
                and count >= 0.002 * total
                and abs(row.events - count) <= 0.001 * total
            )
        else:
            assert count < 0.003 * total
    assert not rows_by_locality


def test_finds_frequent_items_when_sketch_capacity_is_exceeded(spark):
    item_col = F.when(F.col("id") % 100 == 0, "exactly one percent").when(
        F.col("id") % 3 == 0, "a third"
    )
    items_df = spark.range(400_000, numPartitions=8).select(
        item_col.otherwise(F.col("id").cast("string")).alias("item")
    )
    counts = {
        row.item: row["count"]
        for row in frequent_items(items_df, share=0.01, error=0.001).collect()
    }
    assert counts == {
        "exactly one percent": pytest.approx(4_000, abs=400),
        "a third": pytest.approx(132_000, abs=400),
    }


def test_approx_quantiles_are_within_rank_error(spark, any_dir):
    exact = run_sql(
        """SELECT net, measure, list_sort(list(x)) AS xs
           FROM (SELECT coalesce(net, '') AS net, unnest(['magnitude', 'depth']) AS measure,
                        unnest([magnitude, depth]) AS x FROM {{stored_rows}})
           WHERE isfinite(x) GROUP BY ALL ORDER BY net, measure""",
        any_dir,
    )
    for row, values in zip(
        sorted(approx_quantiles(spark, any_dir).collect()),
        exact["xs"].to_pylist(),
        strict=True,
    ):
        assert (row.events, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(np.array(values) == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1
            )


def test_sample_and_markers_do_not_depend_on_row_order(spark, sample_dir):
    events_df = load(spark, sample_dir, "earthquakes")
    for build_layer in (stratified_sample, marker_clusters):
        rows, shuffled_rows = (
            build_layer(df).collect()
            for df in (events_df, events_df.repartition(5, "place"))
        )
        assert sorted(map(str, rows)) == sorted(map(str, shuffled_rows))


def test_small_input_produces_one_marker_per_distinct_point(spark):
    positions = [
        (180, 10),
        (-180, 10),
        (-180, 10),
        (5, 90),
        (-70, 90),
        (0.0, 0.0),
        (-0.0, -0.0),
        (3, 4),
        (None, 1),
    ]
    events = [
        make_event(str(index), longitude=lon, latitude=lat)
        for index, (lon, lat) in enumerate(positions)
    ]
    assert [
        row.events
        for row in marker_clusters(make_df(spark, "earthquakes", events)).collect()
    ] == [3, 2, 2, 1]
    assert marker_clusters(make_df(spark, "earthquakes", [])).isEmpty()
