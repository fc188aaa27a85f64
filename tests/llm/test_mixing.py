"""Test that source mixing meets the per-source targets and that the training order follows the weight schedules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import read_rows, with_conflicting_columns, split_into_words
from tremorline.llm.mixing import expand_to_training_order, plan_curriculum
from tremorline.llm.queries import source_mix


def schedules(spark, weights: dict):
    rows = [
        (source, list(map(float, source_weights)))
        for source, source_weights in weights.items()
    ]
    return spark.createDataFrame(rows, "source string, weights array<double>")


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_sources_meet_targets_within_half_a_document(spark, corpus_dir):
    docs = read_rows(corpus_dir)
    mix = source_mix(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row.size, row.source) for row in mix) == [
        (doc["doc_id"], len(split_into_words(doc["text"])), doc["source"])
        for doc in docs
    ]
    sizes = Counter()
    for row in mix:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in mix if row.source == source]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_training_order_follows_schedules_regardless_of_partitioning(
    spark, many_partitions
):
    docs = spark.range(8_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string").alias("source")
    )
    docs = docs.withColumn("size", F.lit(10))
    schedules_df = schedules(spark, {"0": [0, 0, 1], "1": [1, 1, 0]})
    ordered_rows = expand_to_training_order(
        plan_curriculum(docs, schedules_df, budget=0.5)
    ).collect()
    quarter_counts = [
        sum(row.source == "0" for row in ordered_rows[start : start + 1_000])
        for start in range(0, 4_000, 1_000)
    ]
    assert len(ordered_rows) == 4_000 and quarter_counts == pytest.approx(
        [0, 0, 250, 750], abs=1
    )
    assert all(
        abs(row.position - (10 * i + 5)) <= 10 for i, row in enumerate(ordered_rows)
    )
    assert (
        expand_to_training_order(
            plan_curriculum(docs.repartition(3), schedules_df, budget=0.5)
        ).collect()
        == ordered_rows
    )


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, 5),
        (1, None, 5),
        (None, None, 10),
        (2, None, None),
        (3, "empty", 0),
        (4, "unplanned", 20),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    )
    plan = plan_curriculum(
        docs,
        schedules(spark, {None: [1, 1], "empty": [9, 9], "absent": [9, 9]}),
        5.0,
        2,
    )
    sample_counts = (
        plan.filter("key = 'mine'")
        .select("doc_id", "target", F.size("positions"))
        .orderBy("doc_id")
        .collect()
    )
    assert sample_counts == [
        (None, 40, 2),
        (1, 40, 2),
        (1, 40, 2),
        (2, 40, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]
    assert [row.epoch for row in expand_to_training_order(plan).collect()] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "weights", [{"a": [1]}, {"a": [1, -1]}, {"a": [1, 1], "b": [1, 1, 1]}]
)
def test_rejects_invalid_schedules(spark, weights):
    docs = spark.sql(
        "SELECT * FROM VALUES (1, 'a', 1), (2, 'b', 1) docs(doc_id, source, size)"
    )
    with pytest.raises(ValueError, match="schedules"):
        plan_curriculum(docs, schedules(spark, weights))
