"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_df,
    junk,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, folder):
    clean_docs = [
        (doc_id, prose(doc_id), None, ["a", "b", None][doc_id % 3])
        for doc_id in range(60)
    ]
    low_quality_docs = [
        (doc_id, junk(doc_id), "aa", "a") for doc_id in range(100, 120)
    ] + [(120, None), (121, "")]
    duplicates = [
        clean_docs[0],
        (200, prose(1).capitalize()),
        (201, replace_words(prose(2), 0)),
        (None, EDGE_CASE_TEXTS[-1], "aa", "long"),
    ]
    write_corpus(
        folder,
        labels=[
            (doc_id, int(doc_id < 100)) for doc_id in [*range(20, 60), *range(100, 115)]
        ],
    )
    docs_df, stage_id_counts = (
        with_conflicting_columns(
            make_df(spark, clean_docs + low_quality_docs + duplicates)
        ),
        [],
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        stage_id_counts.append(
            Counter(
                row.doc_id
                for row in docs_df.collect()
                if "piece" not in row or row.piece == 0
            )
        )

    filtered, exact_deduped, near_deduped, mixed, packed = stage_id_counts
    assert filtered == Counter([*range(60), 0, 200, 201, None])
    assert exact_deduped == filtered - Counter([0, 1])
    assert near_deduped == exact_deduped - Counter([201])
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    assert packed == mixed


def test_run_produces_full_sequences_of_high_quality_documents(spark, sample_dir):
    packed_df = corpus_pipeline.run(spark, sample_dir)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").join(
        packed_df, "doc_id", "left_semi"
    )
    assert labels_df.selectExpr("avg(quality)").first()[0] > 0.99
    assert (
        packed_df.selectExpr(
            "sum(length) / count(DISTINCT sequence_id) / 2048"
        ).first()[0]
        > 0.98
    )
    assert packed_df.filter(
        "octet_length(token_ids) != 4 * length OR offset + length > 2048"
    ).isEmpty()


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).select("sequence_id").isEmpty()
