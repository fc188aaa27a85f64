"""Tests for the compression-based quality classifier on held-out labels and with minimal training data."""

import numpy as np
import pytest

from tests.llm.corpora import (
    make_df,
    in_fold,
    junk,
    prose,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tremorline.llm import quality_classifier
from tremorline.llm.quality_classifier import fit_classifier, score_quality
from tremorline.llm.queries import quality_scores

FOOTER = f"\n{prose(999, 15, 'bb')}"
LABELLED_DOCS = [
    (doc_id, (prose(doc_id) if doc_id % 3 else junk(doc_id)) + FOOTER)
    for doc_id in range(90)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]


def test_scores_all_documents_with_low_held_out_error(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(corpus_dir, "labels")
        if row["quality"] is not None
    }
    scored = quality_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in scored) == [
        doc["doc_id"] for doc in read_rows(corpus_dir)
    ]
    for row in scored:
        assert row.held_out == in_fold(row.doc_id, 1, of=3)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    errors = np.array(
        [
            row.score - labels[row.doc_id]
            for row in scored
            if row.held_out and row.doc_id in labels
        ]
    )
    assert (np.abs(errors) > 0.5).sum() <= 0.02 * len(errors) and (
        errors**2
    ).sum() <= 0.02 * len(errors)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    flipped_labels = [
        (doc_id, 1 - label if in_fold(doc_id, 1, of=3) else label)
        for doc_id, label in LABELS
    ]
    original_scores, flipped_scores = (
        sorted(
            quality_scores(
                spark, write_corpus(folder, documents=LABELLED_DOCS, labels=labels)
            ).collect()
        )
        for labels, folder in (
            (labels, str(tmp_path_factory.mktemp("labels")))
            for labels in (LABELS, flipped_labels)
        )
    )
    assert original_scores == flipped_scores


def test_scores_full_text_and_ignores_shared_boilerplate(spark):
    classifier = fit_classifier(
        with_conflicting_columns(make_df(spark, LABELLED_DOCS * 2)),
        with_conflicting_columns(make_df(spark, LABELS, "labels")),
    )
    texts = [
        f"{prose(500, 300)} {junk(501, 30_000)}",
        f"{junk(502, 300)} {prose(503, 30_000)}",
        None,
        "",
    ]
    scored = score_quality(
        with_conflicting_columns(make_df(spark, [(None, text) for text in texts])),
        classifier,
    ).collect()
    assert [round(row.score) for row in scored] == [0, 1, 0, 0] and scored[
        -1
    ].score == 0
    assert not any(
        FOOTER[1:30].encode() in dictionary for dictionary in classifier.dictionaries
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(1, 1), (2, 1), (3, 0), (3, 1), (4, None), (None, 0), (777, 0)], 0.75),
    ],
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_df(spark, LABELLED_DOCS[:5])
    scored = score_quality(
        docs_df, fit_classifier(docs_df, make_df(spark, labels, "labels"))
    ).collect()
    assert [row.score for row in scored] == pytest.approx([score] * 5)


def test_fits_with_one_example_per_class(spark):
    docs_df = make_df(spark, [(0, "same"), (1, "same")])
    scored = score_quality(
        docs_df, fit_classifier(docs_df, make_df(spark, [(0, 0), (1, 1)], "labels"))
    ).collect()
    assert [row.score for row in scored] == pytest.approx([0.5, 0.5])


def test_training_sample_respects_count_and_size_limits(spark):
    docs_df = make_df(spark, LABELLED_DOCS)
    labels_df = make_df(spark, LABELS, "labels").toDF("doc_id", "label")
    assert list(
        map(len, quality_classifier._sample_examples(docs_df, labels_df, 7, 10**6))
    ) == [7, 7]
    assert all(
        1_000 < sum(map(len, texts)) <= 2_000
        for texts in quality_classifier._sample_examples(docs_df, labels_df, 99, 2_000)
    )
