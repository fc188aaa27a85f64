"""Test language profiles and distances against a reference implementation, and accuracy on held-out documents."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_df,
    in_fold,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tremorline.llm.language import fit_profiles, identify_language
from tremorline.llm.queries import document_languages


def reference_profile(texts: list[str], size: int) -> dict[str, int]:
    counts = Counter()
    for word in " ".join(texts).lower().split():
        padded = f" {word} "
        for i in range(1, len(word) + 1):
            counts.update([padded[i], padded[i : i + 2], padded[i - 1 : i + 2]])
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_predictions_match_reference_out_of_place_distance(spark):
    train_rows = [
        (doc_id, prose(doc_id, 40, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 5)
    ]
    profiles = {
        lang: reference_profile(
            [text for _, text, label in train_rows if label == lang], 60
        )
        for lang in SYLLABLES
    }
    texts = [
        f"{prose(i, i % 7, 'aa')} {prose(i, i % 5, 'bb').upper()} {prose(i, 2, 'cc')}"
        for i in range(40)
    ]
    predictions = identify_language(
        make_df(spark, enumerate(texts)),
        fit_profiles(make_df(spark, train_rows), 60),
        25,
    )
    for row in predictions.collect():
        doc_profile = reference_profile([row.text], 25)
        (best_distance, lang), (second_distance, _), _ = sorted(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 60
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - best_distance / second_distance),
        )


def test_classifies_every_document_and_meets_held_out_accuracy(spark, corpus_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(corpus_dir)}
    predictions = document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs)
    for row in predictions:
        assert row.held_out == in_fold(row.doc_id, 2, of=4) and 0 <= row.score <= 1
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, docs[row.doc_id]["text"] or "")
        )
    eval_rows = [
        row
        for row in predictions
        if row.held_out and row.lang_pred != "und" and docs[row.doc_id]["lang"]
    ]
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in eval_rows
    ) >= 0.98 * len(eval_rows)


def test_prediction_uses_full_text_not_prefix_or_label(spark):
    profiles = fit_profiles(
        make_df(spark, [(0, prose(0, 300, lang), lang) for lang in SYLLABLES])
    )
    docs = make_df(
        spark, [(None, f"{prose(1, 500, 'aa')} {prose(2, 20_000, 'cc')}", "aa")] * 2
    )
    assert [row.lang_pred for row in identify_language(docs, profiles).collect()] == [
        "cc",
        "cc",
    ]


def test_handles_ties_conflicting_columns_and_unlabelled_data(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    predictions = identify_language(docs, fit_profiles(docs)).select(
        "row", "lang_pred", "score"
    )
    assert predictions.collect() == [("mine", "yy", 0.0)] * 2
    unlabelled = make_df(spark, enumerate(EDGE_CASE_TEXTS[:6]))
    assert set(
        identify_language(unlabelled, fit_profiles(unlabelled))[
            "lang_pred", "score"
        ].collect()
    ) == {("und", 0)}
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_profiles(docs, max_languages=1)
