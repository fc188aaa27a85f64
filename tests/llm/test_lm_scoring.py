"""Test the lattice against brute-force enumeration of segmentations, and the baseline against reference SQL."""

import math
import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    in_fold,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tremorline.llm.lattice import Vocabulary
from tremorline.llm.lm_scoring import fit_language_model, score_texts
from tremorline.llm.queries import (
    VOCABULARY_FILE,
    likelihood_scores,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_sentencepiece(resolve_tokenizer_path(VOCABULARY_FILE))


def enumerate_segmentations(
    text: bytes, piece_probs: dict[bytes, float]
) -> Iterator[tuple[float, list[bytes]]]:
    if not text:
        yield 1.0, []
    for head in (
        text[:length]
        for length in range(1, len(text) + 1)
        if text[:length] in piece_probs
    ):
        yield from (
            (piece_probs[head] * prob, [head, *rest])
            for prob, rest in enumerate_segmentations(text[len(head) :], piece_probs)
        )


def get_piece_probs(vocabulary: Vocabulary) -> dict[bytes, float]:
    return dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probs)))


def test_forward_backward_sums_over_all_segmentations(vocabulary):
    word_counts = {"the": 3, "thereon": 1, "größe": 2, "😀\x00": 1, "a": 5}
    piece_probs = get_piece_probs(vocabulary)
    marginals, piece_counts = [], Counter()
    for word, count in word_counts.items():
        segmentations = list(enumerate_segmentations(f" {word}".encode(), piece_probs))
        marginals.append(sum(prob for prob, _ in segmentations))
        for prob, pieces in segmentations:
            for piece in pieces:
                piece_counts[piece] += count * prob / marginals[-1]
    words = pa.array(word_counts.keys())
    assert vocabulary.log_marginals(words) == pytest.approx(np.log(marginals))
    expected = [piece_counts[piece] for piece in vocabulary.pieces]
    assert np.allclose(
        vocabulary.expected_uses(words, np.array(list(word_counts.values()))), expected
    )


def test_unigram_model_scores_are_read_as_log_probabilities(tmp_path):
    def encode_piece(piece: str, prob: float, kind: int = 1) -> bytes:
        """Serialize one piece of a synthetic model in the SentencePiece protobuf format."""
        piece_bytes = piece.encode()
        fields = struct.pack(
            f"<BB{len(piece_bytes)}sBfBB",
            0x0A,
            len(piece_bytes),
            piece_bytes,
            0x15,
            math.log(prob),
            0x18,
            kind,
        )
        return bytes([0x0A, len(fields)]) + fields

    piece_probs = {"▁": 0.1, "a": 0.2, "A": 0.1, "b": 0.2, "▁ab": 0.4, "z": 1e-12}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        encode_piece("<unk>", 1, kind=2)
        + b"".join(encode_piece(*item) for item in piece_probs.items())
    )
    log_marginals = Vocabulary.from_sentencepiece(str(path)).log_marginals(
        pa.array(["ab", "b"])
    )
    assert np.exp(log_marginals) == pytest.approx([0.4 + 0.1 * 0.3 * 0.2, 0.1 * 0.2])


def test_score_is_log_marginal_likelihood_of_full_text(spark, vocabulary):
    model = fit_language_model(
        make_df(spark, enumerate(map(prose, range(20)))), vocabulary
    )
    piece_probs = get_piece_probs(model.vocabulary)
    assert sum(piece_probs.values()) + math.exp(model.end_log_prob) == pytest.approx(1)
    normalized_texts = {"The\n ÉR  in": " the Ér in", "": "", None: ""}
    for row in score_texts(
        make_df(spark, enumerate(normalized_texts)), model
    ).collect():
        marginal = sum(
            prob
            for prob, _ in enumerate_segmentations(
                list(normalized_texts.values())[row.doc_id].encode(), piece_probs
            )
        )
        assert row.score == pytest.approx(
            math.log10(marginal * math.exp(model.end_log_prob))
        )


def test_training_raises_in_language_scores_and_lowers_others(spark, vocabulary):
    train_df = make_df(spark, enumerate(map(prose, range(200))))
    held_out_df = make_df(spark, [(0, prose(999)), (1, prose(999, lang="cc"))])
    before, after = (
        score_texts(
            held_out_df, fit_language_model(train_df, vocabulary, num_iterations)
        )
        .orderBy("doc_id")
        .collect()
        for num_iterations in (0, 2)
    )
    assert after[0].score > before[0].score and after[1].score < before[1].score


def test_baseline_matches_expected_sql(spark, corpus_dir):
    held_out_ids = [
        doc["doc_id"]
        for doc in read_rows(corpus_dir)
        if in_fold(doc["doc_id"], 1, of=5)
    ]
    folds_cte = f"WITH folds AS (SELECT doc_id, list_contains({held_out_ids}, doc_id) AS held_out FROM documents)"
    result = likelihood_scores(spark, corpus_dir)
    assert_same_rows(
        result.drop("score"),
        run_sql(folds_cte + " FROM {{word_likelihoods}}", corpus_dir),
    )
    assert all(-math.inf < row.score < 0 for row in result.collect())


def test_broadcast_word_limit_does_not_affect_edge_case_scores(spark, vocabulary):
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                (None, prose(0)),
                (1, prose(1)),
                (1, prose(1)),
                *enumerate(EDGE_CASE_TEXTS[:10]),
            ],
        )
    )
    model = fit_language_model(docs, vocabulary)
    expected = score_texts(docs, model).toArrow()
    assert len(expected) == 13 and expected["n_known"] == expected["n_tokens"]
    for max_broadcast_words in (0, 10):
        assert_same_rows(score_texts(docs, model, max_broadcast_words), expected)
