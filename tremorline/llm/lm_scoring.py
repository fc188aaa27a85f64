"""Score texts by their likelihood under a subword unigram model, marginalized over all segmentations.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token. Pieces never
span words, so a text's lattice is the concatenation of its word lattices and its marginal probability
is the product of theirs. A word unigram model trained on the same texts provides a baseline score.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorline.llm.batches import slice_batches, split_words
from tremorline.llm.columns import document_text
from tremorline.llm.lattice import Vocabulary
from tremorline.llm.shipping import broadcast
from tremorline.session import materialize

# Additive smoothing for the baseline, applied to every token and to a single out-of-vocabulary class.
SMOOTHING = 0.5
# Weight of the vocabulary's original scores as a prior, in pseudo-counts of pieces.
PRIOR_PIECES = 1_000
_MAX_COMMON_WORD_BYTES = 32


class LanguageModel(NamedTuple):
    """Subword probabilities, plus a distributed table with the count (``uses``) of every training ``word``."""

    vocabulary: Vocabulary
    end_log_prob: float
    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs_df: DataFrame, vocabulary: Vocabulary, passes: int = 1
) -> LanguageModel:
    """Count words across the full texts and fit the vocabulary's probabilities to those counts.

    The set of pieces is fixed. Each of the expectation-maximisation ``passes`` re-estimates their
    probabilities, using the original ones as a prior. Zero passes or empty input returns the prior.
    Null text is treated as empty, and duplicate rows are each counted.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.codes)}
            )

    partial_counts_df = docs_df.select(document_text().alias("text")).mapInArrow(
        count_words, "word string, uses bigint"
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    num_distinct, num_words = word_counts_df.agg(
        F.count("*"), F.coalesce(F.sum("uses"), F.lit(0))
    ).first()
    num_texts = docs_df.count()

    prior_counts = piece_counts = PRIOR_PIECES * np.exp(vocabulary.log_probs)
    end_count = 1
    for _ in range(passes):
        current_vocab = vocabulary._replace(
            log_probs=np.log(piece_counts / (piece_counts.sum() + end_count))
        )
        piece_counts = prior_counts + _expected_piece_counts(
            word_counts_df, current_vocab
        )
        end_count = 1 + num_texts
    total_count = piece_counts.sum() + end_count
    fitted_vocab = vocabulary._replace(log_probs=np.log(piece_counts / total_count))
    return LanguageModel(
        fitted_vocab,
        math.log(end_count / total_count),
        word_counts_df,
        num_texts,
        num_words + num_texts,
        num_distinct + (num_texts > 0),
    )


def score_texts(
    docs_df: DataFrame, model: LanguageModel, common_words: int = 300_000
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 marginal probability of the full text, ``base_score`` is its log10 probability
    under the smoothed word counts, and ``n_known`` is the number of tokens seen in training. Up to
    ``common_words`` of the most frequent short words are broadcast, and all other words are looked up
    with a join, so this setting affects performance but not results.

    Null or empty text is scored as just the end token. Summing in log space prevents underflow on long
    texts. Rows with null or duplicate ids are scored normally, other columns are ignored, and empty
    input returns no rows.
    """
    short_words_df = model.word_counts.filter(
        F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
    )
    common_words_df = short_words_df.filter(
        F.col("uses") >= _find_count_cutoff(short_words_df, common_words)
    )
    partial_scores_df = _score_common_words(docs_df, model, common_words_df)
    # The surrogate id distinguishes identical rows. Materializing keeps it stable.
    partial_scores_df = materialize(
        partial_scores_df.withColumn("serial", F.monotonically_increasing_id())
    )

    # The baseline scored all rare words as out-of-vocabulary, so correct for those seen in training.
    known_rare_by_row = (
        partial_scores_df.select("serial", F.inline("rare"))
        .join(model.word_counts, "word")
        .groupBy("serial")
    )
    score_correction = F.sum(F.col("times") * F.log10(F.col("uses") / SMOOTHING + 1))
    corrections_df = known_rare_by_row.agg(
        F.sum("times").alias("rare_known"), score_correction.alias("rare_gain")
    )
    return (
        partial_scores_df.drop("rare")
        .join(corrections_df, "serial", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (F.col("base_score") + F.coalesce("rare_gain", F.lit(0.0))).alias(
                "base_score"
            ),
            "score",
        )
    )


def _expected_piece_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    vocabulary_bc = broadcast(word_counts_df.sparkSession, vocabulary)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            vocabulary_bc.value.expected_uses(batch["word"], batch["uses"].to_numpy())
            for batch in batches
        )
        piece_counts = sum(batch_counts, np.zeros(len(vocabulary_bc.value.pieces)))
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    totals = (
        word_counts_df.mapInArrow(compute_expected_counts, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(vocabulary.pieces)
    )


def _find_count_cutoff(word_counts_df: DataFrame, max_words: int) -> float:
    """Return a count that at most ``max_words`` words reach. Uses a histogram with 10% bins to avoid sorting words."""
    log_bin = F.floor(F.log(1.1, "uses"))
    cutoff = math.inf
    for _, num_words, min_count in sorted(
        word_counts_df.groupBy(log_bin).agg(F.count("*"), F.min("uses")).collect(),
        reverse=True,
    ):
        if (max_words := max_words - num_words) < 0:
            break
        cutoff = min_count
    return cutoff


def _score_common_words(
    docs_df: DataFrame, model: LanguageModel, common_words_df: DataFrame
) -> DataFrame:
    """Return each text's final ``score``, a partial baseline using only common word counts, and its ``rare`` words."""
    vocabulary_bc = broadcast(docs_df.sparkSession, model.vocabulary)

    @F.arrow_udf("double")
    def log_marginal(words: pa.Array) -> pa.Array:
        return pa.array(vocabulary_bc.value.log_marginals(words))

    common_words_bc = broadcast(
        docs_df.sparkSession,
        common_words_df.withColumn("log_prob", log_marginal("word"))
        .toArrow()
        .combine_chunks(),
    )
    end_count = model.texts
    end_log_prob = model.end_log_prob
    smoothed_total = model.tokens + SMOOTHING * (model.distinct_tokens + 1)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            distinct_words, codes, offsets = split_words(pc.ascii_lower(batch["text"]))
            word_stats = common_words_bc.value.select(["uses", "log_prob"]).take(
                pc.index_in(distinct_words, common_words_bc.value["word"])
            )
            counts, log_probs = (
                word_stats["uses"].fill_null(0).to_numpy(),
                word_stats["log_prob"].to_numpy().copy(),
            )
            is_rare = counts == 0
            log_probs[is_rare] = vocabulary_bc.value.log_marginals(
                distinct_words.filter(is_rare)
            )

            text_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            known_counts, base_scores, subword_scores = (
                np.bincount(text_indices, word_values[codes], len(batch))
                for word_values in (
                    ~is_rare,
                    np.log10((counts + SMOOTHING) / smoothed_total),
                    log_probs,
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets) + 1,
                    "n_known": known_counts.astype(np.int64) + (end_count > 0),
                    "base_score": base_scores
                    + math.log10((end_count + SMOOTHING) / smoothed_total),
                    "score": (subword_scores + end_log_prob) / math.log(10),
                    "rare": _count_words_per_text(
                        distinct_words,
                        codes[is_rare[codes]],
                        text_indices[is_rare[codes]],
                        len(batch),
                    ),
                }
            )

    texts_df = docs_df.select("doc_id", document_text().alias("text"))
    added_fields = StructType.fromDDL(
        "n_tokens bigint, n_known bigint, base_score double, score double, "
        "rare array<struct<word: string, times: bigint>>"
    )
    return texts_df.mapInArrow(
        score_batches, StructType([texts_df.schema["doc_id"], *added_fields])
    )


def _count_words_per_text(
    distinct_words: pa.Array,
    codes: np.ndarray,
    text_indices: np.ndarray,
    num_texts: int,
) -> pa.Array:
    """Return, for each text, a list of its distinct words and their counts (``times``)."""
    packed_keys, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    entries = pa.StructArray.from_arrays(
        [distinct_words.take(packed_keys & 0xFFFF_FFFF), counts], ["word", "times"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(packed_keys >> 32, np.arange(num_texts + 1)), entries
    )
