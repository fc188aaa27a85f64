"""A quality classifier that compares a text's compressed size under dictionaries trained on good and bad text."""

from itertools import filterfalse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorline.llm.batches import iter_text_slices
from tremorline.llm.columns import document_text
from tremorline.llm.shipping import broadcast
from tremorline.operators.dedup import first_per_key
from tremorline.session import materialize

# Compress in blocks; otherwise back-references within a long text would outweigh the dictionary's effect.
_BLOCK_BYTES = 1024
# Additive smoothing for short, noisy texts: every text is counted as having this many extra incompressible bytes.
_NEUTRAL_BYTES = 128
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
_BAD, _GOOD = 0, 1


class CompressionClassifier(NamedTuple):
    """Zstandard dictionaries for bad and good text, and the logistic regression coefficients that calibrate the score."""

    dictionaries: tuple[bytes, bytes]
    coefficients: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        is_empty = np.array([not text for text in texts])
        return np.where(
            is_empty,
            0.0,
            _sigmoid(_compute_features(texts, self.dictionaries) @ self.coefficients),
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3_000,
    max_sample_bytes: int = 16 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
) -> CompressionClassifier:
    """Train a classifier from ``labels``, which map ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad).

    Training uses a deterministic sample of whole texts, limited per class to ``max_examples`` texts
    and ``max_sample_bytes`` in total. Calibration uses out-of-fold features, and weights the classes
    to match their distribution in the full label set.

    Null labels, ids with conflicting labels and ids without a document are ignored. Duplicate ids are
    deduplicated, keeping the first text in code point order. If either class has no examples, the model
    predicts the smoothed fraction of good labels for every text, or 0.5 if there are no labels.
    """
    labels_by_doc = labels.filter(F.col("quality").isin(_BAD, _GOOD)).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(
        F.min("quality").alias("label"), F.max("quality").alias("best")
    ).filter("label = best")
    valid_labels = materialize(
        consistent_labels.drop("best").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    counts = {_BAD: 0, _GOOD: 0} | dict(valid_labels.groupBy("label").count().collect())
    bad, good = examples = _sample_examples(
        docs, valid_labels, max_examples, max_sample_bytes
    )
    if not (bad and good):
        return CompressionClassifier(
            (b"", b""),
            np.array([np.log((counts[_GOOD] + 1) / (counts[_BAD] + 1)), 0, 0]),
        )

    cleaned_examples = _remove_shared_lines(examples)
    # Use the same size for both dictionaries so that a larger one does not bias the score.
    size = min(
        dictionary_bytes, *(sum(map(len, texts)) // 2 for texts in cleaned_examples)
    )
    features, classes = [], []
    for fold in range(_NUM_FOLDS):
        train_texts = (
            [text for i, text in enumerate(texts) if i % _NUM_FOLDS != fold]
            for texts in cleaned_examples
        )
        dictionaries = tuple(_train_dictionary(texts, size) for texts in train_texts)
        for label, texts in enumerate(examples):
            features.append(_compute_features(texts[fold::_NUM_FOLDS], dictionaries))
            classes += [label] * len(features[-1])
    weights = np.array([counts[_BAD] / len(bad), counts[_GOOD] / len(good)])[classes]
    # Platt's smoothed targets keep the coefficients finite when the classes are perfectly separable.
    targets = np.array([1 / (len(bad) + 2), (len(good) + 1) / (len(good) + 2)])[classes]
    coefficients = _fit_logistic(
        np.concatenate(features), targets, weights / weights.mean()
    )
    return CompressionClassifier(
        tuple(_train_dictionary(texts, size) for texts in cleaned_examples),
        coefficients,
    )


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add ``score``, the probability that the full text is good quality.

    Null or empty texts score 0, and identical texts get the same score. Every row, including duplicates, is
    scored independently, and empty input returns no rows. Other columns are preserved, but an existing
    ``score`` is overwritten.
    """
    broadcast_classifier = broadcast(docs.sparkSession, classifier)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch_slice in iter_text_slices(texts):
            scores[batch_slice] = broadcast_classifier.value.score(
                texts[batch_slice].to_pylist()
            )
        return pa.array(scores)

    return docs.withColumn("score", score(document_text().cast("binary")))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[bytes], list[bytes]]:
    order = [F.xxhash64("doc_id"), "doc_id"]
    bad, good = (
        labels.filter(F.col("label") == label).orderBy(*order).limit(max_examples)
        for label in (_BAD, _GOOD)
    )
    texts = docs.select("doc_id", document_text().cast("binary").alias("text"))
    sampled = first_per_key(
        texts.join(F.broadcast(bad.union(good)), "doc_id"), ["doc_id"], ["text"]
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy(*order)
    )
    candidates = sampled.filter(F.length("text").between(1, max_bytes)).withColumn(
        "so_far", cumulative_bytes
    )
    rows = sorted(
        candidates.filter(F.col("so_far") <= max_bytes).collect(),
        key=lambda row: row.so_far,
    )
    return tuple(
        [bytes(row.text) for row in rows if row.label == label]
        for label in (_BAD, _GOOD)
    )


def _remove_shared_lines(
    examples: tuple[list[bytes], list[bytes]],
) -> list[list[bytes]]:
    """Remove lines found in both classes, since shared boilerplate would favor whichever dictionary included it."""
    shared = set.intersection(
        *({line for text in texts for line in text.split(b"\n")} for texts in examples)
    )
    return [
        [
            b"\n".join(filterfalse(shared.__contains__, text.split(b"\n")))
            for text in texts
        ]
        for texts in examples
    ]


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    blocks = [block for text in texts for block in _split_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to using the raw text as the dictionary.
        return b"".join(blocks)[:size]


def _compute_features(
    texts: list[bytes], dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Return per text: an intercept, the bytes the good dictionary saves over the bad one, and its compressed size.

    The last two are normalized by text length. The compressed size indicates how large the difference
    could have been, which is close to zero for highly repetitive text.
    """
    compressed_sizes = []
    for dictionary in dictionaries:
        settings = {"write_dict_id": False, "write_content_size": False}
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(dictionary), **settings
        ).compress
        frame_overhead = len(compress(b""))
        compressed_sizes.append(
            [
                sum(
                    len(compress(block)) - frame_overhead
                    for block in _split_blocks(text)
                )
                for text in texts
            ]
        )
    bad_ratio, good_ratio = np.add(compressed_sizes, _NEUTRAL_BYTES) / np.add(
        list(map(len, texts)), _NEUTRAL_BYTES
    )
    return np.column_stack([np.ones(len(texts)), bad_ratio - good_ratio, good_ratio])


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method with step halving."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefficients, improvement = np.zeros(features.shape[1]), np.inf
    while improvement > 1e-9:
        predicted = _sigmoid(features @ coefficients)
        hessian = (features.T * weights * predicted * (1 - predicted)) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (weights * (targets - predicted)), rcond=None
        )[0]
        while (improvement := loss(coefficients) - loss(coefficients + step)) < 0:
            step /= 2
        coefficients = coefficients + step
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
