"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorline.llm.batches import sizes_to_offsets, slice_batches, iter_text_slices
from tremorline.llm.columns import document_text, unpack_row, pack_row
from tremorline.llm.shipping import broadcast
from tremorline.operators.dedup import top_n_per_key

UNDETERMINED = "und"
_SLICE_BYTES = 2**19
# Three code points fit in one 64-bit key, so n-grams are counted without collisions.
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")


class LanguageProfiles(NamedTuple):
    """``ranks[i, j]`` is the rank of ``grams[i]`` in ``languages[j]``, or ``size`` if it is not in that profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, ngrams: np.ndarray, document_size: int) -> tuple[str, float]:
        """Return the language nearest to a text's n-grams and its margin as a fraction of the runner-up's distance."""
        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
        doc_profile = unique_ngrams[np.argsort(-counts, kind="stable")[:document_size]]
        row_indices = np.searchsorted(self.grams, doc_profile) % len(self.grams)
        ranks = self.ranks[row_indices]
        in_profile = (self.grams[row_indices] == doc_profile)[:, None] & (
            ranks < self.size
        )
        distances = np.where(
            in_profile, np.abs(ranks - np.arange(len(doc_profile))[:, None]), self.size
        ).sum(axis=0)
        nearest, runner_up = np.sort(
            np.append(distances, self.size * len(doc_profile))
        )[:2]
        return self.languages[distances.argmin()], (runner_up - nearest) / max(
            runner_up, 1
        )


def fit_profiles(
    docs_df: DataFrame, profile_size: int = 1_000, max_languages: int = 1_000
) -> LanguageProfiles:
    """Rank the ``profile_size`` most frequent 1- to 3-grams of each ``lang``, counted over its full texts.

    Rows with a null ``lang`` or no letters are ignored, duplicate rows are each counted, and ties
    are broken by code point. Only the profiles are collected to the driver, capped at the size of
    ``max_languages`` full profiles. Raises ``ValueError`` if they contain more languages than that.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                ngrams, counts = np.unique(
                    _extract_char_ngrams(texts)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "uses": counts,
                    }
                )

    labelled_df = docs_df.select(
        F.col("lang").cast("string"), document_text().alias("text")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang string, gram bigint, uses bigint"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("uses").alias("uses")
    )
    top_ngrams = (
        top_n_per_key(counts_df, ["lang"], [F.desc("uses"), "gram"], profile_size)
        .limit(profile_size * max_languages + 1)
        .toArrow()
    )
    languages, col_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")
    ngrams, row_indices = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams), len(languages)), profile_size, np.min_scalar_type(profile_size)
    )
    ranks[row_indices, col_indices] = top_ngrams["row_no"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, profile_size)


def identify_language(
    docs_df: DataFrame, profiles: LanguageProfiles, document_size: int = 400
) -> DataFrame:
    """Add ``lang_pred``, the language with the smallest out-of-place distance, and a ``score`` from 0 to 1.

    A document's profile is the ``document_size`` most frequent n-grams of its full text. The score
    is the relative margin over the runner-up. Ties score 0 and resolve to the first language by code point.
    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` is empty.
    Rows are classified independently, including duplicates, and empty input returns no rows. Input
    columns are preserved, except that existing ``lang_pred`` and ``score`` columns are replaced.
    """
    profiles_bc = broadcast(docs_df.sparkSession, profiles)
    doc_profile_size = min(document_size, profiles.size)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = []
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            chunk = texts[text_slice].to_pylist()
            ngrams, offsets = _extract_char_ngrams(chunk)
            for text, text_ngrams in zip(
                chunk, np.split(ngrams, offsets[1:-1], axis=1)
            ):
                is_classifiable = profiles_bc.value.languages and any(
                    map(str.isalpha, text)
                )
                predictions.append(
                    profiles_bc.value.identify(text_ngrams, doc_profile_size)
                    if is_classifiable
                    else (UNDETERMINED, 0.0)
                )
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    predictions_df = docs_df.select(
        pack_row(), predict_language(document_text()).alias("verdict")
    ).select("row", "verdict.*")
    return unpack_row(predictions_df, "lang_pred", "score")


def _extract_char_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's unigram, forward bigram and centred trigram keys, and each text's offsets into them."""
    code_points = np.frombuffer(
        f" {' '.join(texts)} ".encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    char_map = np.bincount(code_points)
    unique_code_points = np.flatnonzero(char_map)
    char_map[unique_code_points] = [
        _normalise_char(chr(code_point)) for code_point in unique_code_points
    ]
    normalised = char_map[code_points]
    letter_indices = np.flatnonzero(normalised != _WORD_BOUNDARY)
    ngrams = np.empty((3, len(letter_indices)), np.int64)
    ngrams[0] = normalised[letter_indices]
    ngrams[1] = ngrams[0] << _CODE_POINT_BITS | normalised[letter_indices + 1]
    ngrams[2] = normalised[letter_indices - 1] << 2 * _CODE_POINT_BITS | ngrams[1]
    return ngrams, np.searchsorted(
        letter_indices, sizes_to_offsets([len(text) + 1 for text in texts])
    )


def _normalise_char(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or the word boundary for any other character."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_BOUNDARY
    )
