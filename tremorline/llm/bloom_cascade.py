"""Bloom filter cascade for exact membership tests over a known universe of keys (Larisch et al., 2017).

The first level stores the member keys, the second stores the non-members that pass the first (its
false positives), the third stores the members that pass the second, and so on until a level has no
false positives. A key is a member if it passes an odd number of consecutive levels from the first.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.llm.batches import sizes_to_offsets
from tremorline.llm.shipping import broadcast
from tremorline.session import materialize

MAX_CASCADE_BYTES = 256 * 2**20
_LATER_LEVEL_HASHES = 4


class BloomLevel(NamedTuple):
    seed: int
    hashes: int
    words: np.ndarray

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        word_indices, bit_masks = _bit_positions(
            fingerprints, self.seed, self.hashes, len(self.words)
        )
        return (self.words[word_indices] & bit_masks).all(axis=0)


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    universe_size: int,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> list[BloomLevel]:
    """Build a cascade that distinguishes each ``key`` in ``members_df`` from every other ``key`` in ``universe_df``.

    Both inputs may contain duplicate keys, and ``universe_size`` can be an estimate. The universe is
    scanned once, and only keys that pass the first level are shuffled. Each member key takes about
    1.44 * log2(universe / members) + 12 bits. Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    included_df = materialize(
        members_df.select(_fingerprint(F.col("key")).alias("fingerprint")).distinct()
    )
    candidates_df = universe_df.select(_fingerprint(F.col("key")).alias("fingerprint"))
    levels: list[BloomLevel] = []
    while num_keys := included_df.count():
        # Size the first level to produce about as many false positives as there are member keys.
        num_hashes = (
            _LATER_LEVEL_HASHES
            if levels
            else max((universe_size // num_keys).bit_length(), 1)
        )
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        if 8 * num_words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(f"The cascade needs more than {max_bytes} bytes")
        levels.append(_build_level(included_df, len(levels), num_hashes, num_words))
        positives_df = candidates_df.filter(
            _make_probe_udf(included_df.sparkSession, levels[-1:])(
                F.array("fingerprint")
            )[0]
        )
        included_df, candidates_df = (
            materialize(positives_df.distinct().exceptAll(included_df)),
            included_df,
        )
    return levels


def check_membership(
    spark: SparkSession, levels: Sequence[BloomLevel], keys: Column
) -> Column:
    """Return a boolean array indicating which ``keys`` are members. All keys must be from the cascade's universe."""
    return _make_probe_udf(spark, levels)(F.transform(keys, _fingerprint))


def _fingerprint(key: Column) -> Column:
    """Hash a key to 128 bits, making collisions negligible even in very large corpora."""
    return F.struct(
        F.xxhash64(key).alias("start"), F.xxhash64(F.lit(1), key).alias("stride")
    )


def _make_probe_udf(
    spark: SparkSession, levels: Sequence[BloomLevel]
) -> Callable[[Column], Column]:
    broadcast_levels = broadcast(spark, list(levels))

    @F.arrow_udf("array<boolean>")
    def probe(keys: pa.Array) -> pa.Array:
        fingerprints = _fingerprints_to_numpy(keys.flatten())
        is_member = np.zeros(fingerprints.shape[1], bool)
        active_indices = np.arange(fingerprints.shape[1])
        for level in broadcast_levels.value:
            active_indices = active_indices[
                level.passes(fingerprints[:, active_indices])
            ]
            is_member[active_indices] ^= True
        return pa.ListArray.from_arrays(
            sizes_to_offsets(keys.value_lengths().to_numpy()), is_member
        )

    return probe


def _build_level(
    fingerprints_df: DataFrame, seed: int, num_hashes: int, num_words: int
) -> BloomLevel:
    """Build one Bloom filter on the executors, collecting only the aggregated 64-bit words to the driver."""

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, bit_masks = _bit_positions(
                _fingerprints_to_numpy(batch["fingerprint"]),
                seed,
                num_hashes,
                num_words,
            )
            yield pa.record_batch(
                {"word": word_indices.ravel(), "bit": bit_masks.ravel().view(np.int64)}
            )

    nonzero_words = (
        fingerprints_df.mapInArrow(compute_bit_masks, "word bigint, bit bigint")
        .groupBy("word")
        .agg(F.bit_or("bit"))
        .toArrow()
    )
    words = np.zeros(num_words, np.uint64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
    return BloomLevel(seed, num_hashes, words)


def _fingerprints_to_numpy(fingerprints: pa.StructArray) -> np.ndarray:
    return np.stack([field.to_numpy() for field in fingerprints.flatten()]).view(
        np.uint64
    )


def _bit_positions(
    fingerprints: np.ndarray, seed: int, num_hashes: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each hash function and key, in a filter of ``num_words`` words."""
    start, stride = fingerprints
    hashes = (
        start
        + np.arange(64 * seed + 1, 64 * seed + 1 + num_hashes, dtype=np.uint64)[:, None]
        * stride
    )
    # Apply the SplitMix64 finalizer.
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return ((hashes >> 6) % num_words).astype(np.int64), np.uint64(1) << (hashes & 63)
