"""Executor-side helpers for building, MinHash sketching and comparing word shingle sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from tremorline.llm.batches import split_words

# Number of MinHash values per sketch, each truncated to two bytes.
SKETCH_SIZE = 128
SKETCH_TYPE = np.dtype("<u2")
_HASH_MULTIPLIERS = np.array(
    [[xxh32_intdigest(b"", seed) | 1] for seed in range(SKETCH_SIZE)], np.uint32
)
_SHINGLE_BATCH_SIZE = 1024


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` lowercased words.

    A text shorter than ``width`` words yields one shingle of all its words, and a text without words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    distinct_words = words.distinct.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[words.codes]
    padded = np.insert(hashes, np.repeat(words.bounds[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        shingles ^= shingles >> np.uint64(31)
        shingles *= np.uint64(0x9E3779B97F4A7C15)
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]


def sketch(shingles: np.ndarray) -> bytes:
    """Compute a MinHash sketch. Two sketches match at each position with probability equal to the Jaccard similarity."""
    values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(SKETCH_SIZE, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (_HASH_MULTIPLIERS * values[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
            out=min_hashes,
        )
    return (min_hashes >> 1).astype(SKETCH_TYPE).tobytes()


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities of non-empty sets, using a matrix product over shared shingles."""
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros((len(sets), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[set_indices[batch_slice], columns[batch_slice] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def consensus_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles found in a majority of the sets. Near-duplicates are closer to this than to each other."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def similarity(shingles: np.ndarray, other: np.ndarray) -> float:
    """Compute the exact Jaccard similarity of two sets, at most one of which may be empty."""
    intersection_size = len(np.intersect1d(shingles, other, assume_unique=True))
    return intersection_size / (len(shingles) + len(other) - intersection_size)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
