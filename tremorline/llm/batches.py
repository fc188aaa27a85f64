"""Utilities for processing Arrow batches of text on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``, which index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts that start within ``max_bytes`` of each other, to bound task memory usage."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // max_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches by applying :func:`iter_text_slices` to its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch["text"], max_bytes)
        )
        # Python workers are reused and would otherwise retain their peak memory in later stages.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes of non-null texts, and the offsets of each text."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = large_strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
