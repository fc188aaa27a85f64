"""Turning documents into pieces of token ids that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from string import ascii_letters, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tremorline.llm.batches import sizes_to_offsets, get_utf8_buffer, slice_batches
from tremorline.llm.columns import document_text
from tremorline.llm.shipping import broadcast

_SLICE_BYTES = 2**20
_CACHE_BYTES = 24 * 2**20
_WORDS_PER_CALL = 2_000
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class TokenizationPlan(NamedTuple):
    """Texts, and the function that turns their batches into pieces of this ``schema`` inside a task."""

    texts: DataFrame
    cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode every text with a ``tokenizers`` file, append ``end_id``, and cut what exceeds ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``piece`` from 0, ``start`` and ``length`` in tokens, and
    ``token_ids`` as little-endian unsigned 32-bit integers. Only a document's first piece can be
    short. A null or empty text gives the end token alone. Every row is encoded, also if its id is
    null or repeated, and an empty table gives no pieces.
    """
    texts, cut, schema = plan_tokenization(docs, tokenizer_path, max_tokens, end_id)
    return texts.mapInArrow(cut, schema)


def plan_tokenization(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> TokenizationPlan:
    """The parts of :func:`tokenize_pieces`, for a caller that goes on with the pieces in the same Python worker."""
    encoder = broadcast(
        docs.sparkSession,
        _CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, bounds = encoder.value.encode(batch["text"])
            ended = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
            yield _split_into_pieces(
                batch["doc_id"], ended, np.diff(bounds) + 1, max_tokens
            )

    texts = docs.select("doc_id", document_text().alias("text"))
    added = StructType.fromDDL(
        "piece int, start bigint, length bigint, token_ids binary"
    )
    return TokenizationPlan(texts, cut, StructType([texts.schema["doc_id"], *added]))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    counts = -(-sizes // max_tokens)
    doc = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(doc)) - sizes_to_offsets(counts)[doc]
    length = np.where(piece == 0, (sizes[doc] - 1) % max_tokens + 1, max_tokens)
    bounds = sizes_to_offsets(length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc),
            "piece": piece.astype(np.int32),
            "start": bounds[:-1] - sizes_to_offsets(sizes)[doc],
            "length": length,
            "token_ids": [part.tobytes() for part in np.split(ids, bounds[1:-1])],
        }
    )


def _build_boundary_table(settings: dict) -> np.ndarray:
    """For each byte and the next, whether the tokenizer with these settings is sure to cut between them."""
    is_boundary = np.zeros((256, 256), bool)
    splitter = settings["pre_tokenizer"] or {}
    added = settings["added_tokens"]
    splits_plainly = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    looks_around = any(token["rstrip"] or token["single_word"] for token in added)
    if splits_plainly and not (
        settings["normalizer"] or splitter["add_prefix_space"] or looks_around
    ):
        # These bytes end no white-space character in UTF-8.
        visible = [
            *range(0x21, 0x7F),
            *range(0x8B, 0x9F),
            *range(0xA1, 0xA8),
            *range(0xAA, 0xAF),
            *range(0xB0, 0xC0),
        ]
        is_boundary[np.ix_(visible, list(b" \t\r\n"))] = True
        is_boundary[
            np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))
        ] = True
    for token in added:
        spelling = list(token["content"].encode())
        is_boundary[spelling[:-1], spelling[1:]] = False
    return is_boundary


class _CachingEncoder:
    """Gives a tokenizer's own ids, but encodes a recurring word only once per worker.

    A byte-level tokenizer's texts are cut into words where it would cut them itself. Any other kind is
    given whole texts.
    """

    def __init__(self, definition: str):
        self._is_boundary = _build_boundary_table(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = pa.chunked_array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the bounds of each text among them."""
        data, bounds = get_utf8_buffer(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = self._is_boundary.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return (
            ids.flatten().to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(cuts, bounds)
            ],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # A task has one core, whatever the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Searching the cache for the words, and not the reverse, hashes only the smaller side.
        is_wanted = pc.is_in(self._words, words)
        cached = self._words.filter(is_wanted).combine_chunks()
        new = words.filter(pc.invert(pc.is_in(words, cached)))
        new_ids = []
        for first in range(0, len(new), _WORDS_PER_CALL):
            some = (
                new[first : first + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            new_ids.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        ids = pa.concat_arrays([self._ids.filter(is_wanted).combine_chunks(), *new_ids])
        if new_ids and self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, new])
            self._ids = pa.chunked_array([*self._ids.chunks, pa.concat_arrays(new_ids)])
        return ids.take(pc.index_in(words, pa.concat_arrays([cached, new])))
