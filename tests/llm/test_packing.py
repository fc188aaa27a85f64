"""Tests that sequence packing preserves all tokens, respects capacity and minimizes padding."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tremorline.llm import packing
from tremorline.llm.packing import assemble_sequences, pack_best_fit
from tremorline.llm.queries import TOKENIZER_FILE, packed_pieces, resolve_tokenizer_path
from tremorline.llm.tokens import tokenize_pieces


def check_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the sorted sequence lengths."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    totals = []
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= capacity
        totals.append(total)
    return sorted(totals)


def items(spark, lengths: list[int], num_partitions: int):
    return spark.range(len(lengths), numPartitions=num_partitions).withColumn(
        "length", F.get(F.lit(lengths), "id")
    )


def test_pieces_match_tokenizer_output_and_pack_efficiently(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    expected = []
    for doc in read_rows(corpus_dir):
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed = packed_pieces(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert len(check_sequence_lengths(packed, 2048)) <= math.ceil(
        1.005 * sum(row.length for row in packed) / 2048
    )


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, file):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\u2003",
        "a",
        "é",
        "语",
        "1",
        "'s",
        "!",
        "<|endoftext|>",
    ]
    parts += [
        "\u2028",
        "\u202f",
        "\u205f",
        "\u3000",
        "\u1680",
        "\r",
        "ü",
        "ß",
        "t",
        "'",
        "|",
        ".",
        "ll",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(10_000)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file))
    pieces = tokenize_pieces(
        make_df(spark, enumerate(texts)).coalesce(2),
        resolve_tokenizer_path(file),
        end_id=7,
    ).collect()
    assert {
        row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in pieces
    } == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for doc_id, text in enumerate(texts)
    }


def test_assigns_item_to_best_fit_bin(spark):
    assert check_sequence_lengths(
        pack_best_fit(items(spark, [12, 9, 9, 2], 1), capacity=20).collect(), 20
    ) == [12, 20]


def test_tree_merges_partial_bins_across_partitions(spark):
    assert check_sequence_lengths(
        pack_best_fit(items(spark, [10] * 8, 8), capacity=80, fan_in=2).collect(), 80
    ) == [80]


def test_packs_all_items_when_batch_limit_is_exceeded(spark, monkeypatch, set_option):
    monkeypatch.setattr(packing, "ITEMS_PER_FIT", 5)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    lengths = random.Random(0).choices(range(1, 101), k=200)
    packed = pack_best_fit(items(spark, lengths, 4), capacity=100, fan_in=2).collect()
    assert sorted(row.id for row in packed) == list(range(200)) and sum(
        check_sequence_lengths(packed, 100)
    ) == sum(lengths)


def test_merges_all_partial_bins_when_batch_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_FIT", 5)
    lengths = [70] * 8 + [30] * 8 + [25] * 8
    assert (
        check_sequence_lengths(
            pack_best_fit(items(spark, lengths, len(lengths)), capacity=100).collect(),
            100,
        )
        == [100] * 10
    )


def test_merging_partial_bins_matches_single_batch_packing(
    spark, monkeypatch, set_option
):
    lengths = random.Random(0).choices(range(61), k=600)
    single_batch_lengths = check_sequence_lengths(
        pack_best_fit(items(spark, lengths, 1), capacity=100).collect(), 100
    )
    monkeypatch.setattr(packing, "ITEMS_PER_FIT", 1)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert (
        check_sequence_lengths(
            pack_best_fit(items(spark, lengths, 4), capacity=100).collect(), 100
        )
        == single_batch_lengths
    )


def test_handles_null_lengths_ties_and_conflicting_columns(spark):
    pieces_df = with_conflicting_columns(
        spark.createDataFrame([(None,), (0,), (5,), (5,), (5,)], "length int")
    )
    packed_df = pack_best_fit(pieces_df.withColumn("OFFSET", F.lit("old")), capacity=10)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert check_sequence_lengths(
        packed_df.filter("row = 'mine' AND bin = 'mine'").collect(), 10
    ) == [5, 10]


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(PythonException, match="between 0 and 10"):
        pack_best_fit(items(spark, [11], 1), capacity=10)


def test_sequences_round_trip_with_null_and_duplicate_ids(spark):
    rows = [
        (None, prose(0, 9)),
        (1, prose(1, 9)),
        (1, prose(1, 9)),
        *enumerate(EDGE_CASE_TEXTS[:8]),
    ]
    path = resolve_tokenizer_path(TOKENIZER_FILE)
    packed_df = pack_best_fit(
        tokenize_pieces(
            with_conflicting_columns(make_df(spark, rows)).coalesce(2), path, 64
        ),
        capacity=64,
    )
    tokenizer = Tokenizer.from_file(path)
    decoded = [
        (doc_id, tokenizer.decode(token_ids[:-1].tolist()))
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, token_ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.token_ids, "<u4"), sequence.offsets[1:]),
        )
    ]
    assert sorted(decoded, key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=str
    )
