"""Two-pass exact deduplication, using a Bloom filter to keep unique texts out of the shuffle.

Uses only built-in Spark functions. Texts are duplicates if they are identical after
lowercasing ASCII letters. Null is treated as an empty string.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.llm.columns import lower_ascii, unpack_row, pack_row
from tremorline.operators.dedup import first_per_key
from tremorline.operators.joins import lookup_join
from tremorline.session import materialize

# Maximum number of 64-bit blocks to broadcast. Fits about ten million duplicated texts at a 1% false positive rate.
MAX_FILTER_BLOCKS = 2**21
_ROWS_PER_FILTER_BLOCK = 4
# A block of the counting filter has one word per hash function, each holding fifteen 4-bit counters.
_NUM_HASHES = 4
_COUNTERS_PER_WORD = 15
_MAX_COUNTER_VALUE = 15
_LOW_BITS_MASK = 0x111_1111_1111_1111


def find_exact_duplicates(
    docs_df: DataFrame, max_filter_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    In each duplicate group, the row with the largest id is kept, with null ids ranked lowest. If several
    rows share that id, exactly one of them is kept. Texts are compared in full regardless of length, and
    null text is treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    # The surrogate id distinguishes identical rows. Materializing keeps it stable.
    row_id = F.monotonically_increasing_id()
    hashed_df = materialize(
        docs_df.select(
            F.struct("doc_id", row_id.alias("serial")).alias("own"), _text_digest()
        )
    )
    unique_df, candidates_df = split_duplicate_candidates(
        hashed_df, F.col("digest"), max_filter_blocks
    )
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("own").alias("keeper"), F.count("*").alias("group_size")
    )
    joined_df = lookup_join(
        candidates_df, groups_df.filter("group_size > 1"), ["digest"], "left"
    )
    canonical = F.coalesce("keeper", "own")
    return unique_df.unionByName(joined_df, allowMissingColumns=True).select(
        "own.doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical["serial"] == F.col("own.serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, max_filter_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """Return the full rows kept by :func:`find_exact_duplicates`. Only duplicate candidates are shuffled."""
    packed_df = docs_df.select(pack_row(), "doc_id", "text")
    unique_df, candidates_df = split_duplicate_candidates(
        packed_df, _normalised_text(), max_filter_blocks
    )
    deduplicated_df = first_per_key(
        candidates_df.select("row", "doc_id", _text_digest()),
        ["digest"],
        [F.desc_nulls_last("doc_id")],
    )
    return unpack_row(unique_df.select("row").union(deduplicated_df.select("row")))


def split_duplicate_candidates(
    df: DataFrame, key: Column, max_filter_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is definitely unique and those whose key may be duplicated.

    The first pass adds every key to a distributed counting Bloom filter sized from the row count.
    Counters incremented at least twice form a standard Bloom filter, which is folded to at most
    ``max_filter_blocks`` and broadcast for the second pass. Folding can only add false positives,
    so too low a limit increases shuffle volume but never affects correctness.
    """
    fingerprinted_df = df.withColumn("fingerprint", F.xxhash64(key))
    required_blocks = df.count() // _ROWS_PER_FILTER_BLOCK + 1
    folded_blocks = min(required_blocks, max_filter_blocks)
    full_filter_df = _build_duplicate_filter(
        fingerprinted_df, blocks=-(-required_blocks // folded_blocks) * folded_blocks
    )
    bloom_df = full_filter_df.groupBy(
        (F.col("block") % folded_blocks).alias("block")
    ).agg(F.bit_or("bits").alias("bits"))
    bloom_df = F.broadcast(materialize(bloom_df))

    probe_mask = _interleave_words(
        [_counter_mask(hash_index) for hash_index in range(_NUM_HASHES)]
    )
    is_hit = (F.pmod("fingerprint", F.lit(folded_blocks)) == F.col("block")) & (
        F.col("bits").bitwiseAND(probe_mask) == probe_mask
    )
    return tuple(
        fingerprinted_df.join(bloom_df, is_hit, how).drop("fingerprint")
        for how in ("left_anti", "left_semi")
    )


def _build_duplicate_filter(df: DataFrame, blocks: int) -> DataFrame:
    """Build a Bloom filter of duplicated keys. Counters are packed into words, so partial filters merge with a sum."""
    counter_sums = [
        F.try_sum(_counter_mask(hash_index)).alias(f"counters_{hash_index}")
        for hash_index in range(_NUM_HASHES)
    ]
    counters_df = df.groupBy(F.pmod("fingerprint", F.lit(blocks)).alias("block")).agg(
        F.count("*").alias("keys"), *counter_sums
    )
    duplicate_masks = [
        _counters_above_one(F.col(f"counters_{hash_index}"))
        for hash_index in range(_NUM_HASHES)
    ]
    # A counter may have overflowed if the block has more keys than a counter can hold, so set all of its bits.
    bits = F.when(F.col("keys") > _MAX_COUNTER_VALUE, -1).when(
        F.least(*duplicate_masks) > 0, _interleave_words(duplicate_masks)
    )
    return counters_df.select("block", bits.alias("bits")).dropna()


def _counter_mask(hash_index: int) -> Column:
    """Return a word in which only the counter selected by this hash function is set to one."""
    return F.expr(
        f"shiftleft(1L, 4 * int(pmod(xxhash64(fingerprint, {hash_index}), {_COUNTERS_PER_WORD})))"
    )


def _counters_above_one(counters: Column) -> Column:
    upper_bits = reduce(
        Column.bitwiseOR, (F.shiftright(counters, shift) for shift in (1, 2, 3))
    )
    return upper_bits.bitwiseAND(_LOW_BITS_MASK)


def _interleave_words(words: list[Column]) -> Column:
    """Interleave words into one block. Each word must use only the lowest bit of each counter."""
    return reduce(
        Column.bitwiseOR, (F.shiftleft(word, index) for index, word in enumerate(words))
    )


def _normalised_text() -> Column:
    return F.coalesce(lower_ascii(F.col("text")), F.lit(""))


def _text_digest() -> Column:
    return F.unhex(F.sha2(_normalised_text(), 256)).alias("digest")
