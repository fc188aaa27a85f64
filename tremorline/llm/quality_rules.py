"""Quality rules with outlier thresholds fitted per language and source.

All three steps use only built-in Spark functions: compute text metrics, fit thresholds and apply them.
Input columns are preserved unless they share a name with an added column.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.llm.columns import WORD_PATTERN, document_text, unpack_row, pack_row
from tremorline.operators.joins import lookup_join
from tremorline.session import materialize, get_shuffle_partitions

SYMBOL_PATTERN = "[#*$%&|<>]"
# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.3%.
_SKETCH_SIZE = 1_024


class QualityRule(NamedTuple):
    """A rule that fails a document when its ``signal`` is a high outlier or, with ``fails_when_low``, a low one.

    ``signal`` is a SQL expression over the metric columns. ``least_spread`` is a floor on the interquartile
    range, for groups where nearly all documents have the same value (e.g. no symbols).
    """

    signal: str
    least_spread: float
    fails_when_low: bool = False


RULES = {
    "word_length": QualityRule("word_chars / n_words", 0.5, fails_when_low=True),
    "symbols": QualityRule("n_symbols / n_words", 0.03),
    "capitals": QualityRule("n_capitals / word_chars", 0.08),
    "repeated_lines": QualityRule("n_dup_lines / n_lines", 0.15),
    "repeated_words": QualityRule("n_repeat_words / n_words", 0.12),
}


def compute_text_metrics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the metrics used by the rules, computed over the full text. All counts are zero for null or empty text.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols`` and ``n_capitals``: characters matching ``SYMBOL_PATTERN``, and uppercase letters.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once.
    - ``base_failed``: whether the text is too short or too repetitive, regardless of language and source.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    token_cols = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
        ),
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    tokenized = docs.select(pack_row(), document_text().alias("text")).withColumns(
        token_cols
    )
    with_trigrams = tokenized.withColumn("windows", _sorted_trigrams(words))
    metrics = with_trigrams.select(
        "row", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    flagged = metrics.withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | is_repetitive | (F.col("n_words") == 0),
    )
    return unpack_row(flagged, *counts, "base_failed")


def fit_thresholds(
    metrics: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    tolerance: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return one row per ``lang`` and ``source``, with ``limits`` holding each rule's ``low`` and ``high`` bounds.

    The bounds are Tukey fences, ``tolerance`` interquartile ranges outside the quartiles of the documents
    that passed the base rules. Unlike a percentile cutoff, they drop nothing from a clean source. A group
    with fewer than ``min_docs`` such documents falls back to the merged sketches of its language, then of
    the corpus. A null language or source forms its own group, and duplicate rows are all counted.
    """
    # Use a salted two-stage aggregation so no single task merges every partition's sketches for a hot source.
    num_salts = math.isqrt(get_shuffle_partitions(metrics.sparkSession))
    sketches = (
        F.kll_sketch_agg_float(F.expr(rule.signal).cast("float"), _SKETCH_SIZE).alias(
            name
        )
        for name, rule in rules.items()
    )
    salted = metrics.filter(~F.col("base_failed")).withColumn(
        "salt", F.spark_partition_id() % num_salts
    )
    partial_stats = salted.groupBy(*_group_key(), "salt").agg(
        F.struct(F.count("*").alias("docs"), *sketches).alias("own")
    )

    merged_sketches = (
        F.kll_merge_agg_float(F.col("own")[name], _SKETCH_SIZE).alias(name)
        for name in rules
    )
    merged_stats = F.struct(F.sum("own.docs").alias("docs"), *merged_sketches).alias(
        "own"
    )
    group_stats = materialize(
        partial_stats.groupBy("lang_key", "source_key").agg(merged_stats)
    )
    language_stats = materialize(group_stats.groupBy("lang_key").agg(merged_stats))

    bounds = F.struct(
        *(
            _iqr_bounds(F.col("own")[name], rule, tolerance).alias(name)
            for name, rule in rules.items()
        )
    )
    bounds_if_enough_docs = F.when(F.col("own.docs") >= min_docs, bounds)
    corpus_bounds = (
        language_stats.agg(merged_stats)
        .select(F.when(F.col("own.docs") > 0, bounds))
        .scalar()
    )
    language_bounds = language_stats.select(
        "lang_key", bounds_if_enough_docs.alias("of_language")
    )
    group_bounds = group_stats.select(
        "lang_key", "source_key", bounds_if_enough_docs.alias("of_group")
    )
    limits = F.coalesce("of_group", "of_language", corpus_bounds).alias("limits")
    return lookup_join(group_bounds, language_bounds, ["lang_key"]).select(
        "lang_key.lang", "source_key.source", limits
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``, which is true if the document passes both ``rules`` and the base rules.

    Limits are inclusive. Rules are skipped for documents that failed the base rules or whose language
    and source have no thresholds. No rows are dropped, and empty input returns no rows.
    """
    signals = F.struct(
        *(F.expr(rule.signal).alias(name) for name, rule in rules.items())
    )
    rows = metrics.select(
        pack_row(),
        *_group_key(),
        F.when(~F.col("base_failed"), signals).alias("signals"),
    )
    joined = lookup_join(
        rows,
        thresholds.select(*_group_key(), "limits"),
        ["lang_key", "source_key"],
        "left",
    )

    def name_if_failed(name: str) -> Column:
        signal = F.col("signals")[name]
        limits = F.col("limits")[name]
        return F.when((signal < limits["low"]) | (signal > limits["high"]), name)

    evaluated = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*map(name_if_failed, rules)))
    )
    is_kept = ~F.col("row.base_failed") & (F.size("failed_rules") == 0)
    return unpack_row(evaluated.withColumn("kept", is_kept), "failed_rules", "kept")


def _group_key() -> list[Column]:
    """Build null-safe join keys. Structs containing nulls match in a join, whereas bare nulls do not."""
    return [F.struct(name).alias(f"{name}_key") for name in ("lang", "source")]


def _iqr_bounds(sketch: Column, rule: QualityRule, tolerance: float) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_float(sketch, F.lit(rank)).cast("double")
        for rank in (0.25, 0.75)
    )
    margin = tolerance * F.greatest(q3 - q1, F.lit(rule.least_spread))
    low = q1 - margin if rule.fails_when_low else F.lit(-math.inf)
    return F.struct(low.alias("low"), (q3 + margin).alias("high"))


def _sorted_trigrams(words: Column) -> Column:
    """Return each word trigram with its ``start`` index, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = (F.slice(words, i + 1, count).alias(f"word_{i}") for i in range(3))
    return F.sort_array(
        F.arrays_zip(
            *shifted, F.slice(F.sequence(F.lit(0), count), 1, count).alias("start")
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        first, second, third = (
            trigrams[index][f"word_{i}"] == trigrams[index - 1][f"word_{i}"]
            for i in range(3)
        )
        return third & second & first

    def get_pair_word_positions(index: Column) -> Column:
        return F.array(
            *(
                trigrams[index - lag]["start"] + offset
                for lag in range(2)
                for offset in range(3)
            )
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(trigrams) - 1), equals_previous
    )
    repeated_positions = F.array_distinct(
        F.flatten(F.transform(duplicate_indices, get_pair_word_positions))
    )
    return F.when(F.size(trigrams) > 1, F.size(repeated_positions)).otherwise(0)
