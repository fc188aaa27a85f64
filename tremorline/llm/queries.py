"""Predefined queries that run the corpus operators on the tables in a data directory."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.llm.columns import word_count
from tremorline.llm.exact_dedup import find_exact_duplicates
from tremorline.llm.jaccard_join import find_near_duplicates
from tremorline.llm.language import fit_profiles, identify_language
from tremorline.llm.lattice import Vocabulary
from tremorline.llm.lm_scoring import fit_language_model, score_texts
from tremorline.llm.mixing import plan_curriculum
from tremorline.llm.packing import pack_best_fit
from tremorline.llm.quality_classifier import fit_classifier, score_quality
from tremorline.llm.quality_rules import (
    apply_thresholds,
    fit_thresholds,
    compute_text_metrics,
)
from tremorline.llm.tokens import tokenize_pieces
from tremorline.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tremorline.operators.ordered import assign_row_numbers
from tremorline.session import materialize, apply_sql_settings

TOKENIZER_FILE = "byte_bpe_50k.json"
VOCABULARY_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.5
# Weights are assigned to sources round-robin. The mix is 1.5x the corpus size and uses each document at most twice.
MIX_WEIGHTS = [3.0, 1.0, 2.0]
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
URL_RULES = [
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
]


def load_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return apply_sql_settings(spark).read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a curriculum for documents with a ``size``. Weights start uniform and shift to average ``MIX_WEIGHTS``."""
    sources, _ = assign_row_numbers(
        materialize(docs.select("source").distinct()),
        [F.asc_nulls_last("source")],
        "place",
    )
    mean_weight = F.lit(MIX_WEIGHTS)[(F.col("place") % len(MIX_WEIGHTS)).cast("int")]
    initial_weight = F.lit(min(MIX_WEIGHTS))
    schedules = sources.select(
        "source",
        F.array(initial_weight, 2 * mean_weight - initial_weight).alias("weights"),
    )
    return plan_curriculum(docs, schedules, MIX_BUDGET, MIX_MAX_EPOCHS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, returning each piece's placement and token id checksum."""
    pieces = tokenize_pieces(
        load_table(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    # Without token ids, the pieces are cheap to rebalance into fewer partitions, which pack more tightly.
    return pack_best_fit(digests.hint("rebalance"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the documents."""
    docs = load_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical row among those with identical text."""
    return find_exact_duplicates(load_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the standard mix, ordered by first occurrence."""
    doc_sizes = materialize(
        load_table(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    plan = plan_standard_mix(doc_sizes).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    position_cols = {
        "first_position": F.get("positions", 0),
        "last_position": F.try_element_at("positions", F.lit(-1)),
    }
    return (
        plan.withColumns(position_cols)
        .drop("positions")
        .orderBy(F.asc_nulls_last("first_position"), "doc_id")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, using a classifier trained on two thirds of the labels."""
    docs = load_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    classifier = fit_classifier(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at 0.8 Jaccard similarity on five-word shingles."""
    return find_near_duplicates(load_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return apply_url_rules(
        load_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether they pass the thresholds for its language and source."""
    docs = load_table(spark, data_dir).select("doc_id", "lang", "source", "text")
    metrics = materialize(compute_text_metrics(docs).drop("text"))
    return apply_thresholds(metrics, fit_thresholds(metrics)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under language models trained on four fifths of the documents."""
    docs = load_table(spark, data_dir)
    held_out = _in_fold(1, of=5)
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
    )
    model = fit_language_model(docs.filter(~held_out), vocabulary)
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a row is in ``fold``, by the CRC-32 of its id modulo the fold count ``of``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
