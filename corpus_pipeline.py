"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage.
Every stage except the last preserves its input columns, regardless of their names. Every stage
returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.llm.columns import unpack_row, pack_row, word_count
from tremorline.llm.exact_dedup import drop_exact_duplicates
from tremorline.llm.jaccard_join import drop_near_duplicates
from tremorline.llm.mixing import expand_to_training_order
from tremorline.llm.packing import pack_documents
from tremorline.llm.quality_classifier import fit_classifier, score_quality
from tremorline.llm.queries import (
    QUALITY_THRESHOLD,
    TOKENIZER_FILE,
    load_table,
    plan_standard_mix,
    resolve_tokenizer_path,
)
from tremorline.session import create_scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on their ``labels`` in ``sf_dir``.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. If there are
    no labels, all other texts are kept.
    """
    classifier = fit_classifier(docs, load_table(spark, sf_dir, "labels"))
    return unpack_row(
        score_quality(docs.select(pack_row(), "text"), classifier).filter(
            F.col("score") >= QUALITY_THRESHOLD
        )
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero, one or two times by the standard mix.

    Texts with no words are never sampled, null counts as a distinct source, and duplicate rows are
    treated as separate documents.
    """
    sized_docs = docs.select(pack_row(), "doc_id", "source", word_count().alias("size"))
    return unpack_row(expand_to_training_order(plan_standard_mix(sized_docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids`` and its position in a 2,048-token sequence.

    Each partition is packed independently, so documents that are close in the training order share
    sequences. A null or empty text is encoded as a single end token.
    """
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, writing each stage's output as Parquet to shared storage."""
    docs = load_table(spark, sf_dir)
    scratch_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
