"""Reconcile the stored table against the message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import revision
from tremorline.operators.messages import decode_identified
from tremorline.session import repartition_if_small
from tremorline.sources.datasets import load


def reconcile(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return both revisions and a state (missing, table_only, stale or current) for each id in the topic or table."""
    by_id = decode_identified(messages).groupBy("id")
    topic_revisions = by_id.agg(
        F.count("*").alias("sent"), F.max(revision()).alias("topic_revision")
    )
    stored_revisions = stored.select(
        "id", revision().alias("stored_revision"), F.lit(True).alias("stored")
    )
    joined = topic_revisions.join(stored_revisions, "id", "full")
    state = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("sent").isNull(), "table_only")
        .when(
            F.col("topic_revision") > F.coalesce("stored_revision", F.lit(-1)), "stale"
        )
        .otherwise("current")
    )
    return joined.select(
        "id",
        F.coalesce("sent", F.lit(0)).alias("messages"),
        "topic_revision",
        "stored_revision",
        state.alias("state"),
    )


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic with the stored table to find missing or stale events."""
    return reconcile(
        repartition_if_small(load(spark, data_dir, "quake_messages")),
        load(spark, data_dir, "earthquakes"),
    )
