"""Repair and replay quarantined events that the table rejected."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.operators.dedup import first_per_key
from tremorline.operators.enrich import add_audit_timestamps
from tremorline.operators.joins import lookup_join
from tremorline.operators.validation import is_refused
from tremorline.plans.catalog.loading import create_scratch_table
from tremorline.plans.catalog.merging import ARRIVAL_ORDER, merge_new
from tremorline.schema import EVENT_COLUMNS, EVENT_FIELDS
from tremorline.session import create_scratch_dir
from tremorline.sources.datasets import PERIOD_END, load
from tremorline.sources.event_table import EventTable
from tremorline.sources.table import Table


def replay_quarantine(
    quarantine: Table, table: EventTable, outcomes: Table, now: datetime | None = None
) -> None:
    """Truncate oversized strings in quarantined arrivals and insert those whose id is not yet stored.

    Each arrival is recorded once in ``outcomes``: as recovered, as superseded by another row with the
    same id, or as unrepairable because the id itself is invalid. Outcomes are written first and drive
    the insert, so rerunning after an interruption gives the same result. The quarantine is not modified.
    """
    truncated_cols = {
        field.name: F.left(field.name, F.lit(field.limit))
        for field in EVENT_FIELDS
        if field.limit
    }
    truncated_cols.pop("id")
    repaired = quarantine.read().withColumns(truncated_cols)
    new_events = table.without_stored(
        first_per_key(repaired.filter(~is_refused()), ["id"], ARRIVAL_ORDER)
    )
    flagged = repaired.join(
        new_events.select("arrival_id", F.lit(True).alias("is_first")),
        "arrival_id",
        "left",
    )
    outcome = (
        F.when(is_refused(), "unrepairable")
        .when(F.col("is_first"), "recovered")
        .otherwise("superseded")
    )
    outcomes.append_missing(
        flagged.select("arrival_id", outcome.alias("outcome"), "id"), ARRIVAL_ORDER
    )

    recovered = repaired.join(
        outcomes.read().filter("outcome = 'recovered'"), "arrival_id", "left_semi"
    )
    table.insert_missing(add_audit_timestamps(recovered, now), ARRIVAL_ORDER)


def quarantine_replay(
    spark: SparkSession, data_dir: str, now: datetime = PERIOD_END
) -> DataFrame:
    """Merge the arrivals into a copy of the table, replay the rejected rows and return the outcome of each."""
    table = create_scratch_table(load(spark, data_dir, "earthquakes"))
    base_dir = create_scratch_dir(spark)
    quarantine = Table(spark, f"{base_dir}/refused")
    outcomes = Table(spark, f"{base_dir}/outcomes")
    merge_new(load(spark, data_dir, "quake_arrivals"), table, quarantine)
    replay_quarantine(quarantine, table, outcomes, now)
    stored = (
        table.read()
        .select(*EVENT_COLUMNS, "created_at")
        .join(outcomes.read(), "id", "left_semi")
    )
    return lookup_join(outcomes.read(), stored, ["id"], "left").select(
        "arrival_id", "outcome", *stored.columns
    )
