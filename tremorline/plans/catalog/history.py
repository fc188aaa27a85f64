"""Event version history (SCD Type 2) for point-in-time queries of the catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import has_id, revision
from tremorline.operators.dedup import first_per_key
from tremorline.operators.ordered import ChunkedWindow
from tremorline.session import create_scratch_dir
from tremorline.sources.datasets import LAST_WEEK_START, load
from tremorline.sources.table import Table

TRACKED_FIELDS = ("magnitude", "longitude", "latitude", "depth", "status")


def build_version_history(arrivals: DataFrame) -> DataFrame:
    """Return one row per event version, collapsing consecutive revisions with unchanged tracked fields.

    A version is valid from ``valid_from_ms`` until ``valid_to_ms``, which is null for the current
    version. Duplicate revisions are resolved by keeping the first arrival.
    """
    updates = arrivals.filter(has_id()).select(
        "id", "arrival_id", revision().alias("valid_from_ms"), *TRACKED_FIELDS
    )
    revisions = first_per_key(
        updates.dropna(subset="valid_from_ms"), ["id", "valid_from_ms"], ["arrival_id"]
    )

    window = ChunkedWindow(["id"], ["valid_from_ms"])
    state = F.struct(*TRACKED_FIELDS)
    with_previous = window.annotate(revisions, before=window.previous(state))
    changes = with_previous.filter(~state.eqNullSafe(F.col("before"))).drop("before")
    versions = window.annotate(
        changes,
        version=window.running_sum(F.lit(1)),
        valid_to_ms=window.following(F.col("valid_from_ms")),
    )
    return versions.select(
        "id",
        F.col("version").cast("int"),
        *TRACKED_FIELDS,
        "valid_from_ms",
        "valid_to_ms",
    )


def as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """Return the version of each event that was valid at ``instant``."""
    instant_ms = F.unix_millis(F.lit(instant))
    is_expired = F.coalesce(F.col("valid_to_ms") <= instant_ms, F.lit(False))
    return history.filter((F.col("valid_from_ms") <= instant_ms) & ~is_expired)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of all arrivals to a table and read it back."""
    history = Table(spark, f"{create_scratch_dir(spark)}/history")
    history.replace(build_version_history(load(spark, data_dir, "quake_arrivals")))
    return history.read()


def catalog_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = LAST_WEEK_START
) -> DataFrame:
    """Return a snapshot of the catalogue at ``instant``, which defaults to the start of the last week."""
    return as_of(
        build_version_history(load(spark, data_dir, "quake_arrivals")), instant
    )
