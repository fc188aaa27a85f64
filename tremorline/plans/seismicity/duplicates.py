"""Detect duplicate reports of an earthquake by proximity in time and space, and by shared ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import has_valid_magnitude, split_distinct_items
from tremorline.functions.geo import to_cartesian, distance_km, has_valid_position
from tremorline.functions.numbers import floor_div
from tremorline.functions.time import has_event_time
from tremorline.operators.graph import connected_components
from tremorline.operators.grid import (
    bounding_box_aggregates,
    cube,
    distance_to_box,
    explode_nearby_cells,
)
from tremorline.operators.joins import lookup_join
from tremorline.session import materialize
from tremorline.sources.datasets import load


def find_duplicate_pairs(
    events: DataFrame, max_gap_ms: int = 16_000, max_km: float = 100.0
) -> DataFrame:
    """Return every pair of events from different networks that are close in both time and space.

    Events are binned by grid cube, time slot and network. Each event is first joined to one summary
    row per nearby bin, and then only to the events in other networks' bins that are in range. This
    avoids a self-join within a single network's swarm, however dense it is.
    """
    side_km, slot_ms = 4 * max_km, 4 * max_gap_ms
    valid_events = events.filter(
        has_event_time() & has_valid_position() & (F.col("net") != "")
    )
    reports = valid_events.select(
        "id", "net", "timestamp", "longitude", "latitude"
    ).withColumns(to_cartesian())
    binned = reports.withColumns(
        {
            "cube": cube(side_km),
            "slot": floor_div("timestamp", slot_ms),
            "other_net": F.col("net"),
        }
    )
    bin_key = ["cube", "slot", "other_net"]
    bin_bounds = F.struct(
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        *bounding_box_aggregates(),
    )
    bins = binned.groupBy(*bin_key).agg(bin_bounds.alias("bin"))

    earliest = F.col("timestamp") - max_gap_ms
    latest = F.col("timestamp") + max_gap_ms
    slots = F.sequence(floor_div(earliest, slot_ms), floor_div(latest, slot_ms))
    probes = explode_nearby_cells(reports, side_km, max_km).withColumn(
        "slot", F.explode(slots)
    )
    candidates = lookup_join(probes, bins, ["cube", "slot"]).filter(
        (F.col("net") < F.col("other_net"))
        & (F.col("bin.first_ms") <= latest)
        & (F.col("bin.last_ms") >= earliest)
        & (distance_to_box("bin") <= max_km)
    )
    event_columns = ["id", "timestamp", "longitude", "latitude"]
    other_events = binned.select(*bin_key, F.struct(*event_columns).alias("other"))
    pairs = lookup_join(
        other_events, candidates.select(*bin_key, *event_columns), bin_key
    ).select(
        F.least("id", "other.id").alias("id_a"),
        F.greatest("id", "other.id").alias("id_b"),
        F.abs(F.col("timestamp") - F.col("other.timestamp")).alias("gap_ms"),
        distance_km("other.longitude", "other.latitude").alias("distance_km"),
    )
    return pairs.filter(
        (F.col("gap_ms") <= max_gap_ms) & (F.col("distance_km") <= max_km)
    )


def assign_alias_groups(events: DataFrame) -> DataFrame:
    """Group rows that share an alias, directly or transitively, and mark one row per group as preferred.

    A row's aliases are its ``id`` and the entries in ``ids``. Reviewed rows are preferred, then those
    located by the most stations. Rows that share an alias are each linked to the one with the smallest
    id, so even a very common alias adds only one edge per row.
    """
    alias_array = F.array_remove(
        F.array_union(F.array("id"), split_distinct_items("ids")), ""
    )
    aliases = events.select("id", F.explode(alias_array).alias("name"))
    alias_stats = aliases.groupBy("name").agg(
        F.min("id").alias("b"), F.count("*").alias("bearers")
    )
    edges = lookup_join(aliases, alias_stats.filter("bearers > 1"), ["name"]).select(
        F.col("id").alias("a"), "b"
    )
    groups = connected_components(edges).toDF("id", "group_id")

    preference_key = F.struct(
        ~F.col("status").eqNullSafe("reviewed"),
        F.isnull("nst"),
        -F.col("nst").cast("bigint"),
        "id",
    )
    members = materialize(
        events.select("id", preference_key.alias("merit")).join(groups, "id", "left")
    )
    linked = members.filter(F.isnotnull("group_id"))
    summaries = linked.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("merit")["id"].alias("best_id")
    )
    grouped = lookup_join(linked, summaries, ["group_id"]).select(
        "id",
        "group_id",
        "group_size",
        (F.col("id") == F.col("best_id")).alias("preferred"),
    )
    return grouped.union(
        members.filter(F.isnull("group_id")).select("id", "id", F.lit(1), F.lit(True))
    )


def merge_aliases(events: DataFrame) -> DataFrame:
    """Deduplicate events to the preferred row of each alias group, with the group's size as ``reports``.

    ``magnitude_spread`` is the range of the group's valid magnitudes, and ``first_net`` is the network stored first.
    """
    members = assign_alias_groups(events).join(events, "id")
    valid_magnitude = F.when(has_valid_magnitude(), F.col("magnitude"))
    group_stats = members.groupBy("group_id").agg(
        (F.max(valid_magnitude) - F.min(valid_magnitude)).alias("magnitude_spread"),
        F.min_by("net", F.struct("created_at", "id")).alias("first_net"),
    )
    preferred = members.filter("preferred").join(group_stats, "group_id")
    return preferred.select(
        *events.columns,
        F.col("group_size").alias("reports"),
        "magnitude_spread",
        "first_net",
    )


def duplicate_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of stored events that are probably the same earthquake reported by two networks."""
    return find_duplicate_pairs(load(spark, data_dir, "earthquakes"))


def event_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every stored row to an alias group, which identifies a single earthquake."""
    return assign_alias_groups(load(spark, data_dir, "earthquakes"))


def merged_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue deduplicated across networks, with one row per earthquake."""
    return merge_aliases(load(spark, data_dir, "earthquakes"))
