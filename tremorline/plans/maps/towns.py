"""Spatial joins of events with towns: nearest-town lookup and population exposure."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorline.functions.events import has_valid_magnitude
from tremorline.functions.geo import (
    EARTH_RADIUS_KM,
    to_cartesian,
    distance_km,
    has_valid_position,
)
from tremorline.operators.dedup import first_per_key
from tremorline.operators.grid import cube, explode_nearby_cells
from tremorline.operators.joins import lookup_join
from tremorline.session import materialize, repartition_if_small
from tremorline.sources.datasets import load

EXPOSURE_RADII_KM = (25, 50, 100)
# Grid cell width at the finest level. A cell at coarsening level n is 2**n times as wide.
_CELL_DEGREES = 360 / 512
_COARSENING_LEVELS = (6, 4, 2, 0)
_CELL_KEY = ["column", "row"]


def with_nearest_town(events: DataFrame, towns: DataFrame) -> DataFrame:
    """Add the ``town_id``, name (``town``) and ``distance_km`` of the nearest town, with no distance limit.

    Each grid cell gets a short list of candidate towns that could be nearest to a point in it, so
    events are enriched without being shuffled. Ties are broken by the smallest ``town_id``.
    """
    cell_cols = {
        "column": F.when(
            has_valid_position(), F.floor((F.col("longitude") + 180) / _CELL_DEGREES)
        ),
        "row": F.when(
            has_valid_position(), F.floor((F.col("latitude") + 90) / _CELL_DEGREES)
        ),
    }
    indexed_events = events.withColumns(cell_cols)
    candidates = _find_candidate_towns(
        materialize(indexed_events.select(*_CELL_KEY).dropna().distinct()), towns
    )

    def with_distance(town: Column) -> Column:
        distance = distance_km(town["longitude"], town["latitude"])
        return F.struct(
            distance.alias("distance_km"),
            town["town_id"].alias("town_id"),
            town["name"].alias("town"),
        )

    nearest = F.array_min(F.transform("towns", with_distance))
    enriched = lookup_join(indexed_events, candidates, _CELL_KEY, "left").withColumn(
        "nearest", nearest
    )
    return enriched.select(
        *events.columns, "nearest.town_id", "nearest.town", "nearest.distance_km"
    )


def _find_candidate_towns(occupied_cells: DataFrame, towns: DataFrame) -> DataFrame:
    """Collect the candidate nearest ``towns`` for each occupied cell, pruning from coarse to fine grid levels.

    By the triangle inequality, a town can be pruned when its distance from the cell centre exceeds
    that of the town nearest to the centre by more than the cell diagonal.
    """
    deduplicated_towns = first_per_key(
        towns.filter(has_valid_position()), ["longitude", "latitude"], ["town_id"]
    )
    candidates = deduplicated_towns.select(
        F.struct("town_id", "name", "longitude", "latitude").alias("town")
    )
    max_cell_degrees = _CELL_DEGREES * 2 ** _COARSENING_LEVELS[0]
    for name, degrees in zip(_CELL_KEY, (360, 180), strict=True):
        candidates = candidates.withColumn(
            name,
            F.explode(F.sequence(F.lit(0), F.lit(int(degrees / max_cell_degrees)))),
        )

    for parent_level, level in zip(
        (_COARSENING_LEVELS[0], *_COARSENING_LEVELS), _COARSENING_LEVELS
    ):
        parent_cols = [
            F.shiftright(name, parent_level).alias(name) for name in _CELL_KEY
        ]
        child_cell = F.struct(
            *(F.shiftright(name, level).alias(name) for name in _CELL_KEY)
        )
        child_cells = occupied_cells.select(*parent_cols, child_cell.alias("part"))
        cell_degrees = _CELL_DEGREES * 2**level
        with_centres = candidates.join(child_cells.distinct(), _CELL_KEY).select(
            "part.*",
            "town",
            ((F.col("part.column") + 0.5) * cell_degrees - 180).alias("longitude"),
            F.least((F.col("part.row") + 0.5) * cell_degrees - 90, F.lit(90.0)).alias(
                "latitude"
            ),
        )
        diagonal_km = math.radians(cell_degrees) * math.sqrt(2) * EARTH_RADIUS_KM
        distances = with_centres.select(
            *_CELL_KEY,
            "town",
            distance_km("town.longitude", "town.latitude").alias("km"),
        )
        with_min_distance = distances.withColumn(
            "nearest_km", F.min("km").over(Window.partitionBy(*_CELL_KEY))
        )
        candidates = with_min_distance.filter(
            F.col("km") <= F.col("nearest_km") + diagonal_km
        ).select(*_CELL_KEY, "town")
    return candidates.groupBy(*_CELL_KEY).agg(F.collect_list("town").alias("towns"))


def compute_population_exposure(
    events: DataFrame, towns: DataFrame, min_magnitude: float = 4.0
) -> DataFrame:
    """Return the number of towns within 100 km of each event and the population within each exposure radius.

    Only events with a valid position and a magnitude of at least ``min_magnitude`` are included.
    """
    max_radius_km = max(EXPOSURE_RADII_KM)
    towns_by_site = towns.filter(has_valid_position()).groupBy("longitude", "latitude")
    site_totals = towns_by_site.agg(
        F.count("*").alias("towns"),
        F.sum(F.greatest("population", F.lit(0))).alias("people"),
    )
    indexed_sites = explode_nearby_cells(
        site_totals.withColumns(to_cartesian()), 2 * max_radius_km, max_radius_km
    ).select("cube", F.struct(*site_totals.columns).alias("site"))
    eligible_events = events.filter(
        has_valid_position() & has_valid_magnitude(min_magnitude)
    ).withColumns(to_cartesian())
    indexed_events = eligible_events.select(
        "id",
        "magnitude",
        "longitude",
        "latitude",
        cube(2 * max_radius_km).alias("cube"),
    )
    pairs = lookup_join(indexed_events, indexed_sites, ["cube"], "left")

    def sum_within_radius(measure: str, radius_km: int) -> Column:
        contribution = F.when(
            F.col("km") <= radius_km, F.col(f"site.{measure}")
        ).otherwise(0)
        return F.sum(contribution).alias(f"{measure}_{radius_km}km")

    distances = pairs.withColumn("km", distance_km("site.longitude", "site.latitude"))
    return distances.groupBy("id", "magnitude").agg(
        sum_within_radius("towns", max_radius_km),
        *(sum_within_radius("people", radius_km) for radius_km in EXPOSURE_RADII_KM),
    )


def nearest_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored event with its nearest town and the distance to it."""
    events = repartition_if_small(
        load(spark, data_dir, "earthquakes").select("id", "longitude", "latitude")
    )
    return with_nearest_town(events, load(spark, data_dir, "towns")).drop(
        "longitude", "latitude"
    )


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population near each stored event of magnitude 4 or more."""
    return compute_population_exposure(
        load(spark, data_dir, "earthquakes"), load(spark, data_dir, "towns")
    )
