"""Link events to their likely triggers using magnitude-dependent windows or nearest-neighbour proximity."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.geo import EARTH_RADIUS_KM, arc_to_chord
from tremorline.functions.time import DAY_MS, WEEK_MS
from tremorline.operators.event_groups import (
    STRONGEST_FIRST,
    EventGroups,
    PairBounds,
    located_events,
)
from tremorline.operators.graph import find_roots
from tremorline.operators.joins import lookup_join
from tremorline.session import create_scratch_dir
from tremorline.sources.datasets import load
from tremorline.sources.table import Table

# Gardner and Knopoff (1974) windows, as the slope and intercept of log10(window size) against magnitude.
WINDOW_KM_COEFFICIENTS = (0.1238, 0.983)
WINDOW_DAYS_COEFFICIENTS = (0.5409, -0.547)
LARGE_WINDOW_DAYS_COEFFICIENTS = (0.032, 2.7389)
LARGE_MAGNITUDE = 6.5

# The nearest-neighbour proximity of Zaliapin and Ben-Zion (2013), in years and km.
FRACTAL_DIMENSION = 1.6
PROXIMITY_THRESHOLD = 1e-5
TRIGGER_RADIUS_KM = 100.0
LOCATION_ERROR_KM = 0.1
_YEAR_MS = 365.25 * DAY_MS
_DIAMETER_KM = 2 * EARTH_RADIUS_KM
# Keeps the lower bound computed in Spark below the proximity computed in NumPy, despite rounding differences.
_ROUNDING_MARGIN = 1 - 1e-9


def decluster(events: DataFrame) -> DataFrame:
    """Flag events in the window of an earlier, larger event as ``dependent``; ``main_id`` is the strongest match."""

    def power_law(
        coefficients: tuple[float, float], magnitude: Column | np.ndarray
    ) -> Column | np.ndarray:
        slope, intercept = coefficients
        return 10.0 ** (slope * magnitude + intercept)

    def radius_km(magnitude: Column | np.ndarray) -> Column | np.ndarray:
        return power_law(WINDOW_KM_COEFFICIENTS, magnitude)

    def window_ms(magnitude: Column) -> Column:
        small_days = power_law(WINDOW_DAYS_COEFFICIENTS, magnitude)
        large_days = power_law(LARGE_WINDOW_DAYS_COEFFICIENTS, magnitude)
        return (
            F.when(magnitude < LARGE_MAGNITUDE, small_days).otherwise(large_days)
            * DAY_MS
        )

    def cost(bounds: PairBounds) -> np.ndarray:
        # Window length is not monotonic: it peaks just below LARGE_MAGNITUDE, where the formula changes.
        capped_magnitude = np.minimum(bounds.max_magnitude, LARGE_MAGNITUDE)
        max_window_days = np.maximum(
            (bounds.min_magnitude < LARGE_MAGNITUDE)
            * power_law(WINDOW_DAYS_COEFFICIENTS, capped_magnitude),
            (bounds.max_magnitude >= LARGE_MAGNITUDE)
            * power_law(LARGE_WINDOW_DAYS_COEFFICIENTS, bounds.max_magnitude),
        )
        is_earlier_and_larger = (bounds.max_magnitude > bounds.probe_magnitude) & (
            bounds.max_lag_ms > 0
        )
        is_within_radius = bounds.min_chord <= _DIAMETER_KM * np.sin(
            radius_km(bounds.max_magnitude) / _DIAMETER_KM
        )
        is_in_window = (
            is_earlier_and_larger
            & is_within_radius
            & (bounds.min_lag_ms <= max_window_days * DAY_MS)
        )
        return np.where(is_in_window, -bounds.max_magnitude, np.inf)

    def cost_lower_bound(magnitude: Column, lag_ms: Column, km: Column) -> Column:
        return -magnitude

    groups = EventGroups(located_events(events))
    matches = groups.best_match(
        groups.events, radius_km, window_ms, cost, STRONGEST_FIRST, cost_lower_bound
    )
    return matches.select(
        "id",
        "magnitude",
        F.col("matched").alias("dependent"),
        F.col("match_id").alias("main_id"),
    )


def write_declustered_catalog(events: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table with the full rows of the independent events, and return each event's classification."""
    classified = decluster(events)
    table.replace(
        lookup_join(
            events,
            classified.filter(~F.col("dependent")).select("id"),
            ["id"],
            "left_semi",
        )
    )
    return classified


def build_trigger_trees(events: DataFrame, min_magnitude: float = 2.0) -> DataFrame:
    """Build trees by linking each event to its nearest neighbour in the prior week, if below the proximity threshold."""
    max_chord = arc_to_chord(TRIGGER_RADIUS_KM)

    def cost(bounds: PairBounds) -> np.ndarray:
        years = np.maximum(bounds.min_lag_ms, 1) / _YEAR_MS
        km = np.maximum(
            np.arcsin(np.minimum(bounds.min_chord / _DIAMETER_KM, 1)) * _DIAMETER_KM,
            LOCATION_ERROR_KM,
        )
        proximity = years * km**FRACTAL_DIMENSION * 10.0**-bounds.max_magnitude
        is_recent = (bounds.max_lag_ms > 0) & (bounds.min_lag_ms <= WEEK_MS)
        is_close = (bounds.min_chord <= max_chord) & (proximity < PROXIMITY_THRESHOLD)
        return np.where(is_recent & is_close, proximity, np.inf)

    def cost_lower_bound(magnitude: Column, lag_ms: Column, km: Column) -> Column:
        km = F.greatest(km, F.lit(LOCATION_ERROR_KM))
        return (
            lag_ms
            / _YEAR_MS
            * km**FRACTAL_DIMENSION
            * 10.0**-magnitude
            * _ROUNDING_MARGIN
        )

    groups = EventGroups(located_events(events, min_magnitude))
    nearest_neighbours = groups.best_match(
        groups.events,
        lambda _: F.lit(TRIGGER_RADIUS_KM),
        lambda _: F.lit(WEEK_MS),
        cost,
        least_cost=cost_lower_bound,
    )
    with_roots = find_roots(
        nearest_neighbours.select("id", F.col("match_id").alias("parent_id"))
    )
    tree_sizes = with_roots.groupBy("root_id").agg(F.count("*").alias("tree_size"))
    return lookup_join(with_roots, tree_sizes, ["root_id"]).select(
        *with_roots.columns, "tree_size"
    )


def catalog_decluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the declustered catalogue and return whether each event is dependent on another."""
    return write_declustered_catalog(
        load(spark, data_dir, "earthquakes"),
        Table(spark, f"{create_scratch_dir(spark)}/declustered"),
    )


def aftershock_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely trigger and the tree root for each stored event of magnitude 2 or more."""
    return build_trigger_trees(load(spark, data_dir, "earthquakes"))
