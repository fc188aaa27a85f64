"""Filter events by insert time, event time, magnitude and area.

The individual filters compare plain columns with literals, so Spark pushes them down to the Parquet scan.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.functions.geo import has_valid_position
from tremorline.functions.numbers import clamp
from tremorline.functions.time import utc_date
from tremorline.operators.joins import lookup_join

_GRID_DEGREES = 4
_BOUND_COLUMNS = ("min_magnitude", "max_magnitude", "west", "south", "east", "north")


class BoundingBox(NamedTuple):
    """A bounding box with inclusive edges. It crosses the antimeridian when ``west`` exceeds ``east``."""

    west: float
    south: float
    east: float
    north: float


def filter_by_lookback(events: DataFrame, hours: float, as_of: datetime) -> DataFrame:
    """Return events inserted at or after ``as_of`` minus ``hours``, pruning older ``created_date`` partitions."""
    start = F.lit(as_of - timedelta(hours=hours))
    recent_events = events.filter(F.col("created_at") >= start)
    return (
        recent_events.filter(F.col("created_date") >= utc_date(start))
        if "created_date" in events.columns
        else recent_events
    )


def in_time_range(start: datetime, end: datetime) -> Column:
    """Return whether the event time is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (F.col("timestamp") >= F.unix_millis(F.lit(start))) & (
        F.col("timestamp") < F.unix_millis(F.lit(end))
    )


def in_magnitude_range(min_inclusive: float, max_exclusive: float) -> Column:
    return (F.col("magnitude") >= min_inclusive) & (F.col("magnitude") < max_exclusive)


def in_bounding_box(box: BoundingBox) -> Column:
    within_west = F.col("longitude") >= box.west
    within_east = F.col("longitude") <= box.east
    in_longitude_range = (
        within_west | within_east if box.west > box.east else within_west & within_east
    )
    return (
        has_valid_position()
        & in_longitude_range
        & F.col("latitude").between(box.south, box.north)
    )


def match_searches(events: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per matching pair of event and saved search; ``events`` may be a stream.

    A null bound is unbounded, a null or NaN value fails every bound set on it, and a NaN bound
    matches nothing. Searches are indexed by the grid cells they overlap, so each event is compared
    only with the searches in its own cell.
    """
    valid_searches = searches.filter(~F.greatest(*map(F.isnan, _BOUND_COLUMNS)))
    west_cell = _first_cell_index("west", 180)
    east_cell = _last_cell_index("east", 180)
    crosses_antimeridian = F.coalesce(F.col("west") > F.col("east"), F.lit(False))
    wrapped_columns = F.array_union(
        F.sequence(west_cell, _square(F.lit(180), 180)),
        F.sequence(_square(F.lit(-180), 180), east_cell),
    )
    grid_columns = F.when(crosses_antimeridian, wrapped_columns).otherwise(
        F.sequence(west_cell, east_cell)
    )
    grid_rows = F.sequence(
        _first_cell_index("south", 90), _last_cell_index("north", 90)
    )
    indexed_searches = valid_searches.withColumn(
        "column", F.explode(grid_columns)
    ).withColumn("row", F.explode(grid_rows))

    indexed_events = events.withColumns(
        {"column": _square("longitude", 180), "row": _square("latitude", 90)}
    )
    timestamp = F.col("timestamp")
    magnitude, longitude, latitude = (
        F.nanvl(name, F.lit(None)) for name in ("magnitude", "longitude", "latitude")
    )
    bound_conditions = {
        "start_ms": timestamp >= F.col("start_ms"),
        "end_ms": timestamp < F.col("end_ms"),
        "min_magnitude": magnitude >= F.col("min_magnitude"),
        "max_magnitude": magnitude < F.col("max_magnitude"),
        "south": latitude >= F.col("south"),
        "north": latitude <= F.col("north"),
        "west": (longitude >= F.col("west"))
        | (crosses_antimeridian & (longitude <= F.col("east"))),
        "east": (longitude <= F.col("east"))
        | (crosses_antimeridian & (longitude >= F.col("west"))),
    }
    matches = lookup_join(indexed_events, indexed_searches, ["column", "row"])
    for bound, condition in bound_conditions.items():
        matches = matches.filter(F.col(bound).isNull() | condition)
    return matches.select("search_id", *events.columns)


def _square(degrees: Column | str, limit: int) -> Column:
    """Return the grid cell index of a coordinate. Out-of-range and missing values map to the outermost cells."""
    return F.floor(clamp(degrees, -limit, limit) / _GRID_DEGREES).cast("int")


def _first_cell_index(bound: str, limit: int) -> Column:
    return _square(F.coalesce(bound, F.lit(-limit)), limit)


def _last_cell_index(bound: str, limit: int) -> Column:
    return _square(F.coalesce(bound, F.lit(limit)), limit)
