"""Point-in-polygon join of events with monitored zones.

Edges are straight lines in the longitude-latitude plane. Containment uses ray casting with the
even-odd rule, and points on an edge count as inside.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.geo import has_valid_position
from tremorline.functions.numbers import finite_or_null
from tremorline.operators.joins import lookup_join
from tremorline.session import repartition_if_small
from tremorline.sources.datasets import load

_CELL_DEGREES = 2
_VERTICES_PER_STRIP = 2
_COORDINATES = ("longitude", "latitude")


def is_valid_polygon() -> Column:
    """Check that a zone's ``ring`` has at least three vertices, all with valid positions."""
    all_vertices_valid = F.forall(
        "ring",
        lambda vertex: has_valid_position(vertex["longitude"], vertex["latitude"]),
    )
    return F.coalesce((F.array_size("ring") >= 3) & all_vertices_valid, F.lit(False))


def join_zones(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Join events to the zones that contain them, returning one row per event and ``zone_id``.

    Candidate zones are those whose bounding box overlaps the event's grid cell. Each polygon is split
    into latitude strips, so the containment test checks only a few edges regardless of vertex count.
    """
    zones_with_bounds = zones.filter(is_valid_polygon()).select(
        "zone_id",
        "ring",
        F.ceil(F.size("ring") / _VERTICES_PER_STRIP).alias("strips"),
        *(F.array_min(f"ring.{name}").alias(f"min_{name}") for name in _COORDINATES),
        *(F.array_max(f"ring.{name}").alias(f"max_{name}") for name in _COORDINATES),
    )
    indexed_zones = zones_with_bounds.drop("ring")
    indexed_events = events.filter(has_valid_position())
    for name in _COORDINATES:
        cell_indices = F.sequence(_square(f"min_{name}"), _square(f"max_{name}"))
        indexed_zones = indexed_zones.withColumn(
            f"{name}_square", F.explode(cell_indices)
        )
        indexed_events = indexed_events.withColumn(f"{name}_square", _square(name))
    candidates = lookup_join(
        indexed_events, indexed_zones, [f"{name}_square" for name in _COORDINATES]
    ).filter(
        "longitude BETWEEN min_longitude AND max_longitude AND latitude BETWEEN min_latitude AND max_latitude"
    )
    with_edges = lookup_join(
        candidates.withColumn("strip", _strip_index("latitude")),
        _group_edges_by_strip(zones_with_bounds),
        ["zone_id", "strip"],
    )
    is_inside = (F.size(F.filter("edges", _ray_crosses_edge)) % 2 == 1) | F.exists(
        "edges", _is_point_on_edge
    )
    return with_edges.filter(is_inside).select("zone_id", *events.columns)


def summarize_zones(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the event count, maximum magnitude and mean depth per zone, including empty and invalid zones."""
    events_by_zone = join_zones(
        events.select(*_COORDINATES, "magnitude", "depth"), zones
    ).groupBy("zone_id")
    zone_stats = events_by_zone.agg(
        F.count("*").alias("events"),
        F.max(finite_or_null("magnitude")).alias("max_magnitude"),
        F.avg(finite_or_null("depth")).alias("mean_depth"),
    )
    all_zones = zones.select("zone_id", "name", is_valid_polygon().alias("usable"))
    return all_zones.join(zone_stats, "zone_id", "left").fillna({"events": 0})


def _group_edges_by_strip(zones: DataFrame) -> DataFrame:
    """Collect the ``edges`` that overlap each strip, oriented ``low`` to ``high`` regardless of winding order."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = F.get("ring", (index + 1) % F.size("ring"))
        endpoints = [
            F.struct(point["latitude"].alias("y"), point["longitude"].alias("x"))
            for point in (vertex, next_vertex)
        ]
        return F.struct(
            F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
        )

    edges = zones.withColumn("edge", F.explode(F.transform("ring", build_edge)))
    strip_edges = edges.withColumn(
        "strip",
        F.explode(F.sequence(_strip_index("edge.low.y"), _strip_index("edge.high.y"))),
    )
    return strip_edges.groupBy("zone_id", "strip").agg(
        F.collect_list("edge").alias("edges")
    )


def _square(coordinate_col: str) -> Column:
    return F.floor(F.col(coordinate_col) / _CELL_DEGREES)


def _strip_index(latitude_col: str) -> Column:
    fraction = F.try_divide(
        F.col(latitude_col) - F.col("min_latitude"),
        F.col("max_latitude") - F.col("min_latitude"),
    )
    return F.floor(F.coalesce(fraction, F.lit(0.0)) * F.col("strips"))


def _edge_cross_product(edge: Column) -> Column:
    """Return the 2D cross product: positive if the event is west of the edge's line and zero if collinear."""
    low, high = edge["low"], edge["high"]
    dx = F.col("longitude") - low["x"]
    dy = F.col("latitude") - low["y"]
    return (high["x"] - low["x"]) * dy - (high["y"] - low["y"]) * dx


def _ray_crosses_edge(edge: Column) -> Column:
    return (
        (edge["low"]["y"] <= F.col("latitude"))
        & (F.col("latitude") < edge["high"]["y"])
        & (_edge_cross_product(edge) > 0)
    )


def _is_point_on_edge(edge: Column) -> Column:
    low, high = edge["low"], edge["high"]
    in_x_range = F.col("longitude").between(
        F.least(low["x"], high["x"]), F.greatest(low["x"], high["x"])
    )
    return (
        in_x_range
        & F.col("latitude").between(low["y"], high["y"])
        & (_edge_cross_product(edge) == 0)
    )


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored events inside each monitored zone."""
    return summarize_zones(
        repartition_if_small(load(spark, data_dir, "earthquakes")),
        load(spark, data_dir, "map_zones"),
    )
