"""Map layers for datasets of any size: points, a tile pyramid, a weighted sample and marker clusters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import MAGNITUDE_SCALE
from tremorline.functions.geo import to_cartesian, has_valid_position
from tremorline.functions.numbers import clamp, finite_or_null
from tremorline.operators.charts import map_markers
from tremorline.operators.dedup import top_n_per_key
from tremorline.operators.kmeans import spherical_kmeans
from tremorline.session import create_scratch_dir
from tremorline.sources.datasets import load
from tremorline.sources.table import Table

# The latitude limit that makes the Web Mercator projection square.
_MERCATOR_MAX_LATITUDE = 85.0511


def build_tile_pyramid(events: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Return the event count and strongest event for each non-empty Web Mercator tile at every zoom level.

    Events are aggregated once at ``max_zoom``; lower zoom levels are rolled up from those tiles.
    """
    latitude = F.radians(
        clamp("latitude", -_MERCATOR_MAX_LATITUDE, _MERCATOR_MAX_LATITUDE)
    )
    mercator_x = (F.col("longitude") + 180) / 360
    mercator_y = (1 - F.ln(F.tan(latitude) + 1 / F.cos(latitude)) / F.pi()) / 2

    def to_tile_index(coordinate: Column) -> Column:
        return clamp(F.floor(coordinate * 2**max_zoom), 0, 2**max_zoom - 1).cast("int")

    sort_key = F.when(
        finite_or_null("magnitude").isNotNull(),
        F.struct(-F.col("magnitude"), "id", "magnitude"),
    )
    by_tile = events.filter(has_valid_position()).groupBy(
        to_tile_index(mercator_x).alias("x"), to_tile_index(mercator_y).alias("y")
    )
    tiles = by_tile.agg(
        F.count("*").alias("events"), F.min(sort_key).alias("strongest")
    )
    with_zoom = tiles.withColumn(
        "zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
    )
    parent_tile_cols = (
        F.expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}") for axis in "xy"
    )
    return with_zoom.groupBy("zoom", *parent_tile_cols).agg(
        F.sum("events").alias("events"),
        F.min("strongest")["magnitude"].alias("max_magnitude"),
        F.min("strongest")["id"].alias("strongest_id"),
    )


def stratified_sample(
    events: DataFrame, samples_per_class: int = 150, seed: int = 0
) -> DataFrame:
    """Sample up to ``samples_per_class`` events with valid positions from each magnitude class.

    ``weight`` is the number of events that each sampled row represents. Sampling uses a hash of the
    id, so it is independent of row order and stays mostly stable as new events arrive.
    """
    valid_events = events.filter(has_valid_position()).select(
        "id",
        "longitude",
        "latitude",
        "magnitude",
        MAGNITUDE_SCALE.classify("magnitude").alias("magnitude_category"),
    )
    sampled = top_n_per_key(
        valid_events,
        ["magnitude_category"],
        [F.xxhash64("id", F.lit(seed)), "id"],
        samples_per_class,
    )
    with_counts = sampled.join(
        valid_events.groupBy("magnitude_category").count(), "magnitude_category"
    )
    return with_counts.select(
        *valid_events.columns,
        (F.col("count") / F.least("count", F.lit(samples_per_class))).alias("weight"),
    )


def marker_clusters(events: DataFrame, num_markers: int = 50) -> DataFrame:
    """Cluster epicentres with spherical k-means and return the centroids, numbered by descending event count."""
    # Normalize longitude at the poles and the antimeridian so that equivalent coordinates count as one position.
    longitude = (
        F.when(F.abs("latitude") == 90, 0.0)
        .when(F.col("longitude") == -180, 180.0)
        .otherwise(F.col("longitude"))
    )
    points = (
        events.filter(has_valid_position())
        .withColumn("longitude", longitude)
        .withColumns(to_cartesian(radius=1.0))
    )
    centroids, cluster_sizes = spherical_kmeans(points, num_markers)
    order = np.argsort(-cluster_sizes, kind="stable")
    x, y, z = centroids[order].T
    columns = {
        "marker": np.arange(1, len(order) + 1, dtype=np.int32),
        "longitude": np.degrees(np.arctan2(y, x)),
        "latitude": np.degrees(np.arctan2(z, np.hypot(x, y))),
        "events": cluster_sizes[order].astype(np.int64),
    }
    return events.sparkSession.createDataFrame(pa.table(columns))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map marker for every stored event with a position."""
    return map_markers(load(spark, data_dir, "earthquakes"))


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tile pyramid of all stored events to a table partitioned by zoom, and read it back."""
    tiles = Table(spark, f"{create_scratch_dir(spark)}/tiles", partition_by=["zoom"])
    tiles.replace(build_tile_pyramid(load(spark, data_dir, "earthquakes")))
    return tiles.read()


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample that is small enough for a browser map and retains rare large events."""
    return stratified_sample(load(spark, data_dir, "earthquakes"))


def map_marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 cluster markers for the zoomed-out world map."""
    return marker_clusters(load(spark, data_dir, "earthquakes"))
