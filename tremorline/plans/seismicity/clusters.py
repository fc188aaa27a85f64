"""Density-based clustering of epicentres, which outlines active faults and fields."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.functions.geo import AXES, to_cartesian, has_valid_position
from tremorline.operators.density import density_clusters
from tremorline.sources.datasets import load


def cluster_epicentres(
    events: DataFrame, radius_km: float = 10.0, min_events: int = 5
) -> DataFrame:
    """Return the ``role`` and ``cluster_id`` of every event with a valid position, ignoring time and depth."""
    points = (
        events.filter(has_valid_position())
        .withColumns(to_cartesian())
        .select("id", *AXES)
    )
    return density_clusters(points, radius_km, min_events)


def epicentre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label stored epicentres as core, border or noise, using a density threshold of five events within 10 km."""
    return cluster_epicentres(load(spark, data_dir, "earthquakes"))
