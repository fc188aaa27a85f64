"""Parse and aggregate the ``place`` column, which holds ``12 km NE of Locality, Region`` or just a region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.numbers import finite_or_null
from tremorline.operators.dedup import top_n_per_key
from tremorline.operators.frequent import frequent_items
from tremorline.sources.datasets import load


def region() -> Column:
    """Extract the lowercased text after the last comma in ``place``, or null if it is blank."""
    return F.nullif(
        F.lower(F.btrim(F.substring_index("place", ",", -1), F.lit(" \t\r\n"))),
        F.lit(""),
    )


def locality() -> Column:
    """Extract the lowercased text after the first " of " in ``place``, or null if there is none."""
    return F.nullif(F.trim(F.get(F.split(F.lower("place"), " of ", 2), 1)), F.lit(""))


def get_strongest_events_per_region(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` events by magnitude in each region, breaking ties by most recent event time.

    ``region_events`` is the number of events in the region that have a finite magnitude.
    """
    valid_events = events.filter(finite_or_null("magnitude").isNotNull()).withColumn(
        "region", region()
    )
    order = [F.desc("magnitude"), F.desc_nulls_last("timestamp"), "id"]
    region_counts = valid_events.groupBy("region").agg(
        F.count("*").alias("region_events")
    )
    strongest = top_n_per_key(valid_events, ["region"], order, limit).join(
        region_counts, "region"
    )
    return strongest.select(
        "region", "row_no", "id", "magnitude", "timestamp", "region_events"
    )


def find_frequent_localities(
    events: DataFrame, min_support: float = 0.003, error: float = 0.0005
) -> DataFrame:
    """Return the localities that account for at least a ``min_support`` fraction of the events with a locality."""
    frequent = frequent_items(
        events.select(locality().alias("item")), min_support, error
    )
    return frequent.select(
        F.col("item").alias("locality"), F.col("count").alias("events"), "total"
    )


def strongest_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest stored events in each region."""
    return get_strongest_events_per_region(load(spark, data_dir, "earthquakes"))


def frequent_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the localities that occur most frequently in the stored events."""
    return find_frequent_localities(load(spark, data_dir, "earthquakes"))
