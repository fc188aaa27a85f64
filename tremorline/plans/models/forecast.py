"""Smoothed-seismicity forecast, which assumes future events occur at or near the locations of past events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import has_valid_magnitude
from tremorline.functions.geo import has_valid_position
from tremorline.functions.numbers import clamp
from tremorline.operators.search import in_time_range
from tremorline.sources.datasets import LAST_WEEK_START, PERIOD_END, PERIOD_START, load

NUM_CELLS = 360 * 180
_CELL_KEY = ["cell_lon", "cell_lat"]
# Radius and bandwidth of the power-law smoothing kernel, in cells.
_KERNEL_CELLS = 3
_KERNEL_WIDTH = 0.5
# Fraction of the expected events spread uniformly over all cells, regardless of past activity.
_UNIFORM_PRIOR_WEIGHT = 0.03


def count_events_per_cell(
    events: DataFrame, start: datetime, end: datetime, min_magnitude: float = 2.0
) -> DataFrame:
    """Return the event ``count`` from ``start`` to ``end`` for each non-empty one-degree grid cell."""
    eligible_events = events.filter(
        has_valid_position()
        & has_valid_magnitude(min_magnitude)
        & in_time_range(start, end)
    )
    return eligible_events.groupBy(
        clamp(F.floor("longitude"), -180, 179).cast("int").alias("cell_lon"),
        clamp(F.floor("latitude"), -90, 89).cast("int").alias("cell_lat"),
    ).count()


def forecast_event_counts(
    events: DataFrame, train_start: datetime, start: datetime, end: datetime
) -> DataFrame:
    """Forecast the ``expected`` event count from ``start`` to ``end`` for every cell of the global grid.

    Training uses the events from ``train_start`` to ``start`` that were stored before ``start``.
    """
    train_counts = count_events_per_cell(
        events.filter(F.col("created_at") < start), train_start, start
    )
    offsets = range(-_KERNEL_CELLS, _KERNEL_CELLS + 1)

    def kernel(dx, dy):
        return (dx * dx + dy * dy + _KERNEL_WIDTH**2) ** -1.5

    with_offsets = train_counts.withColumn(
        "east", F.explode(F.lit(list(offsets)))
    ).withColumn("north", F.explode(F.lit(list(offsets))))
    weight = kernel(F.col("east"), F.col("north")) / sum(
        kernel(dx, dy) for dx in offsets for dy in offsets
    )
    smoothed = with_offsets.groupBy(
        (F.pmod(F.col("cell_lon") + F.col("east") + 180, F.lit(360)) - 180).alias(
            "cell_lon"
        ),
        clamp(F.col("cell_lat") + F.col("north"), -90, 89).alias("cell_lat"),
    ).agg(F.sum(F.col("count") * weight).alias("nearby"))

    cells = events.sparkSession.range(NUM_CELLS).selectExpr(
        "int(id % 360 - 180) AS cell_lon", "int(id div 360 - 90) AS cell_lat"
    )
    uniform_rate = train_counts.agg(
        F.coalesce(F.sum("count"), F.lit(1)) / NUM_CELLS
    ).scalar()
    rate = (
        F.coalesce("nearby", F.lit(0.0)) * (1 - _UNIFORM_PRIOR_WEIGHT)
        + uniform_rate * _UNIFORM_PRIOR_WEIGHT
    )
    duration_ratio = (end - start) / (start - train_start)
    return cells.join(smoothed, _CELL_KEY, "left").select(
        *_CELL_KEY, (rate * duration_ratio).alias("expected")
    )


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's forecast and observed counts per cell for events of magnitude 2 or more."""
    events = load(spark, data_dir, "earthquakes")
    observed = count_events_per_cell(events, LAST_WEEK_START, PERIOD_END)
    joined = forecast_event_counts(
        events, PERIOD_START, LAST_WEEK_START, PERIOD_END
    ).join(observed, _CELL_KEY, "left")
    return joined.select(
        *_CELL_KEY, F.coalesce("count", F.lit(0)).alias("observed"), "expected"
    )
