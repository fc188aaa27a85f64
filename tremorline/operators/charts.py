"""Chart data: summaries, histograms, hourly series and map markers.

``by`` lists low-cardinality grouping columns, such as the lookback, with one chart per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.functions.geo import has_valid_position
from tremorline.functions.numbers import format_decimal, finite_or_null
from tremorline.functions.time import event_hour, event_time, has_event_time, utc_text

# Target number of histogram bins, and the marker size of the largest event on a map.
HISTOGRAM_BINS = 20
MAX_MARKER_SIZE = 15.0
# Assigns a value on a bin edge to the bin that starts there: in floating point, 0.6 / 0.2 is just below 3.
_EDGE_TOLERANCE = 1e-9


def magnitude_summary() -> list[Column]:
    """Return the ``mean_magnitude`` and ``max_magnitude`` aggregate expressions over finite values."""
    return [
        F.avg(finite_or_null("magnitude")).alias("mean_magnitude"),
        F.max(finite_or_null("magnitude")).alias("max_magnitude"),
    ]


def histogram(
    df: DataFrame, column: str, bins: int = HISTOGRAM_BINS, by: Sequence[str] = ()
) -> DataFrame:
    """Count finite values in at most ``bins`` + 1 bins whose width is 1, 2 or 5 times a power of ten."""
    values = df.select(*by, finite_or_null(column).alias("value")).filter(
        F.col("value").isNotNull()
    )
    # Halve before subtracting: it is exact and avoids overflow for very large doubles.
    width = _round_bin_width((F.max("value") / 2 - F.min("value") / 2) / (bins / 2))
    binned = _with_aggregate(values, by, "width", width).groupBy(
        *by,
        "width",
        F.floor(F.col("value") / F.col("width") + _EDGE_TOLERANCE).alias("bin"),
    )
    return binned.agg(
        (F.col("bin") * F.col("width")).alias("bin_start"),
        ((F.col("bin") + 1.0) * F.col("width")).alias("bin_end"),
        F.count("*").alias("events"),
    ).drop("width")


def hourly_series(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per UTC hour of event time. Hours without events are omitted."""
    return (
        events.filter(has_event_time())
        .groupBy(*by, event_hour().alias("hour"))
        .agg(F.count("*").alias("events"))
    )


def map_markers(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a marker per event with a valid position, with its area and colour (0 to 1) scaled by magnitude."""
    located = events.filter(has_valid_position()).select(
        *by, "id", "longitude", "latitude", "place", "magnitude", "depth"
    )
    magnitude = finite_or_null("magnitude")
    min_magnitude = F.col("extent.least")
    max_magnitude = F.col("extent.most")
    extent = F.struct(F.min(magnitude).alias("least"), F.max(magnitude).alias("most"))
    return _with_aggregate(located, by, "extent", extent).select(
        *located.columns,
        F.when(magnitude > 0, F.sqrt(magnitude / max_magnitude) * MAX_MARKER_SIZE)
        .otherwise(0.0)
        .alias("marker_size"),
        F.try_divide(magnitude - min_magnitude, max_magnitude - min_magnitude).alias(
            "color_value"
        ),
    )


def display_columns() -> list[Column]:
    """Return an event's magnitude, depth and time formatted for display."""
    return [
        format_decimal("magnitude", 1).alias("magnitude_text"),
        format_decimal("depth", 1, " km").alias("depth_text"),
        utc_text(event_time()).alias("time_text"),
    ]


def _with_aggregate(
    df: DataFrame, by: Sequence[str], name: str, aggregate: Column
) -> DataFrame:
    """Add a per-group aggregate to each row. Spark broadcasts the aggregates if they are small enough."""
    aggregated = df.groupBy(*by).agg(aggregate.alias(name))
    return (
        df.join(aggregated, list(by))
        if by
        else df.withColumn(name, aggregated.scalar())
    )


def _round_bin_width(min_width: Column) -> Column:
    # Parsing a string like 5e-2 yields the double nearest to 0.05, which multiplication does not guarantee.
    exponent = F.floor(F.log10(min_width)).cast("string")
    widths = [
        F.concat(F.lit(f"{mantissa}e"), exponent).cast("double")
        for mantissa in (1, 2, 5, 10)
    ]
    return F.coalesce(
        *(F.when(width >= min_width, width) for width in widths), F.lit(1.0)
    )
