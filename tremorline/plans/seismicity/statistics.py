"""Magnitude, energy and inter-event time statistics per network, and activity spikes by location."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorline.functions.events import has_valid_magnitude, network_key
from tremorline.functions.geo import degree_cell, has_valid_position
from tremorline.functions.time import (
    HOUR_MS,
    SECOND_MS,
    event_time,
    has_event_time,
    period_index,
    utc_date,
)
from tremorline.operators.charts import hourly_series
from tremorline.operators.joins import lookup_join
from tremorline.operators.ordered import ChunkedWindow
from tremorline.operators.quantiles import unpivot_finite_measures, median, rank_values
from tremorline.operators.search import in_time_range
from tremorline.sources.datasets import PERIOD_END, PERIOD_START, load

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def fit_gutenberg_richter(
    events: DataFrame, by: Sequence[str], min_events: int = 30
) -> DataFrame:
    """Estimate each group's completeness magnitude and Gutenberg-Richter a- and b-values.

    Completeness is the modal bin, with bins 0.1 magnitude units wide. The b-value is the maximum-likelihood
    estimate of Aki (1965) over the events in or above that bin, corrected for binning.
    """
    earthquakes = events.filter(
        (F.col("event_type") == "earthquake") & has_valid_magnitude()
    )
    histogram = earthquakes.groupBy(
        *by, F.floor(F.col("magnitude") * 10 + 0.5 + 1e-9).alias("bin")
    ).count()
    modal_bin = F.first("bin").over(
        Window.partitionBy(*by).orderBy(F.desc("count"), "bin")
    )
    complete_count = F.when(F.col("bin") >= F.col("fullest"), F.col("count"))
    group_stats = (
        histogram.withColumn("fullest", modal_bin)
        .groupBy(*by)
        .agg(
            F.sum("count").alias("events"),
            (F.min("fullest") / 10).alias("completeness"),
            F.sum(complete_count).alias("complete_events"),
            (
                F.sum(complete_count * (F.col("bin") - F.col("fullest")))
                / F.sum(complete_count)
                / 10
            ).alias("excess"),
        )
    )
    b_value = F.when(
        F.col("complete_events") >= min_events,
        math.log10(math.e) / (F.col("excess") + 0.05),
    )
    a_value = F.log10("complete_events") + b_value * F.col("completeness")
    return group_stats.withColumns({"b_value": b_value, "a_value": a_value}).drop(
        "excess"
    )


def compute_daily_energy(events: DataFrame) -> DataFrame:
    """Compute the radiated energy per network and UTC day, with its running total."""
    joules = F.pow(10.0, 1.5 * F.col("magnitude") + 4.8)
    daily = (
        events.filter(has_event_time() & has_valid_magnitude())
        .groupBy(network_key(), utc_date(event_time()).alias("event_date"))
        .agg(F.count("*").alias("events"), F.sum(joules).alias("energy_joules"))
    )
    cumulative_window = Window.partitionBy("net").orderBy("event_date")
    return daily.withColumn(
        "cumulative_joules", F.sum("energy_joules").over(cumulative_window)
    )


def compute_interevent_statistics(events: DataFrame) -> DataFrame:
    """Summarise inter-event times per network. A coefficient of ``variation`` above 1 indicates bursty activity."""
    # The first event at a timestamp gets the interval since the previous timestamp; the others get zero.
    intervals = _aggregate_by_event_time(events).selectExpr(
        "net", "stack(2, timestamp - before, 1L, 0L, count - 1) AS (value, copies)"
    )

    seconds = F.col("value") / SECOND_MS
    weight = F.col("copies")
    mean = F.sum(seconds * weight) / F.sum(weight)
    variance = F.greatest(
        F.sum(seconds * seconds * weight) / F.sum(weight) - mean * mean, F.lit(0.0)
    )
    stddev = F.when(F.count("*") > 1, F.sqrt(variance)).otherwise(0.0)
    return (
        rank_values(intervals.filter(F.isnotnull("value") & (weight > 0)), ["net"])
        .groupBy("net")
        .agg(
            F.sum(weight).alias("waits"),
            mean.alias("mean_s"),
            (median() / SECOND_MS).alias("median_s"),
            F.max(seconds).alias("max_s"),
            F.try_divide(stddev, mean).alias("variation"),
        )
    )


def detect_activity_gaps(
    events: DataFrame, start: datetime, end: datetime, significance_level: float = 0.01
) -> DataFrame:
    """Find statistically significant gaps in each network's events during a period, which suggest an outage.

    At a constant Poisson rate, a gap has probability ``exp(-expected_events)``. It is reported when the
    probability of any of the network's gaps being that long is below ``significance_level``.
    The gaps before the first event and after the last are included; the latter has a null ``silent_until``.
    """
    event_times = _aggregate_by_event_time(events.filter(in_time_range(start, end)))
    network_stats = event_times.groupBy("net").agg(
        (F.sum("count") - 1).alias("waits"),
        (F.max("timestamp") - F.min("timestamp")).alias("span_ms"),
        F.max("timestamp").alias("last_ms"),
    )
    start_ms, end_ms = (F.unix_millis(F.lit(instant)) for instant in (start, end))
    closed_gap = F.struct(
        F.coalesce("before", start_ms).alias("from_ms"),
        F.col("timestamp").alias("until_ms"),
    )
    open_gap = F.struct(
        F.col("timestamp").alias("from_ms"),
        F.lit(None).cast("bigint").alias("until_ms"),
    )
    adjacent_gaps = F.when(
        F.col("timestamp") == F.col("last_ms"), F.array(closed_gap, open_gap)
    ).otherwise(F.array(closed_gap))
    gaps = lookup_join(event_times, network_stats, ["net"]).select(
        "net", "waits", "span_ms", F.inline(adjacent_gaps)
    )
    expected_events = F.try_divide(
        F.coalesce("until_ms", end_ms) - F.col("from_ms"), F.col("span_ms")
    ) * F.col("waits")
    return gaps.filter(
        expected_events > F.ln(F.col("waits") / significance_level)
    ).select(
        "net",
        F.timestamp_millis("from_ms").alias("silent_from"),
        F.timestamp_millis("until_ms").alias("silent_until"),
        expected_events.alias("expected_events"),
    )


def _aggregate_by_event_time(events: DataFrame) -> DataFrame:
    """Return each network's distinct event times, with the event ``count`` and the previous time as ``before``."""
    event_times = (
        events.filter(has_event_time()).groupBy(network_key(), "timestamp").count()
    )
    window = ChunkedWindow(["net"], ["timestamp"])
    return window.annotate(event_times, before=window.previous(F.col("timestamp")))


def detect_hourly_spikes(
    events: DataFrame, prior_hours: int = 168, factor: int = 5, min_events: int = 3
) -> DataFrame:
    """Count events per one-degree cell and active hour, flagging hours at least ``factor`` times the trailing mean."""
    cell_columns = degree_cell()
    hourly_counts = hourly_series(
        events.filter(has_valid_position()).withColumns(cell_columns),
        by=list(cell_columns),
    )
    trailing_window = (
        Window.partitionBy(*cell_columns)
        .orderBy(period_index("hour", HOUR_MS))
        .rangeBetween(-prior_hours, -1)
    )
    with_baseline = hourly_counts.withColumn(
        "prior_events", F.coalesce(F.sum("events").over(trailing_window), F.lit(0))
    )
    meets_threshold = F.col("events") * prior_hours >= F.col("prior_events") * factor
    return with_baseline.withColumn(
        "spike", (F.col("events") >= min_events) & meets_threshold
    )


def estimate_quantiles(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute the exact minimum and maximum and the approximate quantiles of magnitude and depth per network."""
    values = unpivot_finite_measures(
        events.withColumn("net", network_key()), ["net"], ["magnitude", "depth"]
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return values.groupBy("net", "measure").agg(
        F.count("*").alias("events"),
        F.min("value").alias("min_value"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("value").alias("max_value"),
    )


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gutenberg-Richter law to each network's stored earthquakes."""
    return fit_gutenberg_richter(
        load(spark, data_dir, "earthquakes").withColumn("net", network_key()), ["net"]
    )


def b_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gutenberg-Richter law per one-degree cell; a low b-value means a high proportion of large events."""
    cell_columns = degree_cell()
    return fit_gutenberg_richter(
        load(spark, data_dir, "earthquakes")
        .filter(has_valid_position())
        .withColumns(cell_columns),
        list(cell_columns),
    )


def energy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative seismic energy per network."""
    return compute_daily_energy(load(spark, data_dir, "earthquakes"))


def interevent_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-event time statistics per network over the monitored period."""
    return compute_interevent_statistics(
        load(spark, data_dir, "earthquakes").filter(
            in_time_range(PERIOD_START, PERIOD_END)
        )
    )


def network_silences(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Find improbably long gaps in each network's activity, by default over the monitored period."""
    return detect_activity_gaps(load(spark, data_dir, "earthquakes"), start, end)


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the cells and hours in which activity far exceeded the previous week's hourly mean."""
    return detect_hourly_spikes(load(spark, data_dir, "earthquakes"))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of magnitude and depth per network."""
    return estimate_quantiles(load(spark, data_dir, "earthquakes"))
