"""Compute point-in-time metrics for every logged dashboard request.

A range join between requests and events would scale with the product of two growing tables. Instead,
each window is split into five segments: the rest of its first second, the rest of its first hour,
whole hours, and the start of its last hour and last second. Running totals and hourly
pre-aggregates reduce each segment to a single row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorline.functions.numbers import finite_or_null, floor_div
from tremorline.functions.time import VALID_TIMESTAMP_RANGE_MS, HOUR_MS
from tremorline.operators.joins import lookup_join
from tremorline.plans.dashboard.panels import ROW_LIMIT
from tremorline.sources.datasets import load

_SECOND_US = 1_000_000
_HOUR_US = 3_600 * _SECOND_US
_HOURS_PER_BLOCK = 256
# Maps each partial aggregate to the function that merges it across adjacent time ranges.
_METRIC_AGGREGATORS = {
    "total": F.sum,
    "rated": F.sum,
    "magnitude_sum": F.sum,
    "max_magnitude": F.max,
}


def compute_request_metrics(
    requests: DataFrame, events: DataFrame, row_limit: int = ROW_LIMIT
) -> DataFrame:
    """Compute the event count, rows hidden by the row limit and magnitude statistics for each request's window."""
    magnitude = finite_or_null("magnitude")
    by_microsecond = events.groupBy(F.unix_micros("created_at").alias("step")).agg(
        F.count("*").alias("total"),
        F.count(magnitude).alias("rated"),
        F.sum(magnitude).alias("magnitude_sum"),
        F.max(magnitude).alias("max_magnitude"),
    )
    by_second = by_microsecond.groupBy(floor_div("step", _SECOND_US).alias("step")).agg(
        *_merge_metric_aggregates()
    )
    by_hour = by_microsecond.groupBy(floor_div("step", _HOUR_US).alias("step")).agg(
        *_merge_metric_aggregates()
    )

    segments = _split_request_windows(
        requests.select("request_id", "requested_at", "time_range").distinct()
    )
    segment_key = ["step_us", "low", "high"]
    ranges = (
        segments.select(*segment_key).filter(F.col("low") <= F.col("high")).distinct()
    )
    partial_aggs = [
        _aggregate_boundary_segments(
            ranges.filter(F.col("step_us") == 1), by_microsecond, _SECOND_US
        ),
        _aggregate_boundary_segments(
            ranges.filter(F.col("step_us") == _SECOND_US),
            by_second,
            _HOUR_US // _SECOND_US,
        ),
        _aggregate_hourly_segments(
            ranges.filter(F.col("step_us") == _HOUR_US), by_hour
        ),
    ]
    segment_metrics = lookup_join(
        segments, reduce(DataFrame.unionByName, partial_aggs), segment_key, "left"
    )
    total = F.coalesce("total", F.lit(0))
    return (
        segment_metrics.groupBy("request_id")
        .agg(*_merge_metric_aggregates())
        .select(
            "request_id",
            total.alias("total"),
            F.greatest(total - row_limit, F.lit(0)).alias("hidden"),
            F.try_divide("magnitude_sum", "rated").alias("mean_magnitude"),
            "max_magnitude",
            (total > 0).alias("has_data"),
        )
    )


def _merge_metric_aggregates() -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in _METRIC_AGGREGATORS.items()]


def _split_request_windows(requests: DataFrame) -> DataFrame:
    """Split each request's window into five segments, from ``low`` to ``high`` in units of ``step_us``.

    An empty window has null bounds.
    """
    end = F.when(F.col("time_range") > 0, F.unix_micros("requested_at"))
    start = end - F.col("time_range").cast("bigint") * _HOUR_US
    min_valid_hour = F.when(end.isNotNull(), VALID_TIMESTAMP_RANGE_MS[0] // HOUR_MS)
    segments = [
        (
            _HOUR_US,
            F.greatest(floor_div(start, _HOUR_US) + 1, min_valid_hour),
            floor_div(end, _HOUR_US) - 1,
        )
    ]
    for step_us, parent_us, already_counted in (
        (1, _SECOND_US, 0),
        (_SECOND_US, _HOUR_US, 1),
    ):
        steps_per_parent = parent_us // step_us
        first = floor_div(start, step_us) + already_counted
        last = floor_div(end, step_us) - already_counted
        segments.append(
            (step_us, first, (floor_div(start, parent_us) + 1) * steps_per_parent - 1)
        )
        segments.append((step_us, floor_div(end, parent_us) * steps_per_parent, last))
    segment_structs = (
        F.struct(
            F.lit(step_us).cast("bigint").alias("step_us"),
            low.alias("low"),
            high.alias("high"),
        )
        for step_us, low, high in segments
    )
    return requests.select("request_id", F.inline(F.array(*segment_structs)))


def _aggregate_boundary_segments(
    segments: DataFrame, totals: DataFrame, bucket_size: int
) -> DataFrame:
    """Aggregate segments that are a prefix or suffix of a ``bucket_size``-step bucket, using running totals."""
    is_prefix = F.pmod("low", F.lit(bucket_size)) == 0
    endpoints = segments.withColumn(
        "step", F.when(is_prefix, F.col("high")).otherwise(F.col("low"))
    )
    merged = endpoints.unionByName(totals, allowMissingColumns=True).withColumn(
        "stretch", floor_div("step", bucket_size)
    )
    asc_window, desc_window = (
        Window.partitionBy("stretch").orderBy(order("step"))
        for order in (F.asc, F.desc)
    )
    running_totals = {
        name: F.when(is_prefix, agg_fn(name).over(asc_window)).otherwise(
            agg_fn(name).over(desc_window)
        )
        for name, agg_fn in _METRIC_AGGREGATORS.items()
    }
    return (
        merged.withColumns(running_totals)
        .filter(F.isnotnull("low"))
        .drop("step", "stretch")
    )


def _aggregate_hourly_segments(segments: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Aggregate whole-hour segments with a binned range join. Both sides scale with time span, not event count."""
    blocks = F.sequence(
        floor_div("low", _HOURS_PER_BLOCK), floor_div("high", _HOURS_PER_BLOCK)
    )
    hours = by_hour.withColumn("block", floor_div("step", _HOURS_PER_BLOCK))
    matched = (
        segments.withColumn("block", F.explode(blocks))
        .join(hours, "block")
        .filter("step BETWEEN low AND high")
    )
    return matched.groupBy(*segments.columns).agg(*_merge_metric_aggregates())


def dashboard_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected metrics for every logged refresh, including empty windows and hidden event counts."""
    return compute_request_metrics(
        load(spark, data_dir, "dashboard_requests"),
        load(spark, data_dir, "earthquakes"),
    )
