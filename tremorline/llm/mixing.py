"""Mix data sources into a single training order, with sampling weights that vary over the course of training."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorline.llm.columns import unpack_row, pack_row
from tremorline.operators.joins import lookup_join
from tremorline.session import materialize, get_shuffle_partitions

_BUCKETS_PER_TASK = 8
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and where each document appears in training, given its ``source`` and ``size`` in tokens.

    ``schedules`` has one row per ``source``. Its ``weights`` apply at evenly spaced points from the
    start of training to the end and are linearly interpolated in between. All sources must have the
    same number of weights, at least two, and none may be negative.

    A budget of ``budget`` times the total token count is allocated to sources in proportion to the
    integrals of their schedules. Each source is capped at ``max_epochs`` times its size, and the excess
    is redistributed to the others. Each source is shuffled by a hash of ``seed`` and the document ids,
    and a document is scheduled when the source's cumulative demand reaches its midpoint. Every source
    therefore meets its target to within half a document, and the plan is independent of partitioning.

    Adds ``source_size``, the source's ``target`` and ``positions``, the token offset into training of
    each occurrence of the document. A null source is treated as its own source. Documents with a null or
    zero size, or whose source has no schedule, get no positions. Duplicate rows are separate documents,
    and rows with the same source, id and size are interchangeable. Documents are never split, regardless
    of length. Other columns are preserved unless they share a name with an added column. Empty input
    returns no rows.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    # Each bucket is a contiguous range of a source's shuffled order, so no task has to sum an entire source.
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    rows = docs.select(
        pack_row(),
        _source_key(),
        size.alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    rows = rows.withColumn("draw", F.xxhash64("draw", "size"))
    rows = rows.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))

    bucket_sizes = materialize(
        rows.groupBy("key", "bucket").agg(F.sum("size").alias("size"))
    )
    source_sizes = bucket_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        source_sizes.join(schedules.select(_source_key(), "weights"), "key", "left"),
        budget,
        max_epochs,
    )
    bucket_offsets = bucket_sizes.select(
        "key",
        "bucket",
        _sum_preceding_sizes(Window.partitionBy("key").orderBy("bucket")).alias(
            "start"
        ),
    )
    joined = lookup_join(rows, bucket_offsets.join(sources, "key"), ["key", "bucket"])

    offset_in_bucket = _sum_preceding_sizes(
        Window.partitionBy("key", "bucket").orderBy("draw", "size")
    )
    joined = joined.withColumn(
        "middle", F.col("start") + offset_in_bucket + F.col("size") / 2
    )
    midpoints = F.array(
        *(
            F.col("middle") + epoch * F.col("source_size")
            for epoch in range(math.ceil(max_epochs))
        )
    )
    scheduled_midpoints = F.filter(
        midpoints, lambda tokens: (tokens < F.col("target")) & (F.col("size") > 0)
    )
    times = F.transform(
        scheduled_midpoints,
        lambda tokens: _time_at_demand(tokens, F.col("rates"), F.col("demand")),
    )
    rates = _total_rates(sources)
    positions = F.transform(times, lambda time: _cumulative_demand_at(time, rates))
    return unpack_row(
        joined.withColumn("positions", positions), "source_size", "target", "positions"
    )


def expand_to_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan to one row per occurrence, with its ``epoch`` and ``position``, range-sorted by position and id."""
    occurrences = plan.select(
        pack_row(), F.posexplode("positions").alias("epoch", "position")
    )
    return (
        unpack_row(occurrences, "epoch", "position")
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def _source_key() -> Column:
    """Build a null-safe join key. Structs containing nulls match in a join, whereas bare nulls do not."""
    return F.struct("source").alias("key")


def _sum_preceding_sizes(window: Window) -> Column:
    return F.coalesce(
        F.sum("size").over(window.rowsBetween(*_PRECEDING_ROWS)), F.lit(0)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, plus its ``rates`` (tokens per step) and cumulative ``demand`` per schedule point."""
    weights = F.col("weights").cast("array<double>")
    area = F.coalesce(
        F.try_element_at(_integrate_rates(weights), F.lit(-1)), F.lit(0.0)
    )
    sources = materialize(sources.withColumns({"weights": weights, "area": area}))
    has_invalid_weight = F.exists(
        "weights", lambda weight: weight.isNull() | (weight < 0) | (weight >= math.inf)
    )
    total_tokens, min_length, max_length, num_invalid = sources.agg(
        F.sum("source_size"),
        F.min(F.array_size("weights")),
        F.max(F.array_size("weights")),
        F.count_if(has_invalid_weight),
    ).first()
    if num_invalid or min_length != max_length or min_length in (0, 1):
        raise ValueError(
            "All schedules need the same number of finite, non-negative weights, and at least two"
        )

    # Water-filling: raise the tokens per unit of area until no additional source reaches its cap.
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("area") * level > cap
        sums = F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("area")))
        capped_tokens, uncapped_area = sources.agg(*sums).first()
        next_level = (
            (budget * total_tokens - (capped_tokens or 0)) / uncapped_area
            if uncapped_area
            else level
        )
        if next_level <= level * (1 + 1e-12):
            break
        level = next_level

    sources = sources.withColumn("target", F.least(F.col("area") * level, cap))
    rates = F.transform(
        "weights",
        lambda weight: F.coalesce(weight * F.try_divide("target", "area"), F.lit(0.0)),
    )
    return sources.select(
        "key",
        "source_size",
        "target",
        rates.alias("rates"),
        _integrate_rates(rates).alias("demand"),
    )


def _total_rates(sources: DataFrame) -> Column:
    """Sum the tokens per step across all sources at each schedule point."""
    totals = (
        sources.select(F.posexplode("rates")).groupBy("pos").agg(F.sum("col")).collect()
    )
    return F.lit([rate for _, rate in sorted(totals)] or [0.0, 0.0])


def _integrate_rates(rates: Column) -> Column:
    """Compute the cumulative integral of a piecewise linear rate at each schedule point."""
    return F.transform(
        rates,
        lambda rate, step: F.aggregate(
            F.slice(rates, 1, step + 1), -(rates[0] + rate) / 2, lambda acc, x: acc + x
        ),
    )


def _time_at_demand(tokens: Column, rates: Column, demand: Column) -> Column:
    """Return the time, in schedule steps, when cumulative demand reaches ``tokens``. Demand is quadratic within a step."""
    step = (
        F.least(
            F.size(F.filter(demand, lambda cumulative: cumulative <= tokens)),
            F.size(demand) - 1,
        )
        - 1
    )
    remaining = tokens - demand[step]
    rate = rates[step]
    slope = rates[step + 1] - rates[step]
    final_rate = F.sqrt(F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0)))
    return step + F.coalesce(F.try_divide(2 * remaining, rate + final_rate), F.lit(0.0))


def _cumulative_demand_at(time: Column, rates: Column) -> Column:
    step = F.least(F.floor(time).cast("int"), F.size(rates) - 2)
    fraction = time - step
    slope = rates[step + 1] - rates[step]
    return _integrate_rates(rates)[step] + fraction * (
        rates[step] + slope * fraction / 2
    )
