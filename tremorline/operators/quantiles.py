"""Exact order statistics per group.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts
each distinct value first, then derives ranks from a distributed cumulative sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.functions.numbers import finite_or_null, truncating_div
from tremorline.operators.ordered import ChunkedWindow


def unpivot_finite_measures(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` to one row per finite ``value``, with the source column name in ``measure``."""
    doubles_df = df.select(
        *id_columns, *(F.col(name).cast("double") for name in measures)
    )
    return doubles_df.unpivot(
        list(id_columns), list(measures), "measure", "value"
    ).filter(finite_or_null("value").isNotNull())


def rank_values(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct finite ``value``, to be aggregated with the functions below.

    Adds the value's frequency (``copies``), its highest one-based rank in ascending order (``last_place``)
    and the ``group_size``. If the input has a ``copies`` column, it is used as the row weight.
    """
    frequency = F.sum("copies") if "copies" in df.columns else F.count("*")
    value_counts = df.groupBy(*key, "value").agg(frequency.alias("copies"))
    window = ChunkedWindow(key, ["value"])
    return window.annotate(
        value_counts,
        last_place=window.running_sum(F.col("copies")),
        group_size=window.group_sum(F.col("copies")),
    )


def value_at_rank(rank: Column) -> Column:
    return F.min(F.when(F.col("last_place") >= rank, F.col("value")))


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile, which is always an observed value."""
    return value_at_rank(truncating_div(F.col("group_size") * percent + 99, 100))


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    size = F.col("group_size")
    return (
        value_at_rank(truncating_div(size + 1, 2)) / 2
        + value_at_rank(truncating_div(size, 2) + 1) / 2
    )
