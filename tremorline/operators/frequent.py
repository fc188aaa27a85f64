"""Find heavy hitters in a single pass with fixed memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The count error of a frequent-items sketch with n counters is at most this factor times total / n.
_SKETCH_ERROR_FACTOR = 3.5


def frequent_items(
    df: DataFrame, share: float, error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``item`` making up at least ``share`` of its group, with its ``count`` and the exact ``total``.

    Counts are overestimated by at most ``error`` times the total and never underestimated. So every
    item that reaches the threshold is reported, and none that is below it by more than ``error``.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("item"),
        F.lit(math.ceil(1 / (share - error))),
        F.lit(math.ceil(_SKETCH_ERROR_FACTOR / error)),
    )
    aggregated = (
        df.filter(F.col("item").isNotNull())
        .groupBy(*by)
        .agg(top_k.alias("top"), F.count("*").alias("total"))
    )
    items = aggregated.select(*by, F.inline("top"), "total")
    return items.filter(F.col("count") / F.col("total") >= share)
