"""Broadcast and salted joins for data with skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tremorline.session import materialize, get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead in a broadcast hash table, excluding the values. It dominates for narrow rows.
_ROW_OVERHEAD_BYTES = 48
ROWS_PER_TASK = 2_000_000
# Maximum number of keys to salt; each remaining key accounts for under 1/10,000 of the work.
MAX_HOT_KEYS = 10_000
# More salts than this would replicate a key's lookup rows without increasing parallelism.
_SALTS_PER_PARTITION = 4


class JoinLookup:
    """The side of a join with few rows per key, materialized and sized once for reuse.

    Uses a broadcast join if the lookup is small enough, and otherwise a salted join that spreads
    the other side's hot keys across tasks.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self.rows = materialize(df)
        self._key = list(key)
        self._is_small = can_broadcast(self.rows)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, to the lookup. ``how`` is inner, left, left_semi or left_anti."""
        if self._is_small:
            return df.join(F.broadcast(self.rows), self._key, how)
        if df.isStreaming:
            # Each micro-batch replicates the whole lookup once per salt, so balance that cost against hot-key skew.
            num_salts = math.isqrt(get_shuffle_partitions(df.sparkSession))
            return uniform_salted_join(df, self.rows, self._key, num_salts, how)
        return salted_join(df, self.rows, self._key, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a single-use :class:`JoinLookup`."""
    return JoinLookup(lookup, key).join(df, how)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, estimating its size from the actual values."""
    row_size_sql = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (
        df.selectExpr(f"sum({row_size_sql} + {_ROW_OVERHEAD_BYTES})").first()[0] or 0
    ) <= BROADCAST_BYTES


def salted_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys and replicates their lookup rows once per salt.

    Hot keys are identified by their join output size, computed from the key counts on both sides.
    """
    hot_keys = F.broadcast(materialize(_find_hot_keys(df, lookup, key)))
    is_hot = F.xxhash64(*key) == F.col("_key_hash")
    df, lookup = (
        side.join(hot_keys, is_hot, "left").drop("_key_hash") for side in (df, lookup)
    )
    return uniform_salted_join(
        df, lookup.hint("merge"), key, F.coalesce("_salts", F.lit(1)), how
    )


def uniform_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    num_salts: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Join with ``num_salts`` salts for every key. Suits streams, whose keys cannot be counted in advance."""
    row_hash = F.xxhash64(*df.drop("_salts").columns)
    salted_df = df.withColumn(
        "_salt", F.pmod(row_hash, F.lit(num_salts)).cast("int")
    ).drop("_salts")
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts) - 1))
    ).drop("_salts")
    return salted_df.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    key_hash = F.xxhash64(*key).alias("_key_hash")
    keys = df.select(key_hash, F.lit(True).alias("is_left")).union(
        lookup.select(key_hash, F.lit(False))
    )
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    num_tasks = F.ceil(left_count / ROWS_PER_TASK * F.greatest(right_count, F.lit(1)))
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salt_counts = keys.groupBy("_key_hash").agg(
        F.least(num_tasks, left_count, F.lit(max_salts)).cast("int").alias("_salts")
    )
    return (
        salt_counts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def _estimate_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(8L + octet_length({value}), 8L)"
    if isinstance(kind, StructType):
        field_sizes = (
            _estimate_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
        return f"({' + '.join(field_sizes)})"
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 8L, (size, item) -> size + {_estimate_size_sql('item', kind.elementType)}), 8L)"
    return "8L"
