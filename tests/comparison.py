"""Helpers for comparing Spark results with DuckDB and brute-force reference results."""

import math
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tremorline.expected import expand_sql, load_expected_sql
from tremorline.queries import discover_queries

QUERIES = discover_queries()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(expand_sql(sql)))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_expected_sql(
    spark: SparkSession, query_name: str, data_dir: str
) -> None:
    """Assert that a query matches its reference SQL and uses no cross join, nested loop join or row-wise Python UDF."""
    result = QUERIES[query_name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_query_plan(result),
    )
    assert_same_rows(result, run_sql(load_expected_sql(query_name), data_dir))


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def to_unit_vectors(positions) -> np.ndarray:
    """Convert a table's ``longitude`` and ``latitude`` columns to points on the unit sphere."""
    longitude, latitude = (
        np.radians(np.asarray(positions[name], dtype=float))
        for name in ("longitude", "latitude")
    )
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        1,
    )


def distances_km(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return (
        2 * 6371 * np.arcsin(np.minimum(np.linalg.norm(points - origin, axis=1) / 2, 1))
    )
