"""Spatial grid index that turns a distance join into an equi-join.

Earth-centred space is divided into cubic cells. One side of the join is keyed by its own cell and
the other is exploded to every cell within the search radius. A chord is never longer than its arc,
so no pair is missed, and each pair matches in only one cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.functions.geo import AXES, vector_length

_CELLS_PER_AXIS = 2**20


def cube(cell_size_km: float) -> Column:
    """Return the id of the grid cell containing the point ``x``, ``y``, ``z``."""
    return _encode_cell_id(*(F.floor(F.col(axis) / cell_size_km) for axis in AXES))


def explode_nearby_cells(
    df: DataFrame,
    cell_size_km: float,
    radius_km: Column | float,
    low: str = "{axis}",
    high: str = "{axis}",
) -> DataFrame:
    """Emit one row per cell (``cube``) within ``radius_km`` of the point, or of the box from ``low`` to ``high``."""
    for axis in AXES:
        min_index = F.floor((F.col(low.format(axis=axis)) - radius_km) / cell_size_km)
        max_index = F.floor((F.col(high.format(axis=axis)) + radius_km) / cell_size_km)
        df = df.withColumn(f"_{axis}", F.explode(F.sequence(min_index, max_index)))
    index_columns = [f"_{axis}" for axis in AXES]
    return df.withColumn("cube", _encode_cell_id(*map(F.col, index_columns))).drop(
        *index_columns
    )


def bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points: ``min_x``, ``max_x`` and so on."""
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]


def distance_to_box(box: str) -> Column:
    """Return the minimum Euclidean distance from the row's point to the bounding box in struct column ``box``."""
    return vector_length(
        f"greatest({box}.min_{{axis}} - {{axis}}, {{axis}} - {box}.max_{{axis}}, 0)"
    )


def _encode_cell_id(x: Column, y: Column, z: Column) -> Column:
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
