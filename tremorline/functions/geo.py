"""Column expressions for coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorline.functions.numbers import as_column, in_range

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_position(
    longitude: Column | str = "longitude", latitude: Column | str = "latitude"
) -> Column:
    """Check that ``longitude`` and ``latitude`` are within their valid ranges."""
    return in_range(longitude, -180.0, 180.0) & in_range(latitude, -90.0, 90.0)


def degree_cell() -> dict[str, Column]:
    """Return the one-degree grid cell of a valid position as ``cell_lon`` and ``cell_lat``."""
    return {
        "cell_lon": F.floor("longitude").try_cast("int"),
        "cell_lat": F.floor("latitude").try_cast("int"),
    }


def to_cartesian(radius: float = EARTH_RADIUS_KM) -> dict[str, Column]:
    """Convert the position to ``x``, ``y`` and ``z``, avoiding special cases at the poles and antimeridian."""
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude) * radius,
        "y": F.cos(latitude) * F.sin(longitude) * radius,
        "z": F.sin(latitude) * radius,
    }


def distance_km(longitude: Column | str, latitude: Column | str) -> Column:
    """Return the haversine distance from the row's ``longitude`` and ``latitude`` columns to the given position."""
    sin_half_dlon = F.sin(F.radians(as_column(longitude) - F.col("longitude")) / 2)
    sin_half_dlat = F.sin(F.radians(as_column(latitude) - F.col("latitude")) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians("latitude")) * F.cos(
        F.radians(latitude)
    ) * F.pow(sin_half_dlon, 2)
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def arc_to_chord(arc_km: Column | float) -> Column | float:
    """Convert a great-circle distance to its chord length."""
    sin = F.sin if isinstance(arc_km, Column) else math.sin
    return 2 * EARTH_RADIUS_KM * sin(arc_km / (2 * EARTH_RADIUS_KM))


def vector_length(component_template: str) -> Column:
    """Return the Euclidean norm of a vector whose components are given by a SQL template with an ``{axis}`` placeholder."""
    squares = (f"pow({component_template.format(axis=axis)}, 2)" for axis in AXES)
    return F.expr(f"sqrt({' + '.join(squares)})")
