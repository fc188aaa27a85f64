"""Numeric column expressions that handle null, NaN and infinite values safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")
NOT_AVAILABLE = "N/A"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(F.abs(value) < INFINITY, as_column(value))


def in_range(value: Column | str, low: float, high: float) -> Column:
    """Check that the value is between ``low`` and ``high`` inclusive. Null and NaN yield false, never null."""
    value = as_column(value)
    return value.isNotNull() & value.between(low, high)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to a range. Null maps to ``low`` and NaN maps to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def truncating_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return truncating_div(as_column(value) - F.pmod(value, F.lit(divisor)), divisor)


def format_decimal(value: Column | str, decimal_places: int, unit: str = "") -> Column:
    """Format a number for display, returning ``N/A`` for null and non-finite values.

    Unlike ``format_string``, ``format_number`` rounds the exact binary value, so 1.15 is formatted as 1.1.
    """
    formatted = F.call_function(
        "format_number", finite_or_null(value), F.lit("0." + "0" * decimal_places)
    )
    return F.coalesce(F.concat(formatted, F.lit(unit)), F.lit(NOT_AVAILABLE))
