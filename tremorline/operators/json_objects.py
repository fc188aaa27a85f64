"""Strict parsing of JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.session import apply_sql_settings

_END_MARKER_FIELD = "_end_of_document"


def with_parsed_json_object(
    df: DataFrame, name: str, text: Column, fields: str, allow_nan: bool = False
) -> DataFrame:
    """Add a struct column with the given ``fields``, which is null unless ``text`` is exactly one JSON object.

    A field of the wrong type becomes null without affecting the others. Duplicate keys keep the last value.

    ``from_json`` ignores trailing content after the first object. To detect it, the text is wrapped
    in an array whose second element is an end marker, and the parser must reach that marker.
    """
    apply_sql_settings(df.sparkSession)
    byte_length = F.octet_length(text)
    wrapped_json = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_END_MARKER_FIELD}":'),
        byte_length.cast("string"),
        F.lit("}]"),
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    parsed = df.withColumns(
        {
            "_parts": F.from_json(
                wrapped_json,
                f"array<struct<{fields}, {_END_MARKER_FIELD} int>>",
                options,
            ),
            "_length": byte_length,
        }
    )
    valid_object = F.when(
        (F.size("_parts") == 2)
        & (F.get("_parts", 1)[_END_MARKER_FIELD] == F.col("_length")),
        F.get("_parts", 0),
    )
    return with_non_inlined_column(parsed, name, valid_object).drop("_parts", "_length")


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters reuse; a plain projection would be inlined and re-evaluated."""
    return df.withColumn(name, F.explode_outer(F.array(value)))
