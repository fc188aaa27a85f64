"""Parse GeoJSON feed snapshots into flat event rows.

Features are stored as variants, which distinguish a missing key from a JSON null: a missing key gets
a default, whereas a null stays null. All functions support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.operators.json_objects import (
    with_non_inlined_column,
    with_parsed_json_object,
)
from tremorline.schema import EVENT_FIELDS, EventField

# Fields that are numeric in the feed but strings in an event, where a null becomes a placeholder string.
_NULL_PLACEHOLDERS = {"updated": "None", "tz": "None"}

_PROPERTIES_DDL = ", ".join(
    f"{field.key} variant" for field in EVENT_FIELDS if field.key
)
# After a cast to this schema, a struct or array is null if missing or malformed, and a leaf only if missing.
_FEATURE_SCHEMA = f"struct<id variant, geometry struct<coordinates array<variant>>, properties struct<{_PROPERTIES_DDL}>>"


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse ``body`` into ``is_object``, ``features`` (null if there is no such array) and its size, ``fetched``."""
    parsed = with_parsed_json_object(
        snapshots, "document", F.col("body"), "features array<variant>"
    )
    return parsed.withColumns(
        {
            "is_object": F.col("document").isNotNull(),
            "features": F.col("document.features"),
            "fetched": F.coalesce(F.array_size("document.features"), F.lit(0)).cast(
                "bigint"
            ),
        }
    ).drop("body", "document")


def explode_features(snapshots: DataFrame, keep_empty_polls: bool = False) -> DataFrame:
    """Return one row per ``feature`` of each snapshot, with its ``feature_index`` in the array.

    With ``keep_empty_polls``, a poll without features yields one row in which both are null, and
    ``has_list`` distinguishes an empty array from a failed poll.
    """
    explode = F.posexplode_outer if keep_empty_polls else F.posexplode
    polls = parse_snapshots(snapshots).withColumn(
        "has_list", F.col("features").isNotNull()
    )
    return polls.select(
        "*", explode("features").alias("feature_index", "feature")
    ).drop("features", "is_object")


def flatten(features: DataFrame) -> DataFrame:
    """Add the event fields of each ``feature`` and a rejection ``reason``, which is null for valid features.

    The reason names the first element that is present but malformed.
    """
    malformed_cases = " ".join(
        f"WHEN parts.{path} IS NULL AND {_variant_get_sql(path)} IS NOT NULL THEN '{path.rpartition('.')[2]}'"
        for path in ("geometry", "properties", "geometry.coordinates")
    )
    reason_sql = f"""CASE WHEN parts IS NULL AND feature IS NOT NULL THEN 'feature' {malformed_cases}
        WHEN schema_of_variant(parts.id) NOT IN ('STRING', 'VOID') THEN 'id' END AS reason"""
    parsed = with_non_inlined_column(
        features, "parts", F.col("feature").try_cast(_FEATURE_SCHEMA)
    )
    return parsed.selectExpr(
        *features.columns, *map(_field_sql, EVENT_FIELDS), reason_sql
    )


def sightings(snapshots: DataFrame) -> DataFrame:
    """Return every valid feature of every snapshot as a flat event, without deduplicating."""
    valid_events = flatten(explode_features(snapshots)).filter(F.col("reason").isNull())
    return valid_events.drop("feature", "reason", "fetched", "has_list")


def get_feature_string(path: str) -> Column:
    """Return the value at ``path`` in ``feature`` if it is a JSON string, otherwise null."""
    return F.expr(_strict_cast_sql(_variant_get_sql(path), "string"))


def get_feature_number(path: str, sql_type: str) -> Column:
    """Return the value at ``path`` in ``feature`` if it is a JSON number that fits ``sql_type``, otherwise null."""
    return F.expr(_strict_cast_sql(_variant_get_sql(path), sql_type))


def _variant_get_sql(path: str) -> str:
    return f"try_variant_get(feature, '$.{path}')"


def _strict_cast_sql(variant_sql: str, sql_type: str) -> str:
    """Build a type-checked cast, since a plain variant cast coerces "2.5" to a double and 2.0 to an integer."""
    type_check = {"string": "= 'STRING'", "double": "NOT IN ('STRING', 'BOOLEAN')"}.get(
        sql_type, "= 'BIGINT'"
    )
    return f"if(schema_of_variant({variant_sql}) {type_check}, try_cast({variant_sql} AS {sql_type}), NULL)"


def _field_sql(field: EventField) -> str:
    path, _, index = field.path.removesuffix("]").partition("[")
    variant_sql = f"get(parts.{path}, {index})" if index else f"parts.{path}"
    if field.type != "string":
        return f"if({variant_sql} IS NULL, 0, {_strict_cast_sql(variant_sql, field.type)}) AS {field.name}"
    string_sql = f"try_cast({variant_sql} AS string)"
    if field.name in _NULL_PLACEHOLDERS:
        string_sql = f"coalesce({string_sql}, '{_NULL_PLACEHOLDERS[field.name]}')"
    return f"if({variant_sql} IS NULL, '', {string_sql}) AS {field.name}"
