"""Export the catalogue as line-delimited GeoJSON for mapping tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import finite_field
from tremorline.functions.geo import has_valid_position
from tremorline.functions.numbers import finite_or_null
from tremorline.functions.time import utc_date
from tremorline.schema import EVENT_FIELDS
from tremorline.session import create_scratch_dir
from tremorline.sources.datasets import load
from tremorline.sources.table import Table


def to_geojson_feature() -> Column:
    """Serialize an event as a GeoJSON Feature in the feed's schema. NaN and infinite values become null."""
    properties = (
        finite_field(field).alias(field.key) for field in EVENT_FIELDS if field.key
    )
    coordinates = F.array_compact(
        F.array("longitude", "latitude", finite_or_null("depth"))
    )
    point = F.struct(F.lit("Point").alias("type"), coordinates.alias("coordinates"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        "id",
        F.when(has_valid_position(), point).alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def export_geojson(events: DataFrame, path: str) -> Table:
    """Write one feature per line, partitioned by insert date directly under ``path``.

    Overwrites any previous export. Raises ``FileExistsError`` if ``path`` contains a different table.
    """
    export = Table(
        events.sparkSession, path, partition_by=["export_date"], format="text"
    )
    if export.exists() and export.schema.names != ["feature", "export_date"]:
        raise FileExistsError(f"{path} holds another table than an export")
    by_date = events.withColumn(
        "export_date", utc_date("created_at")
    ).repartitionByRange("export_date", "id")
    export.replace(by_date.select(to_geojson_feature().alias("feature"), "export_date"))
    return export


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event table and return each exported line with its main fields parsed."""
    lines = export_geojson(
        load(spark, data_dir, "earthquakes"), f"{create_scratch_dir(spark)}/geojson"
    ).read()
    feature_schema = """id string,
        properties struct<mag double, place string, time bigint>,
        geometry struct<coordinates array<double>>"""
    return lines.withColumn("parsed", F.from_json("feature", feature_schema)).select(
        "parsed.id",
        "export_date",
        "feature",
        F.col("parsed.properties.mag").alias("magnitude"),
        "parsed.properties.place",
        F.col("parsed.properties.time").alias("timestamp"),
        *(
            F.get("parsed.geometry.coordinates", index).alias(name)
            for index, name in enumerate(("longitude", "latitude", "depth"))
        ),
    )
