"""Feed snapshot storage: raw GeoJSON files written by a poller, and the compacted Parquet archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.time import utc_date
from tremorline.schema import SNAPSHOT_SCHEMA
from tremorline.sources.files import BINARY_FILE_SCHEMA, Folder

_DOCUMENT_NAME_PATTERN = r"/(\d+)_(\d+)_(\d+)\.geojson$"


def read_documents(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read snapshots from one file per poll, named ``<run id>_<snapshot id>_<poll time in epoch ms>.geojson``.

    Each file is read as a single document, regardless of its content. Files with other names are
    ignored, as are empty files, which Spark does not list.
    """
    reader = (spark.readStream if streaming else spark.read).format("binaryFile")
    files_df = reader.schema(BINARY_FILE_SCHEMA).load(
        path, recursiveFileLookup=True, pathGlobFilter="*.geojson"
    )
    run_id, snapshot_id, polled_ms = (
        F.regexp_extract("path", _DOCUMENT_NAME_PATTERN, group).cast("bigint")
        for group in (1, 2, 3)
    )
    return files_df.filter(F.col("path").rlike(_DOCUMENT_NAME_PATTERN)).select(
        snapshot_id.alias("snapshot_id"),
        run_id.alias("run_id"),
        F.timestamp_millis(polled_ms).alias("polled_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def append_to_archive(snapshots: DataFrame, path: str) -> None:
    """Append raw documents and their poll times to large Parquet files, partitioned by poll date.

    Overlapping polls compress very well together, and years of data remain fast to list. Snapshots
    that are already archived are skipped.
    """
    dated_df = snapshots.withColumn("poll_date", utc_date("polled_at"))
    if Folder(snapshots.sparkSession, path).exists():
        dated_df = dated_df.join(
            read_archive(snapshots.sparkSession, path), "snapshot_id", "left_anti"
        )
    sort_cols = ["poll_date", "run_id", "polled_at", "snapshot_id"]
    sorted_df = dated_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df.write.parquet(path, "append", "poll_date", compression="zstd")


def read_archive(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read archived snapshots, including the ``poll_date`` column for partition pruning."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(f"{SNAPSHOT_SCHEMA}, poll_date date").parquet(path)
