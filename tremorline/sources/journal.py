"""An append-only Parquet log with one subdirectory per batch, readable as a stream."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorline.sources.files import Folder
from tremorline.sources.table import Batch


class Journal:
    """A log that stages each batch and commits it by rename, so readers see it atomically and exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def is_empty(self) -> bool:
        return not self._folder.exists()

    def has(self, batch: Batch | None) -> bool:
        return self._folder.exists(batch_dir_name(batch))

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, unless ``batch`` has already been committed."""
        if not self.has(batch):
            staging_name = f"_draft-{uuid.uuid4().hex}"
            df.write.parquet(f"{self._folder.path}/{staging_name}")
            self._folder.rename(staging_name, batch_dir_name(batch))

    def read(self, batch: Batch | None = None) -> DataFrame:
        """Read all committed rows, or only those of ``batch``."""
        path = (
            f"{self._folder.path}/{batch_dir_name(batch)}"
            if batch
            else self._folder.path
        )
        paths = [] if self.is_empty() else [path]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_stream(self, except_writer: str | None = None) -> DataFrame:
        """Read the journal as a stream, skipping the batch directories of ``except_writer`` without listing them."""
        batch_glob = (
            _glob_excluding_prefix(f"{except_writer}-") if except_writer else "*"
        )
        return self._spark.readStream.schema(self._schema).parquet(
            f"{self._folder.path}/batch_id={batch_glob}"
        )


def batch_dir_name(batch: Batch | None) -> str:
    """Return the subdirectory name for a batch, or a new unique name if ``batch`` is None."""
    return (
        f"batch_id={batch.writer}-{batch.number}"
        if batch
        else f"batch_id=once-{uuid.uuid4().hex}"
    )


def _glob_excluding_prefix(prefix: str) -> str:
    """Build a glob excluding ``prefix``. Globs only negate single characters, so each position needs an alternative."""
    alternatives = (
        f"{prefix[:index]},{prefix[:index]}[!{char}]*"
        for index, char in enumerate(prefix)
    )
    return "{" + ",".join(alternatives) + "}"
