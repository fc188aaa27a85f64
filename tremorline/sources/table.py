"""Output tables stored as plain Spark directories, with crash-safe commits and idempotent batch writes."""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorline.session import materialize
from tremorline.sources.files import BINARY_FILE_SCHEMA, Folder
from tremorline.sources.staging import StagedFolder

# Immutable metadata file with the schema, partitioning and format, which cannot be inferred from an empty table.
_LAYOUT_FILE = "_layout.json"


class Batch(NamedTuple):
    """An idempotency key for one micro-batch of a named writer. A sink commits it once, even if it is replayed."""

    writer: str
    number: int


class Table:
    """A file-based table at ``path``. Reading that path with ``spark.read`` returns exactly its current rows.

    ``partition_by`` lists the numeric or date partition columns. Partitions are identified by
    directory name, such as ``created_date=2024-01-30``. Both ``partition_by`` and ``format``
    apply only when the table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ):
        self.spark = spark
        self._folder = StagedFolder(spark, path)
        self.path = self._folder.path
        self._partition_by = list(partition_by)
        self._format = format
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table exists. As a side effect, complete any interrupted commits."""
        self._folder.finish_changes()
        if self._schema is None and self._folder.exists(_LAYOUT_FILE):
            layout = json.loads(self._folder.read_text(_LAYOUT_FILE))
            self._partition_by, self._format = layout["partition_by"], layout["format"]
            self._schema = StructType.fromJson(layout["schema"])
        return self._schema is not None

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._refuse_foreign_files()
            self._describe(StructType.fromDDL(schema), self._folder)

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._schema

    def partitions(self) -> list[str]:
        return (
            self._folder.names("/".join(f"{column}=*" for column in self._partition_by))
            if self.exists()
            else []
        )

    def file_sizes(self) -> DataFrame:
        """Return each file's ``path``, ``length`` and partition values without reading its content."""
        return self.spark.read.load(self.path, "binaryFile", BINARY_FILE_SCHEMA).drop(
            "content"
        )

    def read(self, relative_paths: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions or files."""
        schema = self.schema
        paths = (
            [self.path]
            if relative_paths is None
            else [f"{self.path}/{name}" for name in relative_paths]
        )
        options = {"basePath": self.path} if paths else {}
        # The text source rejects partition columns when there are no partition directories to discover them from.
        read_format = (
            "parquet"
            if self._format == "text" and self._partition_by and not self.partitions()
            else self._format
        )
        return self.spark.read.load(paths, read_format, schema, **options).selectExpr(
            *schema.names
        )

    def name_of(self, file_path: str) -> str:
        """Return a data file's path relative to the table root, as accepted by :meth:`read`."""
        return "/".join(file_path.split("/")[-1 - len(self._partition_by) :])

    def has(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return any(
            int(marker.rpartition("-")[2]) >= batch.number
            for marker in self._markers(batch)
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._write(df, [], batch)

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(
            df.join(self.read(), list(key_cols), "left_anti") if self.exists() else df
        )

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        self._write(df, None, batch)

    def swap(
        self, existing_df: DataFrame, df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace the files of an earlier :meth:`read` with ``df``, preserving data appended since that read."""
        self._write(df, list(map(self.name_of, existing_df.inputFiles())), batch)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        batch: Batch | None = None,
        outdated_df: DataFrame | None = None,
    ) -> None:
        """Insert ``df``, replacing stored rows whose keys are in ``outdated_df`` (which defaults to ``df``).

        Only partitions that appear in either DataFrame are read and rewritten.
        """
        if not self.exists():
            return self.append(self._gathered(df), batch)
        df = materialize(df)
        outdated_df = df if outdated_df is None else outdated_df
        partition_path = F.concat_ws(
            "/",
            *(F.concat(F.lit(f"{column}="), column) for column in self._partition_by),
        )
        affected_partitions = (
            df.select(partition_path)
            .union(outdated_df.select(partition_path))
            .distinct()
            .collect()
        )
        existing_df = self.read(
            [name for (name,) in affected_partitions if self._folder.exists(name)]
        )
        unchanged_df = existing_df.join(
            outdated_df.select(*key_cols), list(key_cols), "left_anti"
        )
        self.swap(existing_df, self._gathered(df.unionByName(unchanged_df)), batch)

    def compact(self) -> None:
        """Compact the table into fewer files. Safe to run while a stream is appending."""
        existing_df = self.read()
        self.swap(existing_df, existing_df.hint("rebalance", *self._partition_by))

    @contextmanager
    def change(self, replacing: Collection[str] | None = ()) -> Iterator[Folder]:
        """Yield a staging directory for :meth:`save`, so callers can add their own hidden files to the same commit."""
        if not self.exists():
            self._refuse_foreign_files()
        with self._folder.change(replacing) as staging_dir:
            yield staging_dir

    def save(self, df: DataFrame, staging_dir: Folder) -> None:
        df.write.save(staging_dir.path, self._format, "append", self._partition_by)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, so that every task does not write a file to every partition."""
        # The rebalance hint requires AQE, which Spark disables in the micro-batches of a stateful stream.
        if (
            self._partition_by
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true"
        ):
            return df.repartition(*self._partition_by)
        return df.hint("rebalance", *self._partition_by)

    def _write(
        self, df: DataFrame, replacing: list[str] | None, batch: Batch | None
    ) -> None:
        if self.has(batch):
            return
        if markers := self._markers(batch):
            files = (
                map(self.name_of, self.read().inputFiles())
                if replacing is None
                else replacing
            )
            replacing = [*files, *markers]
        with self.change(replacing) as staging_dir:
            self.save(df, staging_dir)
            if self._schema is None:
                self._describe(df.schema, staging_dir)
            if batch:
                staging_dir.write_text(f"_batch-{batch.writer}-{batch.number}", "")

    def _markers(self, batch: Batch | None) -> list[str]:
        """List the empty marker files that record the writer's last batch and are committed with its rows."""
        return (
            self._folder.names(f"_batch-{batch.writer}-*")
            if batch and self.exists()
            else []
        )

    def _describe(self, schema: StructType, folder: Folder) -> None:
        layout = {
            "schema": schema.jsonValue(),
            "partition_by": self._partition_by,
            "format": self._format,
        }
        folder.write_text(_LAYOUT_FILE, json.dumps(layout))

    def _refuse_foreign_files(self) -> None:
        if self._folder.names("[!_.]*"):
            raise FileExistsError(f"{self.path} holds other files than a table's")
