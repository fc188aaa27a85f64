"""The event table: one row per id, partitioned by insert date and Z-ordered for data skipping."""

from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import MAGNITUDE_RANGE, revision
from tremorline.functions.numbers import clamp
from tremorline.functions.time import DAY_MS, period_index, utc_date
from tremorline.functions.zorder import z_order
from tremorline.operators.dedup import first_per_key
from tremorline.operators.enrich import enrich_events, add_audit_timestamps
from tremorline.operators.joins import can_broadcast, lookup_join
from tremorline.schema import STORED_SCHEMA
from tremorline.session import materialize, run_concurrently
from tremorline.sources.journal import Journal, batch_dir_name
from tremorline.sources.table import Batch, Table

TARGET_FILE_BYTES = 256 * 1024 * 1024
_Z_ORDER_BITS = 10
_IDS, _JOURNAL = "_ids", "_journal"


class EventTable:
    """A table of events keyed by ``id``. Input rows must already be validated.

    Every inserted id is recorded in a hidden id log in the same commit. The log enforces uniqueness:
    it retains ids after their rows are archived, and a streaming job can read it incrementally instead
    of scanning it. Only one job may insert at a time; archiving and compaction can run concurrently with it.
    """

    def __init__(self, spark: SparkSession, path: str, keep_journal: bool = False):
        self._table = Table(spark, path, partition_by=["created_date"])
        self._ids = Journal(spark, f"{self._table.path}/{_IDS}", "id string")
        self._keep_journal = keep_journal

    def create(self, *extra_columns: str) -> Self:
        """Create the table if it does not exist. Extra columns are DDL strings such as ``msg_offset bigint``."""
        self._table.create(
            ", ".join([STORED_SCHEMA, *extra_columns, "created_date date"])
        )
        return self

    def read(self, created_from: datetime | None = None) -> DataFrame:
        """Read all events, or those inserted at or after ``created_from``, without listing earlier partitions."""
        if created_from is None:
            return self._table.read()
        partitions = [
            name
            for name in self._table.partitions()
            if name >= _partition_dir_name(created_from)
        ]
        return self._table.read(partitions).filter(F.col("created_at") >= created_from)

    def read_last_date(self) -> DataFrame:
        return self._table.read(self._table.partitions()[-1:])

    def follow_ids(self, except_writer: str | None = None) -> DataFrame:
        """Stream every ``id`` ever inserted, excluding those written by ``except_writer``."""
        return self._ids.read_stream(except_writer)

    def journal(self) -> Journal:
        """Return the journal of rows inserted with ``keep_journal`` enabled, for streaming monitors to consume."""
        return Journal(
            self._table.spark, f"{self._table.path}/{_JOURNAL}", self._table.schema
        )

    def has(self, batch: Batch | None) -> bool:
        """Return whether this batch has already been committed."""
        return self._table.exists() and self._ids.has(batch)

    def without_stored(self, events: DataFrame) -> DataFrame:
        """Filter out events whose id is already stored or archived."""
        if not self._table.exists() or self._ids.is_empty():
            return events
        return events.join(
            _prefilter_stored_rows(self._ids.read(), events), "id", "left_anti"
        )

    def load(self, events: DataFrame, clustered: bool = True) -> None:
        """Bulk-load events with distinct ids, skipping those already stored.

        Setting ``clustered=False`` avoids a shuffle and defers Z-ordering to :meth:`compact`.
        """
        df = self._conform(events)
        if not self._ids.is_empty():
            df = materialize(df.join(self._ids.read(), "id", "left_anti"))
            if df.isEmpty():
                return
        self._write(
            _cluster_by_z_order(df) if clustered else df, {_IDS: df.select("id")}
        )

    def insert_missing(
        self, events: DataFrame, order: Sequence[str], batch: Batch | None = None
    ) -> int:
        """Insert the first row by ``order`` for each id never stored before, and return the inserted row count."""
        return self._insert(events, order, self.without_stored, batch)

    def insert_new(
        self, events: DataFrame, order: Sequence[str], new_ids: DataFrame, batch: Batch
    ) -> int:
        """Like :meth:`insert_missing`, for a stream that has already derived ``new_ids`` using :meth:`follow_ids`."""
        return self._insert(
            events,
            order,
            lambda deduped_df: deduped_df.join(new_ids, "id", "left_semi"),
            batch,
        )

    def upsert_revisions(self, events: DataFrame, order: Sequence[str]) -> None:
        """Upsert events: insert new ids and update rows that have a strictly newer revision.

        Ties between incoming revisions are broken by ``order``, and archived events are not updated.
        Updated rows keep their insert time. Only files containing updated rows are rewritten, and
        their unchanged rows are copied without re-sorting.
        """
        latest_df = first_per_key(events, ["id"], [revision(-1).desc(), *order])
        stored_df = self._table.read().select(
            "id",
            F.struct(
                revision(-1).alias("revision"),
                "created_at",
                F.input_file_name().alias("file"),
            ).alias("was"),
        )
        is_new_or_updated = F.isnull("was") | (revision(-1) > F.col("was.revision"))
        changes_df = materialize(
            add_audit_timestamps(latest_df)
            .join(_prefilter_stored_rows(stored_df, events), "id", "left")
            .filter(is_new_or_updated)
        )
        inserts_df = materialize(
            self.without_stored(changes_df.filter(F.isnull("was")))
        )
        updates_df = changes_df.filter(F.isnotnull("was")).withColumn(
            "created_at", F.col("was.created_at")
        )

        affected_files = [
            self._table.name_of(path)
            for (path,) in updates_df.select("was.file").distinct().collect()
        ]
        unchanged_df = lookup_join(
            self._table.read(affected_files),
            updates_df.select("id"),
            ["id"],
            "left_anti",
        )
        upserts_df = _cluster_by_z_order(
            self._conform(inserts_df.unionByName(updates_df))
        )
        self._write(
            unchanged_df.unionByName(upserts_df),
            {_IDS: inserts_df.select("id")},
            replacing=affected_files,
        )

    def move_to(self, archive: Self, created_before: datetime) -> None:
        """Move events inserted before ``created_before`` to ``archive``, removing them only after that write commits."""
        cutoff_partition = _partition_dir_name(created_before)
        candidates_df = self._table.read(
            [name for name in self._table.partitions() if name <= cutoff_partition]
        )
        is_expired = F.col("created_at") < created_before
        archive.load(candidates_df.filter(is_expired))
        is_cutoff_date = F.col("created_date") == utc_date(F.lit(created_before))
        self._table.swap(
            candidates_df,
            _cluster_by_z_order(candidates_df.filter(is_cutoff_date & ~is_expired)),
        )

    def compact(self) -> None:
        """Compact partitions that have more than twice the target number of files for their size."""
        if not self.read().inputFiles():
            return
        files_by_partition = self._table.file_sizes().groupBy(
            F.concat(F.lit("created_date="), "created_date").alias("date")
        )
        stats_df = files_by_partition.agg(
            F.count("*").alias("files"),
            F.ceil(F.sum("length") / TARGET_FILE_BYTES).alias("needed"),
        )
        target_file_counts = dict(
            stats_df.filter(F.col("files") > 2 * F.col("needed"))
            .select("date", "needed")
            .collect()
        )
        if target_file_counts:
            fragmented_df = self._table.read(target_file_counts)
            self._table.swap(
                fragmented_df,
                _cluster_by_z_order(fragmented_df, sum(target_file_counts.values())),
            )

    def _insert(
        self,
        events: DataFrame,
        order: Sequence[str],
        filter_new: Callable[[DataFrame], DataFrame],
        batch: Batch | None,
    ) -> int:
        if self.has(batch):
            return self._ids.read(batch).count()
        inserts_df = materialize(
            self._conform(filter_new(first_per_key(events, ["id"], order)))
        )
        if inserted_count := inserts_df.count():
            logs = {_IDS: inserts_df.select("id")} | (
                {_JOURNAL: inserts_df} if self._keep_journal else {}
            )
            self._write(_cluster_by_z_order(inserts_df), logs, batch=batch)
        return inserted_count

    def _write(
        self,
        df: DataFrame,
        logs: dict[str, DataFrame],
        replacing: Collection[str] = (),
        batch: Batch | None = None,
    ) -> None:
        with self._table.change(replacing) as staging_dir:
            batch_dir = batch_dir_name(batch)
            log_writes = [
                partial(
                    log_df.write.parquet, f"{staging_dir.path}/{log_name}/{batch_dir}"
                )
                for log_name, log_df in logs.items()
            ]
            run_concurrently(
                df.sparkSession,
                [partial(self._table.save, df, staging_dir), *log_writes],
            )

    def _conform(self, events: DataFrame) -> DataFrame:
        """Conform events to the table schema, computing derived columns and filling missing ones with null."""
        return (
            enrich_events(events)
            .withColumn("created_date", utc_date("created_at"))
            .to(self._table.schema)
        )


def _prefilter_stored_rows(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Filter stored rows to the incoming ids before any shuffle, if those ids are small enough to broadcast."""
    ids_df = events.select("id")
    return (
        stored.join(F.broadcast(ids_df), "id", "left_semi")
        if can_broadcast(ids_df)
        else stored
    )


def _partition_dir_name(timestamp: datetime) -> str:
    return f"created_date={timestamp.astimezone(UTC).date()}"


def _cluster_by_z_order(
    events: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Z-order each date partition by event time, magnitude, longitude and latitude.

    Every file and row group then covers a narrow range of all four columns, so Parquet min/max
    statistics let a filter on any of them skip most of the data.
    """
    ms_since_midnight = (
        F.col("timestamp").cast("double") - period_index("created_at", DAY_MS) * DAY_MS
    )
    quantized_cols = {
        "_time": _quantize(ms_since_midnight, 0, DAY_MS),
        "_magnitude": _quantize(F.col("magnitude"), *MAGNITUDE_RANGE),
        "_longitude": _quantize(F.col("longitude"), -180, 180),
        "_latitude": _quantize(F.col("latitude"), -90, 90),
    }
    indexed_df = (
        events.withColumns(quantized_cols)
        .withColumn("_z", z_order(_Z_ORDER_BITS, **dict.fromkeys(quantized_cols, 1)))
        .drop(*quantized_cols)
    )
    sort_cols = ["created_date", "_z", "id"]
    partitioned_df = (
        indexed_df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else indexed_df.repartitionByRange(*sort_cols)
    )
    return partitioned_df.sortWithinPartitions(*sort_cols).drop("_z")


def _quantize(value: Column, low: float, high: float) -> Column:
    return F.floor(
        (clamp(value, low, high) - low) / (high - low) * (2**_Z_ORDER_BITS - 1)
    )
