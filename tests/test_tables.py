"""Test that tables store each row exactly once across retries, failures and interrupted writes."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import DAY_MS, NOW, NOW_MS, make_event, make_df
from tests.comparison import get_query_plan
from tremorline.plans.catalog.loading import initialize_event_table
from tremorline.plans.catalog.maintenance import maintain
from tremorline.plans.dashboard.panels import PANELS, Dashboard
from tremorline.sources import event_table
from tremorline.sources.event_table import EventTable
from tremorline.sources.staging import REPLACED_MARKER, StagedFolder
from tremorline.sources.table import Batch, Table

SPARK_ERRORS = (Py4JJavaError, PySparkException)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def ids(table) -> list:
    return sorted(row.id for row in table.read().collect())


def make_arrival(arrival_id: int, event_id: str | None, **fields) -> dict:
    return make_event(event_id, arrival_id=arrival_id, **fields)


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(spark, folder)
    table.append(spark.range(3))
    with pytest.raises(SPARK_ERRORS):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('the last row fails')) AS id"
            )
        )
    assert ids(table) == [0, 1, 2]


def test_append_is_idempotent_per_writer_and_batch(spark, folder):
    for value, batch in enumerate(
        [Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 1), Batch("a", 0)]
    ):
        Table(spark, folder).append(spark.range(value, value + 1), batch)
    assert ids(Table(spark, folder)) == [0, 2, 3]


def test_direct_parquet_read_returns_only_current_rows(spark, folder):
    for start in (0, 5):
        df = spark.range(start, start + 3).selectExpr("id", "id div 2 AS half")
        Table(spark, folder, ["half"]).replace(df, Batch("job", start))
    assert sorted(spark.read.parquet(folder).collect()) == [(5, 2), (6, 3), (7, 3)]


@pytest.mark.parametrize("moves", range(4))
def test_recovers_from_crash_between_file_moves(spark, folder, monkeypatch, moves):
    Table(spark, folder).append(spark.range(0, 2, numPartitions=2))
    side_effects = [stop] + [StagedFolder._move] * moves
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StagedFolder, "_move", lambda *args: side_effects.pop()(*args))
        Table(spark, folder).replace(spark.range(2, 4, numPartitions=2))
    assert (
        ids(Table(spark, folder)) == [2, 3] and spark.read.parquet(folder).count() == 2
    )


def test_cleanup_deletes_only_current_jobs_replaced_files(spark, folder):
    Table(spark, folder).append(spark.range(1, numPartitions=1))
    (previous_run_file,) = Path(folder).glob("part-*")
    table = Table(spark, folder)
    for _ in range(3):
        table.replace(spark.range(2))
    assert [path.name for path in Path(folder, REPLACED_MARKER).rglob("part-*")] == [
        previous_run_file.name
    ]


def test_replace_rejects_non_table_directory(spark, folder):
    Path(folder, "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Table(spark, folder).replace(spark.range(1))
    assert [path.name for path in Path(folder).iterdir()] == ["notes.txt"]


def test_swap_preserves_concurrent_appends(spark, folder, monkeypatch):
    table = Table(spark, folder)
    table.append(spark.range(1))
    snapshot_df = table.read()

    def append_before_commit(*args):
        monkeypatch.undo()
        Table(spark, folder).append(spark.range(2, 3))
        StagedFolder._mark_ready(*args)

    Table(spark, folder).append(spark.range(1, 2))
    monkeypatch.setattr(StagedFolder, "_mark_ready", append_before_commit)
    table.swap(snapshot_df, spark.range(9, 10))
    assert ids(table) == [1, 2, 9]


def test_swap_fails_on_write_conflict(spark, folder):
    table = Table(spark, folder)
    table.append(spark.range(1))
    snapshot_df = table.read()
    Table(spark, folder).compact()
    with pytest.raises(RuntimeError):
        table.swap(snapshot_df, spark.range(1))
    assert ids(table) == [0]


def test_reading_missing_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        EventTable(spark, folder).read()


def test_upsert_rewrites_only_affected_partition_and_read_avoids_shuffle(spark, folder):
    table = Table(spark, folder, ["bucket"])
    table.upsert(
        spark.range(4).selectExpr("id", "0 AS value", "id % 2 AS bucket"), ["id"]
    )
    original_files = set(table.read().inputFiles())
    for value in (1, 2):
        table.upsert(
            spark.sql(f"SELECT 3L AS id, {value} AS value, 1L AS bucket"), ["id"]
        )
    assert [
        Path(path).parent.name
        for path in original_files & set(table.read().inputFiles())
    ] == ["bucket=0"]
    assert "Exchange" not in get_query_plan(table.read())
    Table(spark, folder).compact()
    assert sorted(spark.read.parquet(folder).collect()) == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 0),
        (3, 2, 1),
    ]


def test_event_table_has_declared_schema_even_when_empty(spark, folder):
    empty_df = initialize_event_table(spark, folder).read()
    loaded_df = initialize_event_table(
        spark,
        folder,
        make_df(spark, "earthquakes", [make_event("a")]).withColumn("stray", F.lit(1)),
    ).read()
    assert (
        len(empty_df.drop("created_date").columns) == 35
        and loaded_df.dtypes == empty_df.dtypes
    )
    assert loaded_df.select("magnitude_category", "depth_category").collect() == [
        ("Minor", "Shallow")
    ]


def test_clustering_enables_file_skipping_on_each_column(spark, folder, monkeypatch):
    rng = random.Random(0)
    ranges = {
        "timestamp": (NOW_MS, NOW_MS + DAY_MS),
        "magnitude": (-2, 10),
        "longitude": (-180, 180),
        "latitude": (-90, 90),
    }
    rows = [
        make_event(
            str(n), **{name: rng.randrange(*bounds) for name, bounds in ranges.items()}
        )
        for n in range(8_000)
    ]
    monkeypatch.setattr(event_table, "TARGET_FILE_BYTES", 40_000)
    table = EventTable(spark, folder).create()
    table.load(make_df(spark, "earthquakes", rows).repartition(200), clustered=False)
    table.compact()
    file_pdfs = [
        pq.ParquetFile(path.removeprefix("file://")).read().to_pandas()
        for path in table.read().inputFiles()
    ]
    for name, (low, high) in ranges.items():
        assert sum(
            pdf[name].min() < low + (high - low) / 8 for pdf in file_pdfs
        ) < 0.65 * len(file_pdfs), name


def test_rows_are_sorted_by_clustering_key_within_file(spark, folder):
    rows = [make_event(str(i), magnitude=i * 7 % 11 - 1.0) for i in range(11)]
    magnitudes = [
        row.magnitude
        for row in initialize_event_table(
            spark, folder, make_df(spark, "earthquakes", rows)
        )
        .read()
        .collect()
    ]
    assert magnitudes == sorted(magnitudes)


def test_archived_events_are_not_reinserted(spark, folder):
    events_df = make_df(
        spark,
        "earthquakes",
        [make_event("old", created_at=NOW - timedelta(days=9)), make_event("new")],
    )
    live = initialize_event_table(spark, f"{folder}/live", events_df)
    archive = EventTable(spark, f"{folder}/archive")
    maintain(spark, live, archive, NOW - timedelta(days=7))
    assert live.insert_missing(events_df, ["created_at"]) == 0
    live.load(events_df)
    live.upsert_revisions(events_df.withColumn("updated", F.lit("9")), ["created_at"])
    assert (ids(live), ids(archive)) == (["new"], ["old"])


def test_upsert_revisions_rewrites_only_affected_file(spark, folder):
    table = EventTable(spark, folder).create()
    table.load(
        make_df(
            spark, "earthquakes", [make_event(str(i)) for i in range(40)]
        ).repartition(4),
        clustered=False,
    )
    original_files = set(table.read().inputFiles())
    table.upsert_revisions(
        make_df(spark, "earthquakes", [make_event("7", updated="1")]), ["created_at"]
    )
    assert (len(original_files & set(table.read().inputFiles())), len(ids(table))) == (
        3,
        40,
    )


def test_archiving_recovers_from_crash_and_compacts_files(spark, folder, monkeypatch):
    cutoff = NOW - timedelta(hours=36)
    rows = [
        make_event(f"{hours:02}", created_at=NOW - timedelta(hours=hours))
        for hours in range(1, 73)
    ]
    live = EventTable(spark, f"{folder}/live").create()
    archive = EventTable(spark, f"{folder}/archive")
    live.load(make_df(spark, "earthquakes", rows).repartition(8), clustered=False)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(live._table._folder, "_mark_ready", stop)
        maintain(spark, live, archive, cutoff)
    assert (len(ids(live)), len(ids(archive))) == (72, 36)

    for _ in range(2):
        maintain(spark, live, archive, cutoff)
    assert (ids(live), ids(archive)) == (
        [row["id"] for row in rows[:36]],
        [row["id"] for row in rows[36:]],
    )
    assert len(live.read().inputFiles()) == len(archive.read().inputFiles()) == 2


def test_refresh_overwrites_all_panels_and_shows_no_data_notice(spark, folder):
    rows = [
        make_event("a", magnitude=1.15, depth=1234.56),
        make_event("b"),
        make_event("c", magnitude=None, timestamp=None),
    ]
    events_df = make_df(spark, "earthquakes", rows)
    dashboard = Dashboard(spark, folder)
    summary_columns = ["total", "mean_text", "max_text", "notice"]

    dashboard.refresh(events_df, as_of=NOW + timedelta(hours=24), limit=2)
    assert dashboard.read("summary").select(summary_columns).collect() == [
        (2, "1.15", "1.15", None)
    ]
    assert sorted(
        dashboard.read("latest")
        .select("row_no", "magnitude_text", "depth_text", "time_text")
        .collect()
    ) == [
        (1, "N/A", "5.0 km", "N/A"),
        (2, "1.1", "1234.6 km", "2024-01-30 23:00:00"),
    ]

    dashboard.refresh(events_df, as_of=NOW + timedelta(hours=25))
    assert dashboard.read("summary").select(summary_columns).collect() == [
        (0, "N/A", "N/A", "No data available")
    ]
    assert [panel for panel in PANELS if not dashboard.read(panel).isEmpty()] == [
        "summary"
    ]


def test_failed_refresh_leaves_all_panels_unchanged(spark, folder, monkeypatch):
    events_df = make_df(spark, "earthquakes", [make_event("a")])
    dashboard = Dashboard(spark, folder)
    dashboard.refresh(events_df, as_of=NOW)

    def fail_on_map_panel(df, path):
        (stop if path.endswith("/map") else df.write.parquet)(path)

    monkeypatch.setattr(dashboard, "write_panel", fail_on_map_panel)
    with pytest.raises(SimulatedCrash):
        dashboard.refresh(events_df, as_of=NOW + timedelta(hours=1))
    for panel in PANELS:
        assert spark.read.parquet(f"{folder}/{panel}").select(
            F.col("as_of") == NOW
        ).collect() == [(True,)]
