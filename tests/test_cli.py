"""End-to-end tests that chain jobs through the CLI, as an operator would."""

from pathlib import Path

import pytest

from tests.builders import NOW_MS, make_event, feature, poll, write_rows
from tremorline.cli import main
from tremorline.plans.dashboard.panels import Dashboard
from tremorline.queries import discover_queries
from tremorline.sources.event_table import EventTable
from tremorline.sources.table import Table
from tremorline.sources.topic import FolderTopic


@pytest.fixture
def run(spark, folder):
    """Return a function that runs a CLI command, expanding @ to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{folder}/") for arg in command.split()], spark
    )


def write_landing_file(folder: str, snapshot_id: int, **magnitudes: float) -> None:
    polled_ms = NOW_MS + snapshot_id * 60_000
    features = [
        feature(event_id, mag=magnitude, time=polled_ms - 1)
        for event_id, magnitude in magnitudes.items()
    ]
    Path(folder, "landing").mkdir(exist_ok=True)
    Path(folder, f"landing/1_{snapshot_id}_{polled_ms}.geojson").write_text(
        poll(snapshot_id, 0, features)["body"]
    )


def read_summary_totals(spark, folder: str) -> set[int]:
    return {row.total for row in Dashboard(spark, folder).read("summary").collect()}


def test_run_command_executes_pipeline_and_resumes_incrementally(spark, folder, run):
    for snapshot_id, (magnitudes, expected_total) in enumerate(
        [({"a": 1, "b": 2}, 2), ({"b": 3, "c": 4}, 3), ({}, 3)]
    ):
        if magnitudes:
            write_landing_file(folder, snapshot_id, **magnitudes)
        run("run @system --documents @landing --as-of 2024-01-31T00:30")
        assert read_summary_totals(spark, f"{folder}/system/panels") == {expected_total}
    assert FolderTopic(spark, f"{folder}/system/topic").read().count() == 4


def test_stages_and_monitors_run_as_separate_jobs(spark, folder, run):
    write_landing_file(folder, 1, a=1.0, b=2.0)
    write_landing_file(folder, 2, a=6.5)
    run("setup @events")
    run("publish @topic @producer --documents @landing --catch-up")
    run("ingest @topic @events @consumer --journal --catch-up")
    run("refresh @events @panels --hours 1 24 --limit 0")
    assert read_summary_totals(spark, f"{folder}/panels") == {2}

    run("watch-feed first-sightings @firsts --documents @landing --catch-up")
    run("watch-topic message-log @topic @log --catch-up")
    run("watch-table sliding @events @sliding --catch-up")
    run("alert @topic @notices --catch-up")
    for name, expected_count in {
        "firsts": 2,
        "log": 3,
        "sliding": 6,
        "notices": 1,
    }.items():
        run(f"compact @{name}/output")
        assert Table(spark, f"{folder}/{name}/output").read().count() == expected_count


def test_batch_jobs(spark, folder, run, capsys):
    write_landing_file(folder, 1, lost=1.0)
    arrivals = [
        make_event(event_id, arrival_id=len(event_id), updated="2")
        for event_id in ("new", "stored")
    ]
    write_rows(f"{folder}/stored", "earthquakes", [make_event("stored", updated="1")])
    write_rows(f"{folder}/arrivals", "quake_arrivals", arrivals)
    run("load @events @stored")
    run("pack @landing @archive")
    run("backfill @archive @events @aside")
    run("merge @arrivals @events @refused")
    run("upsert @arrivals @events @refused")
    run("repair @refused @events @outcomes")
    run("offload @events @copy")
    run("maintain @events @old --as-of 2024-03-01")
    run("republish @old @topic")
    run("export @old @geojson")
    archived_df = EventTable(spark, f"{folder}/old").read()
    assert sorted(archived_df.select("id", "updated").collect()) == [
        ("lost", ""),
        ("new", "2"),
        ("stored", "2"),
    ]
    assert FolderTopic(spark, f"{folder}/topic").read().count() == 3
    assert capsys.readouterr().out.endswith("export_date=2024-01-31\n")


def test_queries_run_by_name(spark, folder, run, sample_dir):
    run(f"query summary_stats {sample_dir} --output @result")
    assert spark.read.parquet(f"{folder}/result").count() == 5
    with pytest.raises(SystemExit):
        run(f"query no_such_query {sample_dir}")


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in query_docs
    ] == []
