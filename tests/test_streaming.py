"""Test that streaming results are unaffected by micro-batch boundaries or by crashes around a commit."""

import time
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.builders import (
    HOUR_MS,
    NAN,
    NOW,
    NOW_MS,
    make_event,
    feature,
    make_df,
    make_message,
)
from tremorline.sources.datasets import load
from tremorline.sources.event_table import EventTable
from tremorline.sources.replay import Replay
from tremorline.sources.staging import StagedFolder
from tremorline.sources.table import Batch
from tremorline.streaming import activity_monitors
from tremorline.streaming.activity_monitors import (
    AftershockPairs,
    SlidingSummary,
    SwarmSessions,
)
from tremorline.streaming.alerts import MagnitudeEscalations, SearchAlerts
from tremorline.streaming.feed_monitors import FirstSightings
from tremorline.streaming.live_panels import LivePanels
from tremorline.streaming.runtime import CATCH_UP_INTERVAL, start_foreach_batch
from tremorline.streaming.topic_monitors import HourlyActivity, LatestState

MONITORS = {
    "stream_dedup": (FirstSightings, "feed_snapshots", "polled_at"),
    "stream_hourly_counts": (HourlyActivity, "quake_messages", "msg_offset"),
    "stream_latest_state": (LatestState, "quake_messages", "timestamp"),
    "stream_search_alerts": (SearchAlerts, "quake_arrivals", "arrival_id"),
    "stream_magnitude_escalations": (
        MagnitudeEscalations,
        "quake_arrivals",
        "arrival_id",
    ),
    "stream_sliding_summary": (SlidingSummary, "earthquakes", "created_at"),
    "stream_swarm_sessions": (SwarmSessions, "earthquakes", "created_at"),
    "stream_aftershock_pairs": (AftershockPairs, "earthquakes", "created_at"),
    "stream_panel_refresh": (LivePanels, "earthquakes", "created_at"),
}


def crash_at_commit(
    monkeypatch, start_query, table_name: str, after_commit: bool
) -> None:
    """Run a streaming query and inject a failure just before or just after it commits to the given table."""
    mark_ready = StagedFolder._mark_ready

    def mark_ready_with_failure(staged_folder, *names):
        is_target = staged_folder.path.endswith(table_name)
        if after_commit or not is_target:
            mark_ready(staged_folder, *names)
        if is_target:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StagedFolder, "_mark_ready", mark_ready_with_failure)
        start_query().awaitTermination()


def make_three_batch_replay(spark) -> Replay:
    values = [
        make_event("a"),
        b"oops",
        make_event("a"),
        make_event("b"),
        make_event("c", net="n" * 11),
        make_event("c"),
    ]
    return Replay(
        make_df(
            spark, "quake_messages", [make_message(*pair) for pair in enumerate(values)]
        ),
        "msg_offset",
        3,
    )


def make_edge_case_replay(spark) -> Replay:
    """Build three batches with null, empty and duplicate IDs, synthetic malformed payloads, and every message sent twice."""
    values = [make_event("a", magnitude=1.0), make_event(None), make_event("")]
    values += [None, make_event("a", magnitude=2.0), make_event("b", magnitude=3.0)]
    values += [b"", make_event("", magnitude=4.0), make_event("b", magnitude=5.0)]
    return Replay(
        make_df(
            spark,
            "quake_messages",
            [make_message(*pair) for pair in enumerate(values)] * 2,
        ),
        "msg_offset",
        3,
    )


def test_follow_ids_excludes_only_the_specified_writer(spark, folder):
    table = EventTable(spark, f"{folder}/events").create()
    writers = ["a-12", "a", "a-1", "a-123", "b"]
    received = []
    for writer in writers:
        table.insert_missing(
            make_df(spark, "earthquakes", [make_event(writer)]),
            ["id"],
            Batch(writer, 1),
        )
    ids_stream = table.follow_ids(except_writer="a-12")
    start_foreach_batch(
        ids_stream,
        lambda batch_df, _: received.extend(batch_df.collect()),
        f"{folder}/job",
        CATCH_UP_INTERVAL,
    ).awaitTermination()
    assert sorted(row.id for row in received) == writers[1:]


def test_late_event_merges_two_sessions_across_month_boundary(spark):
    midnight_ms = NOW_MS + 24 * HOUR_MS
    rows = [
        make_event("before", timestamp=midnight_ms - HOUR_MS),
        make_event("after", timestamp=midnight_ms + HOUR_MS),
    ]
    rows += [make_event("apart", timestamp=midnight_ms + 2 * HOUR_MS + 1)]
    rows += [
        make_event(
            "late",
            timestamp=midnight_ms,
            magnitude=4.0,
            created_at=NOW + timedelta(days=90),
        )
    ]
    swarms_df = SwarmSessions.replay(make_df(spark, "earthquakes", rows), "created_at")
    sessions_df = swarms_df.selectExpr(
        "unix_millis(started_at)", "unix_millis(ended_at)", "events", "max_magnitude"
    )
    assert sessions_df.collect() == [
        (midnight_ms - HOUR_MS, midnight_ms + HOUR_MS, 3, 4.0)
    ]


@pytest.mark.parametrize("kind", [SwarmSessions, SlidingSummary])
def test_single_event_batch_rewrites_one_partition(spark, folder, kind):
    noon_ms = NOW_MS + 12 * HOUR_MS
    rows = [
        make_event(f"{n}", timestamp=noon_ms - n % 3 * 24 * HOUR_MS, longitude=float(n))
        for n in range(30)
    ]
    source_df = make_df(spark, "earthquakes", rows)
    monitor = kind(spark, folder)
    file_sets = []
    for batch_df in (source_df, source_df.filter("id = '4'")):
        batch_df.write.parquet(f"{folder}/input", "append")
        monitor.start(
            spark.readStream.schema(source_df.schema).parquet(f"{folder}/input"),
            CATCH_UP_INTERVAL,
        ).awaitTermination()
        file_sets.append(set(monitor.output.read().inputFiles()))
    assert (
        len(file_sets[0]) >= 3
        and len({Path(path).parent for path in file_sets[0] ^ file_sets[1]}) == 1
    )


def run_aftershock_batch(spark, base_dir: str, rows: list[dict]) -> StreamingQuery:
    """Append one input batch, restart the aftershock pairing query and wait for it to finish."""
    events_df = make_df(spark, "earthquakes", rows)
    events_df.coalesce(1).write.parquet(f"{base_dir}/input", "append")
    stream = spark.readStream.schema(events_df.schema).parquet(f"{base_dir}/input")
    query = AftershockPairs(spark, base_dir).start(stream, CATCH_UP_INTERVAL)
    query.awaitTermination()
    return query


def read_aftershock_pairs(spark, base_dir: str) -> Counter:
    return Counter(
        AftershockPairs(spark, base_dir)
        .read()
        .select("shock_id", "id", "delay_ms")
        .collect()
    )


def test_edge_case_rows_are_paired_across_batches_and_the_unix_epoch(spark, folder):
    shock = make_event("shock", timestamp=-1, magnitude=6.0)
    duplicate = make_event("twice", timestamp=1, magnitude=NAN)
    invalid_rows = [
        make_event("no time", timestamp=None, magnitude=7.0),
        make_event("nowhere", timestamp=5, longitude=None),
    ]
    invalid_rows += [make_event("off the calendar", timestamp=10**17, magnitude=7.0)]
    at_window_end = make_event("last", timestamp=HOUR_MS - 1)
    after_window = make_event("too late", timestamp=HOUR_MS)
    batches = [
        invalid_rows,
        [
            duplicate,
            make_event(None, timestamp=0, magnitude=None),
            at_window_end,
            after_window,
        ],
        [],
        [shock, duplicate],
    ]
    batches += [
        [
            make_event(None, timestamp=-HOUR_MS - 1, magnitude=10.0),
            make_event("late", timestamp=9),
        ]
    ]
    for rows in batches:
        run_aftershock_batch(spark, folder, rows)
    assert read_aftershock_pairs(spark, folder) == {
        ("shock", None, 1): 1,
        ("shock", "twice", 2): 2,
        ("shock", "late", 10): 1,
        ("shock", "last", HOUR_MS): 1,
        (None, "shock", HOUR_MS): 1,
    }


def test_pairing_uses_no_state_store_and_prunes_month_partitions(spark, folder):
    run_aftershock_batch(
        spark,
        folder,
        [
            make_event("long ago", timestamp=0),
            make_event("follower", timestamp=NOW_MS + 1),
        ],
    )
    # Corrupt the old month's partition on purpose so that any read of it fails.
    (old_month_file,) = Path(folder, "seen/is_shock=0/period=0").glob("*.parquet")
    old_month_file.write_bytes(b"not Parquet")
    query = run_aftershock_batch(
        spark,
        folder,
        [
            make_event("shock", timestamp=NOW_MS, magnitude=6.5),
            make_event("late", timestamp=1),
        ],
    )
    assert read_aftershock_pairs(spark, folder) == {("shock", "follower", 1): 1}
    assert (
        not query.lastProgress.stateOperators and query.lastProgress.numInputRows == 2
    )


def test_skewed_hour_is_split_across_tasks_and_its_files_are_compacted(
    spark, folder, monkeypatch, many_partitions
):
    monkeypatch.setattr(activity_monitors, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(AftershockPairs, "BATCHES_PER_COMPACTION", 2)
    for delays in (range(1, 21), range(21, 41)):
        run_aftershock_batch(
            spark,
            folder,
            [make_event(f"e{delay}", timestamp=NOW_MS + delay) for delay in delays],
        )
    monitor = AftershockPairs(spark, folder)
    assert len(monitor.seen.read().inputFiles()) == 1

    run_aftershock_batch(
        spark, folder, [make_event("shock", timestamp=NOW_MS, magnitude=6.5)]
    )
    assert read_aftershock_pairs(spark, folder) == {
        ("shock", f"e{delay}", delay): 1 for delay in range(1, 41)
    }
    assert len(monitor.read().inputFiles()) > 2


def test_latest_state_keeps_one_file_per_bucket(spark, folder):
    messages = [
        make_message(offset, make_event(f"e{offset % 300}")) for offset in range(400)
    ]
    replay = Replay(make_df(spark, "quake_messages", messages), "msg_offset")
    monitor = LatestState(spark, folder)
    while replay.deliver():
        monitor.start(replay.stream, CATCH_UP_INTERVAL).awaitTermination()
        assert (
            len(monitor.output.read().inputFiles())
            == len(monitor.output.partitions())
            == monitor.parallelism()
        )
    assert (
        sorted(row.messages for row in monitor.read().collect())
        == [1] * 200 + [2] * 100
    )


def test_sliding_summary_keeps_one_file_per_day(spark, folder):
    rows = [
        make_event(
            f"{n}", timestamp=NOW_MS - n % 90 * HOUR_MS, created_at=NOW + timedelta(n)
        )
        for n in range(200)
    ]
    replay = Replay(make_df(spark, "earthquakes", rows), "created_at")
    monitor = SlidingSummary(spark, folder)
    replay.run(lambda stream: monitor.start(stream, CATCH_UP_INTERVAL))
    assert (
        len(monitor.output.read().inputFiles()) == len(monitor.output.partitions()) == 5
    )
    assert sum(row.events for row in monitor.read().collect()) == 6 * 200


def test_rows_beyond_panel_limit_are_promoted_when_newer_events_expire(spark, folder):
    def make_stored_event(event_id, timestamp, ingest_offset_minutes):
        return make_event(
            event_id,
            timestamp=timestamp,
            created_at=NOW + timedelta(minutes=ingest_offset_minutes),
        )

    first_batch = [
        make_stored_event("hopeless", 1, 0),
        make_stored_event("newest", 9, 1),
        make_stored_event("hidden", 5, 30),
    ]
    second_batch = [make_stored_event(f"old{i}", 2, 80) for i in range(3)]
    replay = Replay(
        make_df(spark, "earthquakes", first_batch + second_batch),
        "created_at",
        slices=2,
    )
    panels = LivePanels(spark, folder, limit=1)
    replay.run(lambda stream: panels.start(stream, CATCH_UP_INTERVAL))
    assert [row.first_id for row in panels.read().orderBy("hours").collect()] == [
        "hidden"
    ] + ["newest"] * 3
    assert "hopeless" not in {row.id for row in panels.output.read().collect()}
