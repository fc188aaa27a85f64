"""Tests for reading polls, flattening features and applying the age cutoff."""

import json
from pathlib import Path

from tests.builders import make_event, feature, make_df, millis_to_datetime, poll
from tremorline.operators.features import explode_features, flatten, sightings
from tremorline.plans.catalog.loading import initialize_event_table
from tremorline.plans.feed.backfill import backfill
from tremorline.plans.feed.extraction import quarantine_rejected_features
from tremorline.plans.feed.health import classify_features, classify_polls
from tremorline.sources.archive import append_to_archive, read_archive, read_documents
from tremorline.sources.live_feed import fetch_polls, poll_feeds
from tremorline.sources.table import Table
from tremorline.streaming.feed_monitors import PollLog
from tremorline.streaming.runtime import CATCH_UP_INTERVAL

# Synthetic features, many deliberately malformed, paired with their expected field values.
FEATURE_CASES = [
    (
        {},
        {
            "id": "",
            "magnitude": 0.0,
            "timestamp": 0,
            "depth": 0.0,
            "nst": 0,
            "tz": "",
            "reason": None,
        },
    ),
    (
        {"id": None, "properties": {"mag": None, "place": None}},
        {"id": None, "magnitude": None, "place": None},
    ),
    ({"properties": {"tz": None, "updated": 5}}, {"tz": "None", "updated": "5"}),
    (
        {"properties": {"mag": "2.5", "nst": 2.0, "gap": 58}},
        {"magnitude": None, "nst": None, "gap": 58.0},
    ),
    (
        {"properties": {"mag": True, "sig": 2**31, "time": 2**63}},
        {"magnitude": None, "sig": None, "timestamp": None},
    ),
    (
        {"properties": {"Mag": 3, "rms": [1], "cdi": {}}},
        {"magnitude": 0.0, "rms": None, "cdi": None},
    ),
    (
        {"geometry": {"coordinates": [1, 2]}},
        {"longitude": 1.0, "latitude": 2.0, "depth": 0.0},
    ),
    ({"geometry": {"coordinates": [1, 2, None, 4]}}, {"depth": None, "reason": None}),
    (None, {"reason": "feature"}),
    ("{}", {"reason": "feature"}),
    ({"id": 7, "geometry": None, "properties": None}, {"reason": "geometry"}),
    ({"properties": [], "geometry": {"coordinates": 1}}, {"reason": "properties"}),
    ({"id": 7, "geometry": {"coordinates": None}}, {"reason": "coordinates"}),
    ({"id": 7}, {"reason": "id"}),
]


def test_distinguishes_missing_null_and_mistyped_fields(spark):
    snapshots_df = make_df(
        spark,
        "feed_snapshots",
        [poll(1, 0, [raw_feature for raw_feature, _ in FEATURE_CASES])],
    )
    rows = (
        flatten(explode_features(snapshots_df))
        .drop("feature")
        .orderBy("feature_index")
        .collect()
    )
    for row, (raw_feature, expected) in zip(rows, FEATURE_CASES, strict=True):
        assert {name: row[name] for name in expected} == expected, raw_feature


def test_parses_document_with_duplicate_json_keys(spark):
    body = '{"features": [{"id": "a", "id": "a", "properties": {"mag": 1, "mag": 1}}]}'
    row = sightings(
        make_df(spark, "feed_snapshots", [{**poll(1, 0, None), "body": body}])
    ).first()
    assert (row.id, row.magnitude) == ("a", 1.0)


def test_cutoff_uses_last_non_empty_poll(spark):
    polls = [
        poll(1, 1000.9, [feature("a", time=100), feature("b", time=None)]),
        poll(
            2,
            2000,
            [feature("c", time=999), feature("d", time=1000), feature("e", time=None)],
        ),
        poll(3, 3000, []),
        poll(4, 3500, None),
        poll(5, 4000, [feature("d", time=1000), feature("f", time=2500)]),
        poll(6, 5000, [None]),
        poll(7, 10**9, [feature("g", time=4999)]),
        poll(8, 6000, [feature("h", time=1)], run_id=2),
    ]
    published = (
        classify_features(make_df(spark, "feed_snapshots", polls))
        .filter("outcome = 'published'")
        .collect()
    )
    assert sorted((row.snapshot_id, row.id) for row in published) == [
        (1, "a"),
        (1, "b"),
        (2, "d"),
        (5, "f"),
        (8, "h"),
    ]


def test_landing_files_are_read_whole_and_archived_idempotently(spark, folder):
    landing_dir = Path(folder, "landing/day")
    landing_dir.mkdir(parents=True)
    (landing_dir / "7_1_60000.geojson").write_text(
        poll(1, 0, [feature("a"), feature("b")])["body"]
    )
    # Simulate an error page that is not valid UTF-8.
    (landing_dir / "7_2_120000.geojson").write_bytes(b"<html>\xff</html>")
    (landing_dir / "notes.geojson").write_text("{}")
    for _ in range(2):
        append_to_archive(
            read_documents(spark, f"{folder}/landing"), f"{folder}/archive"
        )
    states_df = (
        classify_polls(read_archive(spark, f"{folder}/archive"))
        .orderBy("snapshot_id")
        .drop("body_bytes")
    )
    assert [tuple(row.values()) for row in states_df.toArrow().to_pylist()] == [
        (1, millis_to_datetime(60_000), "ok", 2),
        (2, millis_to_datetime(120_000), "malformed", 0),
    ]


def test_live_polling_continues_after_failed_request(spark, folder):
    feed_path = Path(folder, "feed.geojson")
    feed_path.write_text(poll(1, 0, [feature("a")])["body"])
    log = PollLog(spark, f"{folder}/log")
    for _ in range(2):
        log.start(
            poll_feeds(
                spark, [feed_path.as_uri(), feed_path.with_name("gone").as_uri()]
            ),
            CATCH_UP_INTERVAL,
        ).awaitTermination()
    assert [row.state for row in log.read().orderBy("snapshot_id").collect()] == [
        "ok",
        "failed",
    ] * 2


def test_failed_polls_record_failure_type_and_error(spark, folder):
    bodies = {"fine": "{}", "cut": '{"features": [', "nan": "NaN", "list": "[]"}
    for name, body in bodies.items():
        Path(folder, name).write_text(body)
    urls = [
        *(Path(folder, name).as_uri() for name in [*bodies, "gone"]),
        "htp://mistyped.example",
        "no address",
    ]
    polls = fetch_polls(
        spark.createDataFrame(enumerate(urls), "snapshot_id int, address string")
    ).collect()
    assert [row.body for row in polls] == [*bodies.values(), None, None, None]
    assert [row.failure for row in polls] == [
        None,
        "json",
        "json",
        "shape",
        "fetch",
        "fetch",
        "fetch",
    ]
    assert (
        polls[0].error is None
        and len({row.error for row in polls}) == 7
        and "No such file" in polls[4].error
    )


def test_fetch_yields_large_documents_in_bounded_batches(spark, folder, monkeypatch):
    document_path = Path(folder, "large")
    document_path.write_text(body := json.dumps({"title": "x" * 400_000}))
    polls_df = spark.range(20, numPartitions=1).selectExpr(
        "id", f"'{document_path.as_uri()}' AS address"
    )
    map_funcs = []
    assert fetch_polls(polls_df).collect() == [
        (poll_id, body, None, None) for poll_id in range(20)
    ]
    monkeypatch.setattr(
        type(polls_df), "mapInArrow", lambda _, func, schema: map_funcs.append(func)
    )
    fetch_polls(polls_df)
    assert [
        len(batch)
        for func in map_funcs
        for batch in func(polls_df.toArrow().to_batches())
    ] == [3] * 6 + [2]


def test_quarantine_preserves_raw_json_and_is_idempotent(spark, folder):
    invalid_features = [None, "text", {"id": "a", "geometry": None}]
    quarantine = Table(spark, folder)
    for _ in range(2):
        quarantine_rejected_features(
            make_df(spark, "feed_snapshots", [poll(1, 0, [*invalid_features, {}])]),
            quarantine,
        )
    assert [
        json.loads(row.feature)
        for row in quarantine.read().orderBy("feature_index").collect()
    ] == invalid_features


def test_backfill_inserts_only_missing_events_and_records_rejection_reasons(
    spark, folder
):
    table = initialize_event_table(
        spark, f"{folder}/events", make_df(spark, "earthquakes", [make_event("stored")])
    )
    features = [
        feature("stored", mag=9),
        feature("lost", mag=1, net="n" * 11),
        feature("lost", mag=2),
        feature(""),
        5,
    ]
    snapshots_df = make_df(spark, "feed_snapshots", [poll(1, 0, features)])
    quarantine = Table(spark, f"{folder}/aside")
    assert [backfill(snapshots_df, table, quarantine) for _ in range(2)] == [1, 0]
    assert dict(table.read().select("id", "magnitude").collect()) == {
        "stored": 2.5,
        "lost": 2,
    }
    assert sorted(row.reason for row in quarantine.read().collect()) == [
        "feature",
        "no_id",
        "too_long",
    ]
