"""Test reports on small inputs with hand-computed expected results."""

import pytest

from tests.builders import (
    DAY_MS,
    HOUR_MS,
    NOW,
    NOW_MS,
    make_event,
    feature,
    make_df,
    millis_to_datetime,
    poll,
)
from tremorline.plans.feed.changes import build_change_log
from tremorline.plans.seismicity.duplicates import find_duplicate_pairs, merge_aliases
from tremorline.plans.seismicity.statistics import detect_activity_gaps


def collect_sorted_tuples(df) -> list[tuple]:
    return [
        tuple(row.values()) for row in df.orderBy(*df.columns).toArrow().to_pylist()
    ]


def test_detects_activity_gaps_for_networks_that_start_late_pause_or_stop(spark):
    start_ms = NOW_MS - 10 * DAY_MS
    active_hours = {
        "dead": range(121),
        "late": range(48, 240),
        "paused": [*range(100), *range(140, 240)],
        "fine": range(240),
    }
    rows = [
        make_event(f"{net}{hour}", net=net, timestamp=start_ms + hour * HOUR_MS)
        for net in active_hours
        for hour in active_hours[net]
    ]
    assert collect_sorted_tuples(
        detect_activity_gaps(
            make_df(spark, "earthquakes", rows), millis_to_datetime(start_ms), NOW
        )
    ) == [
        (
            "dead",
            millis_to_datetime(start_ms + 120 * HOUR_MS),
            None,
            pytest.approx(120),
        ),
        (
            "late",
            millis_to_datetime(start_ms),
            millis_to_datetime(start_ms + 48 * HOUR_MS),
            pytest.approx(48),
        ),
        (
            "paused",
            millis_to_datetime(start_ms + 99 * HOUR_MS),
            millis_to_datetime(start_ms + 140 * HOUR_MS),
            pytest.approx(41 * 199 / 239),
        ),
    ]


def test_duplicates_are_close_in_time_and_location_and_from_different_networks(spark):
    def make_report(event_id: str, net: str, offset_ms: int, longitude: float) -> dict:
        return make_event(
            event_id,
            net=net,
            timestamp=NOW_MS + offset_ms,
            longitude=longitude,
            latitude=0.0,
        )

    rows = [
        make_report("a", "aa", 0, 179.75),
        make_report("across the date line", "bb", 16_000, -179.75),
    ]
    rows += [
        make_report("own network", "aa", -1, 179.75),
        make_report("late", "bb", 16_001, 179.75),
    ]
    rows += [make_report("far", "bb", 0, 178.8)]
    assert collect_sorted_tuples(
        find_duplicate_pairs(make_df(spark, "earthquakes", rows))
    ) == [("a", "across the date line", 16_000, pytest.approx(55.597, abs=0.001))]


def test_transitive_aliases_merge_into_the_reviewed_record(spark):
    rows = [
        make_event(
            "a",
            ids=",a,x,",
            magnitude=3.0,
            nst=90,
            net="first",
            created_at=millis_to_datetime(NOW_MS - 1),
        ),
        make_event("b", ids=",x,c,", magnitude=3.5, nst=5, status="reviewed"),
        make_event("c", magnitude=99.0),
        make_event("alone"),
    ]
    merged_df = merge_aliases(make_df(spark, "earthquakes", rows)).select(
        "id", "reports", "magnitude_spread", "first_net"
    )
    assert collect_sorted_tuples(merged_df) == [
        ("alone", 1, 0.0, "aa"),
        ("b", 3, 0.5, "first"),
    ]


def test_change_log_diffs_against_previous_valid_poll_in_same_run(spark):
    polls = [
        poll(
            1,
            1000,
            [
                feature("kept", updated=1),
                feature("revised", updated=1),
                feature("gone", updated=1),
            ],
        ),
        poll(2, 2000, None),
        poll(3, 2500, [], run_id=2),
        poll(
            4,
            3000,
            [feature("kept", updated=1), feature("revised", updated=2), feature("new")],
        ),
    ]
    assert collect_sorted_tuples(
        build_change_log(make_df(spark, "feed_snapshots", polls)).filter(
            "snapshot_id > 1"
        )
    ) == [
        (4, "gone", "removed", 1, None),
        (4, "new", "added", None, None),
        (4, "revised", "revised", 1, 2),
    ]
