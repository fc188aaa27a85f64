"""Builders for small test inputs. All events, feeds and messages are synthetic, including the corrupt ones."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tremorline.schema import EVENT_FIELDS

NAN, INF = math.nan, math.inf
NOW = datetime(2024, 1, 31, tzinfo=UTC)
NOW_MS = 1_706_659_200_000
HOUR_MS, DAY_MS = 3_600_000, 86_400_000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}
_EVENT_COLUMNS = {field.name: _ARROW_TYPES[field.type] for field in EVENT_FIELDS}
_POSITION_COLUMNS = {"longitude": pa.float64(), "latitude": pa.float64()}
SCHEMAS = {
    "earthquakes": {**_EVENT_COLUMNS, "created_at": _TIMESTAMP_TYPE},
    "quake_arrivals": {
        "arrival_id": pa.int64(),
        **_EVENT_COLUMNS,
        "kafka_timestamp": _TIMESTAMP_TYPE,
    },
    "quake_messages": {
        "msg_offset": pa.int64(),
        "key": pa.binary(),
        "value": pa.binary(),
        "timestamp": _TIMESTAMP_TYPE,
    },
    "feed_snapshots": {
        "snapshot_id": pa.int64(),
        "run_id": pa.int64(),
        "polled_at": _TIMESTAMP_TYPE,
        "body": pa.string(),
    },
    "dashboard_requests": {
        "request_id": pa.int64(),
        "requested_at": _TIMESTAMP_TYPE,
        "time_range": pa.int32(),
    },
    "saved_searches": {
        **dict.fromkeys(["search_id", "start_ms", "end_ms"], pa.int64()),
        **dict.fromkeys(
            ["min_magnitude", "max_magnitude", "west", "south", "east", "north"],
            pa.float64(),
        ),
    },
    "towns": {
        "town_id": pa.int64(),
        "name": pa.string(),
        **_POSITION_COLUMNS,
        "population": pa.int64(),
    },
    "map_zones": {
        "zone_id": pa.int64(),
        "name": pa.string(),
        "ring": pa.list_(pa.struct(_POSITION_COLUMNS)),
    },
}


def millis_to_datetime(millis: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=millis)


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Omitted columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])))


def write_rows(path: str, table: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def write_dataset(data_dir: str, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(f"{data_dir}/{table}.parquet", table, tables.get(table, []))
    return data_dir


def make_event(id: str | None, **overrides) -> dict:
    """Build a default event timestamped one hour before ``NOW``, with the given field overrides."""
    defaults = {
        "magnitude": 2.5,
        "timestamp": NOW_MS - HOUR_MS,
        "longitude": 10.0,
        "latitude": 20.0,
        "depth": 5.0,
    }
    return {
        "id": id,
        **defaults,
        "net": "aa",
        "created_at": NOW,
        "kafka_timestamp": NOW,
        **overrides,
    }


def feature(id: object, **properties) -> dict:
    return {
        "id": id,
        "properties": properties,
        "geometry": {"coordinates": [10, 20.5, 3]},
    }


def poll(
    snapshot_id: int, polled_at_ms: float, features: list | None, run_id: int = 1
) -> dict:
    body = None if features is None else json.dumps({"features": features}, indent=1)
    return {
        "snapshot_id": snapshot_id,
        "run_id": run_id,
        "polled_at": millis_to_datetime(polled_at_ms),
        "body": body,
    }


def make_message(
    offset: int, value: dict | bytes | None, sent_at: datetime = NOW
) -> dict:
    if not isinstance(value, dict):
        return {"msg_offset": offset, "key": None, "value": value, "timestamp": sent_at}
    payload = {
        name: field for name, field in value.items() if not isinstance(field, datetime)
    }
    key = str(value["id"]).encode() if value.get("id") else None
    return {
        "msg_offset": offset,
        "key": key,
        "value": json.dumps(payload).encode(),
        "timestamp": sent_at,
    }


def make_edge_case_events(seed: int, count: int) -> list[dict]:
    """Generate stored events with a spatial hotspot, boundary values and every kind of invalid value."""
    rng = random.Random(seed)

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    centres = [(-42.0, 27.0)] * 4 + [
        (179.95, -15.0),
        (0.0, 89.93),
        (5.0, 5.0),
        (-60.0, 10.0),
        (100.0, -89.9),
    ]
    rows = []
    for i in range(count):
        longitude, latitude = rng.choice(centres)
        stddev = rng.choice([0.001, 0.05, 0.05, 0.3, 2.0])
        longitude = (round(rng.gauss(longitude, stddev), 4) + 180) % 360 - 180
        latitude = max(-90.0, min(90.0, round(rng.gauss(latitude, stddev), 4)))
        age_ms = rng.choice(
            [
                rng.randrange(30 * DAY_MS),
                rng.randrange(200) * HOUR_MS,
                rng.randrange(40) * 8_000,
            ]
        )
        aliases = [
            f"e{rng.randrange(count * 3)}" for _ in range(rng.choice([0, 0, 1, 2]))
        ]
        row = make_event(
            f"e{i}",
            magnitude=maybe_edge_case(
                round(rng.expovariate(0.5) - 0.5, 1),
                None,
                NAN,
                INF,
                -INF,
                -2.0,
                10.0,
                6.0,
                6.5,
                6.49,
            ),
            place=maybe_edge_case(
                f"9 km N of Town {i % 7}, Land {i % 3}",
                None,
                "",
                " ÉIRE\t",
                "a, b, ",
                "X OF Ü",
            ),
            timestamp=maybe_edge_case(
                NOW_MS - age_ms, None, 0, -1_500, NOW_MS + DAY_MS, 10**17, -(10**17)
            ),
            longitude=maybe_edge_case(
                longitude, None, NAN, 180.0, -180.0, 241.0, 0.0, 4.0, 6.0, -20.0, 170.0
            ),
            latitude=maybe_edge_case(
                latitude, None, NAN, 90.0, -118.0, 0.0, 4.0, 6.0, 45.0
            ),
            depth=maybe_edge_case(
                round(rng.expovariate(0.02), 2),
                None,
                NAN,
                INF,
                70.0,
                300.0,
                -12.5,
                815.0,
                -0.04,
                0.25,
            ),
            nst=maybe_edge_case(rng.randrange(6), None, -(2**31)),
            gap=maybe_edge_case(float(rng.randrange(360)), None, NAN),
            dmin=maybe_edge_case(rng.random(), None, INF),
            rms=maybe_edge_case(rng.gauss(0, 1), None, 0.0),
            net=maybe_edge_case(
                rng.choice(["aa", "aa", "bb", "cc"]), None, "", "AA", "*"
            ),
            updated=maybe_edge_case(
                str(NOW_MS - rng.randrange(5)),
                None,
                "None",
                "",
                "12\n",
                "٣",
                "9" * 19,
                "007",
            ),
            cdi=maybe_edge_case(None, 0.0, 3.0, 5.5, NAN),
            status=maybe_edge_case(
                rng.choice(["automatic", "reviewed"]),
                None,
                "REVIEWED",
                " reviewed",
                "deleted",
            ),
            tsunami=maybe_edge_case(0, None, 1, 2),
            sig=maybe_edge_case(rng.randrange(900), None, 2**31 - 1),
            ids=maybe_edge_case(
                ",".join(["", *aliases, ""]), None, "", " , ,", f", shared ,e{i + 1}"
            ),
            types=maybe_edge_case(
                ",origin,phase,", None, "", ",origin, origin ,Origin", "\tmap"
            ),
            event_type=maybe_edge_case(
                "earthquake", None, "quarry blast", "Earthquake"
            ),
            created_at=millis_to_datetime(
                NOW_MS - age_ms + maybe_edge_case(0, 0.5, -0.001, 30_000, 3 * DAY_MS)
            ),
        )
        rows.append(
            {**rows[-1], "id": row["id"]} if rows and rng.random() < 0.1 else row
        )
    for row, edge_case_id in zip(
        rows, ["", "E1", "e5 ", "é", "～", "\U0001f30b", 'q"\\\n']
    ):
        row["id"] = edge_case_id
    return rows


def write_edge_case_dataset(data_dir: str, seed: int = 0, size: int = 900) -> str:
    """Write a small version of every input table, with hot keys, ties, boundary values and malformed rows."""
    rng = random.Random(seed)
    return write_dataset(
        data_dir,
        earthquakes=make_edge_case_events(seed, size),
        quake_arrivals=_make_edge_case_arrivals(rng, size),
        quake_messages=_make_edge_case_messages(rng, size),
        feed_snapshots=_make_edge_case_polls(rng, size // 6),
        dashboard_requests=_make_edge_case_requests(rng, size // 6),
        saved_searches=_make_edge_case_searches(rng, 120),
        towns=_make_edge_case_towns(rng, 150),
        map_zones=_make_edge_case_zones(),
    )


def _make_edge_case_reports(rng: random.Random, count: int) -> list[dict]:
    """Generate events with duplicate ids, one hot id on a third of the rows, and some constraint violations."""
    reports = make_edge_case_events(rng.randrange(10**6), count)
    for report in reports:
        report["id"] = rng.choice(
            [
                "hot",
                f"e{rng.randrange(count // 10)}",
                f"new{rng.randrange(count // 10)}",
            ]
        )
        if rng.random() < 0.6:
            report["updated"] = str(NOW_MS - rng.randrange(-3, 400) * HOUR_MS // 2)
        if rng.random() < 0.5:
            report.update(
                magnitude=rng.choice([1.0, NAN]),
                longitude=None,
                latitude=0,
                depth=1,
                status="automatic",
            )
        if rng.random() < 0.15:
            edge_cases = [
                ("id", id)
                for id in (None, "", "HOT", "hot ", "x" * 256, "\U0001f30b" * 255)
            ]
            edge_cases += [
                ("net", "\U0001f30b" * 10),
                ("net", "n" * 11),
                ("tz", " " * 11),
                ("place", "long " * 9_000),
            ]
            report.update([rng.choice(edge_cases)])
    return reports


def _make_edge_case_arrivals(rng: random.Random, count: int) -> list[dict]:
    rows = [
        {**report, "arrival_id": i * 3, "kafka_timestamp": report["created_at"]}
        for i, report in enumerate(_make_edge_case_reports(rng, count))
    ]
    rows += rng.sample(rows, count // 10)
    return rng.sample(rows, len(rows))


def _replace_non_finite(report: dict) -> dict:
    return {
        name: None if value in (NAN, INF, -INF) else value
        for name, value in report.items()
    }


def _make_edge_case_messages(rng: random.Random, count: int) -> list[dict]:
    malformed_payloads = [
        None,
        b"",
        b"null",
        b"[1]",
        b'[{"id":"a"}]',
        b'{"id":"a"',
        b'{"id":"a"} x',
        b"{'id':'a'}",
    ]
    malformed_payloads += [b'{"id":"\xff"}']
    type_mismatches = [
        ("id", 7),
        ("magnitude", "2.5"),
        ("magnitude", "NaN"),
        ("nst", 2.0),
        ("sig", 2**31),
        ("tsunami", False),
    ]
    type_mismatches += [
        ("timestamp", "12"),
        ("timestamp", 2**63),
        ("depth", 7),
        ("updated", NOW_MS),
        ("place", {"a": [1]}),
    ]
    rows = []
    for i, report in enumerate(_make_edge_case_reports(rng, count)):
        value = _replace_non_finite(report) | dict(
            rng.sample(type_mismatches, rng.choice([0, 0, 0, 1, 2]))
        )
        value.pop(rng.choice(list(_EVENT_COLUMNS)), None)
        payload = rng.choice(malformed_payloads) if rng.random() < 0.1 else value
        rows.append(make_message(i * 2, payload, report["created_at"]))
    return rng.sample(rows, len(rows))


def _make_edge_case_polls(rng: random.Random, count: int) -> list[dict]:
    invalid_bodies = [
        None,
        "",
        " ",
        "{}",
        "[]",
        "<html>",
        '{"features":null}',
        '{"features":{}}',
        '{"features":[]}',
    ]
    invalid_bodies += [
        '{"Features":[{}]}',
        '{"features":[{}]',
        '{"features":[{}]}{}',
        '[{"features":[{}]}]',
    ]
    invalid_bodies += ['{"features":[1]}']
    malformed_features = [
        None,
        "{}",
        [],
        {},
        {"id": 7},
        {"id": None},
        {"id": "g", "geometry": None},
        {"id": "p", "properties": []},
    ]
    malformed_features += [
        {"id": "c", "geometry": {"coordinates": coords}}
        for coords in (None, 5, [], [1], [1, None, "2", 4])
    ]
    rows = []
    for i in range(count):
        age_ms = rng.choice([rng.randrange(20) * 60_000, rng.randrange(240) * HOUR_MS])
        polled_at_ms = NOW_MS - age_ms + rng.choice([0, 0.5])
        features = rng.sample(malformed_features, rng.choice([0, 0, 1, 3]))
        for _ in range(rng.randrange(8)):
            properties = {
                "time": rng.choice(
                    [
                        *(
                            int(polled_at_ms) - lag
                            for lag in (60_000, HOUR_MS, 9 * DAY_MS)
                        ),
                        None,
                        "1",
                        2.0,
                    ]
                ),
                "mag": rng.choice([1.5, 4, -0.25, None, "2.5", True, 1e-7]),
                "updated": rng.choice([1, 1, 2, None, "3"]),
                "nst": rng.choice([3, 2.0, 2**31, None]),
                "net": rng.choice(["aa"] * 8 + ["n" * 11, None]),
                "place": 'Ünder "the"\nsea',
                "tz": rng.choice([None, -480]),
                rng.choice(["title", "Mag", "extra"]): rng.choice(
                    [[], {}, False, 2**63]
                ),
            }
            properties.pop(rng.choice([*properties, *[None] * 30]), None)
            event_id = rng.choice(
                ["hot", "", f"e{rng.randrange(20)}", f"f{rng.randrange(80)}"]
            )
            features.append(feature(event_id, **properties))
        row = poll(
            i * 3,
            polled_at_ms,
            rng.sample(features, len(features)),
            run_id=rng.choice([1, 1, 2, 3]),
        )
        rows.append(
            {**row, "body": rng.choice(invalid_bodies)} if rng.random() < 0.3 else row
        )
    return rows


def _make_edge_case_requests(rng: random.Random, count: int) -> list[dict]:
    rows = [
        {
            "request_id": i,
            "requested_at": millis_to_datetime(
                NOW_MS
                - rng.randrange(-5, 200) * HOUR_MS
                + rng.choice([0, 0.5, -0.001, 999, 30_000])
            ),
            "time_range": rng.choice([1, 1, 2, 6, 24, 168, 10_000, None, 0, -1]),
        }
        for i in range(count)
    ]
    return (
        rows
        + rows[:5]
        + [{"request_id": -1, "requested_at": NOW, "time_range": 2**31 - 1}]
    )


def _make_edge_case_searches(rng: random.Random, count: int) -> list[dict]:
    choices = {
        "start_ms": [NOW_MS - 100 * HOUR_MS, 0],
        "end_ms": [NOW_MS - 20 * HOUR_MS, NOW_MS, 0],
        "min_magnitude": [2.0, 6.0, -INF, NAN],
        "max_magnitude": [2.0, 6.0, INF, INF],
        "west": [-42.0, -60.0, 170.0, 180.0, 200.0, -INF, 5.5, NAN],
        "east": [-42.0, -170.0, -180.0, 4.0, 6.0, 300.0],
        "south": [27.0, -15.0, 90.0, -120.0, 5.5],
        "north": [27.0, 4.0, 90.0, -100.0, NAN],
    }
    return [
        {"search_id": i}
        | {
            bound: rng.choice(values)
            for bound, values in choices.items()
            if rng.random() < 0.3
        }
        for i in range(count)
    ]


def _make_edge_case_towns(rng: random.Random, count: int) -> list[dict]:
    return [
        {
            "town_id": -i,
            "name": rng.choice([None, f"Town {i}"]),
            # Shift towns off the events' grid of boundary values, where symmetry would cause exact distance ties.
            "longitude": event["longitude"] and event["longitude"] * 0.9993,
            "latitude": event["latitude"]
            and event["latitude"] * 0.9991 + (event["longitude"] or 0) / 9_000,
            "population": rng.choice([None, -5, rng.randrange(10**7)]),
        }
        for i, event in enumerate(make_edge_case_events(rng.randrange(10**6), count))
    ]


def _make_edge_case_zones() -> list[dict]:
    star = [
        (
            -42 + math.cos(i / 200 * math.tau) * radius,
            27 + math.sin(i / 200 * math.tau) * radius,
        )
        for i, radius in enumerate([0.5, 0.03] * 100)
    ]
    square = [(4, 4), (6, 4), (6, 6), (4, 6)]
    rings = [
        star,
        square,
        square[::-1] + square[-1:],
        [(4, 4), (6, 6), (6, 4), (4, 6)],
        [(0, 4), (6, 4), (4, 4)],
    ]
    rings += [
        [(-180, -90), (180, -90), (180, 90), (-180, 90)],
        [(0, 0)] * 3,
        [],
        square[:2],
        [*square, (None, 5)],
    ]
    rings += [[*square, (181, 5)], [*square, (5, NAN)]]
    zones = [
        {
            "zone_id": i,
            "name": f"Zone {i}",
            "ring": [{"longitude": x, "latitude": y} for x, y in ring],
        }
        for i, ring in enumerate(rings)
    ]
    return [*zones, {"zone_id": -1}, {"zone_id": -2, "ring": [*zones[1]["ring"], None]}]
