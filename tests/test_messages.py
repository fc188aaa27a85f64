"""Tests for the message wire format, topics and the GeoJSON export."""

import json
import math
from pathlib import Path

import pytest

from tests.builders import NOW, make_event, make_df
from tests.comparison import assert_same_rows, get_query_plan, run_sql
from tremorline.plans.catalog.export import export_geojson, geojson_export
from tremorline.plans.topic.codec import message_encode, republish
from tremorline.schema import EVENT_COLUMNS, EVENT_FIELDS
from tremorline.sources.journal import Journal
from tremorline.sources.table import Table
from tremorline.sources.topic import FolderTopic, KafkaTopic, open_topic


def parse_strict_json(text: str) -> dict:
    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def test_republished_events_round_trip(spark, any_dir):
    replayed_df = message_encode(spark, any_dir)
    expected_sql = "SELECT nullif(id, '') AS event_key, created_at AS published_at, * EXCLUDE (created_at) FROM earthquakes"
    assert_same_rows(replayed_df.drop("payload"), run_sql(expected_sql, any_dir))
    assert all(
        tuple(parse_strict_json(row.payload)) == EVENT_COLUMNS
        for row in replayed_df.select("payload").collect()
    )


def test_republish_does_not_shuffle(spark, folder, monkeypatch):
    plans = []
    monkeypatch.setattr(
        Journal, "append", lambda journal, df, batch: plans.append(get_query_plan(df))
    )
    republish(
        make_df(spark, "earthquakes", [make_event("a")]), FolderTopic(spark, folder)
    )
    assert (
        len(plans) == 1 and "Exchange" not in plans[0] and "ExistingRDD" not in plans[0]
    )


def test_open_topic_parses_kafka_uris_and_folder_paths(spark, folder):
    topic = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/quakes?maxOffsetsPerTrigger=500"
    )
    assert isinstance(topic, KafkaTopic) and topic.name == "quakes"
    assert topic.options == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "maxOffsetsPerTrigger": "500",
    }
    assert isinstance(open_topic(spark, folder), FolderTopic)


def test_exported_features_include_all_fields(spark, any_dir):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    exported_by_id = {row.id: row for row in geojson_export(spark, any_dir).collect()}
    for event in run_sql("FROM earthquakes", any_dir).to_pylist():
        exported, fields = exported_by_id.pop(event["id"]), {
            name: nullify_non_finite(value) for name, value in event.items()
        }
        point = [fields[name] for name in ("longitude", "latitude", "depth")]
        if None in point[:2] or abs(point[0]) > 180 or abs(point[1]) > 90:
            point = [None] * 3
        coordinates = [value for value in point if value is not None]
        assert parse_strict_json(exported.feature) == {
            "type": "Feature",
            "id": fields["id"],
            "geometry": (
                {"type": "Point", "coordinates": coordinates} if coordinates else None
            ),
            "properties": {
                field.path.split(".")[1]: fields[field.name]
                for field in EVENT_FIELDS
                if "properties" in field.path
            },
        }
        assert (
            exported.export_date.timetuple()[:3]
            == fields["created_at"].utctimetuple()[:3]
        )
        assert exported[3:] == (
            fields["magnitude"],
            fields["place"],
            fields["timestamp"],
            *point,
        )
    assert not exported_by_id


def test_export_overwrites_previous_export(spark, folder):
    export_geojson(
        make_df(
            spark, "earthquakes", [make_event("old", created_at=NOW.replace(day=1))]
        ),
        folder,
    )
    export_geojson(make_df(spark, "earthquakes", [make_event("replaced")]), folder)
    export_geojson(make_df(spark, "earthquakes", [make_event("new")]), folder)
    assert [
        partition_dir.name for partition_dir in Path(folder).glob("export_date=*")
    ] == ["export_date=2024-01-31"]
    assert [
        json.loads(row.value)["id"] for row in spark.read.text(folder).collect()
    ] == ["new"]


def test_export_raises_when_output_path_contains_another_table(spark, folder):
    Table(spark, folder).append(spark.range(1))
    with pytest.raises(FileExistsError):
        export_geojson(make_df(spark, "earthquakes", [make_event("a")]), folder)
