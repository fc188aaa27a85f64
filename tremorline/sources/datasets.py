"""Input datasets for the built-in queries: one Parquet table each, loaded by name from a data directory."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tremorline.schema import EVENT_SCHEMA, MESSAGE_SCHEMA, SNAPSHOT_SCHEMA
from tremorline.session import apply_sql_settings

# Default reporting period for the built-in queries, used unless they are given another reference time.
PERIOD_START = datetime(2024, 1, 1, tzinfo=UTC)
PERIOD_END = datetime(2024, 1, 31, tzinfo=UTC)
LAST_WEEK_START = PERIOD_END - timedelta(days=7)

SCHEMAS = {
    "feed_snapshots": SNAPSHOT_SCHEMA,
    "quake_messages": MESSAGE_SCHEMA,
    "quake_arrivals": f"arrival_id bigint, {EVENT_SCHEMA}, kafka_timestamp timestamp",
    "earthquakes": f"{EVENT_SCHEMA}, created_at timestamp",
    "dashboard_requests": "request_id bigint, requested_at timestamp, time_range int",
    "saved_searches": (
        "search_id bigint, start_ms bigint, end_ms bigint, min_magnitude double, max_magnitude double, "
        "west double, south double, east double, north double"
    ),
    "towns": "town_id bigint, name string, longitude double, latitude double, population bigint",
    "map_zones": "zone_id bigint, name string, ring array<struct<longitude double, latitude double>>",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (
        apply_sql_settings(spark)
        .read.schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{table}.parquet")
    )
