"""Event field definitions and the schemas for each stage from the feed to the stored table."""

from typing import NamedTuple


class EventField(NamedTuple):
    """An event field: its SQL type, its path in a GeoJSON feature and its length limit, if any."""

    name: str
    type: str
    path: str
    limit: int | None = None

    @property
    def key(self) -> str:
        """The field's key in the GeoJSON ``properties`` object, or an empty string if it is not a property."""
        return self.path.partition("properties.")[2]


# Event fields in wire order. ``limit`` is the maximum length in characters that the event table accepts.
EVENT_FIELDS = (
    EventField("id", "string", "id", 255),
    EventField("magnitude", "double", "properties.mag"),
    EventField("place", "string", "properties.place"),
    EventField("timestamp", "bigint", "properties.time"),
    EventField("longitude", "double", "geometry.coordinates[0]"),
    EventField("latitude", "double", "geometry.coordinates[1]"),
    EventField("depth", "double", "geometry.coordinates[2]"),
    EventField("mag_type", "string", "properties.magType", 10),
    EventField("nst", "int", "properties.nst"),
    EventField("gap", "double", "properties.gap"),
    EventField("dmin", "double", "properties.dmin"),
    EventField("rms", "double", "properties.rms"),
    EventField("net", "string", "properties.net", 10),
    EventField("updated", "string", "properties.updated", 50),
    EventField("tz", "string", "properties.tz", 10),
    EventField("url", "string", "properties.url"),
    EventField("detail", "string", "properties.detail"),
    EventField("felt", "int", "properties.felt"),
    EventField("cdi", "double", "properties.cdi"),
    EventField("mmi", "double", "properties.mmi"),
    EventField("alert", "string", "properties.alert", 20),
    EventField("status", "string", "properties.status", 20),
    EventField("tsunami", "int", "properties.tsunami"),
    EventField("sig", "int", "properties.sig"),
    EventField("ids", "string", "properties.ids"),
    EventField("sources", "string", "properties.sources"),
    EventField("types", "string", "properties.types"),
    EventField("event_type", "string", "properties.type", 50),
)

EVENT_COLUMNS = tuple(field.name for field in EVENT_FIELDS)

EVENT_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in EVENT_FIELDS)

SNAPSHOT_SCHEMA = "snapshot_id bigint, run_id bigint, polled_at timestamp, body string"

MESSAGE_SCHEMA = "msg_offset bigint, key binary, value binary, timestamp timestamp"

STORED_SCHEMA = (
    f"{EVENT_SCHEMA}, created_at timestamp, event_key string, kafka_timestamp timestamp, "
    "event_datetime timestamp, magnitude_category string, depth_category string, processed_at timestamp"
)
