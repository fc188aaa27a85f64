"""Earthquake monitoring on Spark. Run a job with ``python -m tremorline`` or through ``spark-submit``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.operators.messages import decode, message_order
from tremorline.plans.catalog.export import export_geojson
from tremorline.plans.catalog.loading import initialize_event_table
from tremorline.plans.catalog.maintenance import maintain
from tremorline.plans.catalog.merging import merge_new, merge_revisions
from tremorline.plans.catalog.offload import offload
from tremorline.plans.catalog.repair import replay_quarantine
from tremorline.plans.dashboard.panels import (
    DEFAULT_LOOKBACK_HOURS,
    LOOKBACK_HOURS,
    ROW_LIMIT,
    Dashboard,
)
from tremorline.plans.feed.backfill import backfill
from tremorline.plans.topic.codec import republish
from tremorline.queries import discover_queries
from tremorline.session import build_session
from tremorline.sources.archive import append_to_archive, read_archive, read_documents
from tremorline.sources.event_table import EventTable
from tremorline.sources.live_feed import REQUEST_TIMEOUT_SECONDS, poll_feeds
from tremorline.sources.store import EventStore, open_store
from tremorline.sources.table import Table
from tremorline.sources.topic import open_topic
from tremorline.streaming.activity_monitors import (
    AftershockPairs,
    SlidingSummary,
    SwarmSessions,
)
from tremorline.streaming.alerts import MagnitudeEscalations, SearchAlerts
from tremorline.streaming.consumer import Consumer
from tremorline.streaming.feed_monitors import FirstSightings, PollCapture, PollLog
from tremorline.streaming.live_panels import LivePanels
from tremorline.streaming.producer import Producer
from tremorline.streaming.runtime import (
    BATCH_INTERVAL_SECONDS,
    CATCH_UP_INTERVAL,
    POLL_INTERVAL_SECONDS,
)
from tremorline.streaming.system import run_pipeline
from tremorline.streaming.timed_panels import start_timed_refresh
from tremorline.streaming.topic_monitors import HourlyActivity, LatestState, MessageLog

_FEED_MONITORS = {
    "capture": PollCapture,
    "poll-log": PollLog,
    "first-sightings": FirstSightings,
}
_TOPIC_MONITORS = {
    "message-log": MessageLog,
    "hourly": HourlyActivity,
    "latest-state": LatestState,
}
_TABLE_MONITORS = {
    "panels": LivePanels,
    "sliding": SlidingSummary,
    "swarms": SwarmSessions,
    "pairs": AftershockPairs,
}

_PATH_HELP = {
    "table": "folder of the event table",
    "store": "folder of the event table, or the jdbc: URL of a database",
    "topic": "kafka://host:port/name, or a folder that stands in for a topic",
    "folder": "folder for the job's outputs and checkpoint",
    "archive": "folder of the packed feed archive",
    "documents": "folder with one GeoJSON file per poll",
    "arrivals": "Parquet file or folder of flat events with arrival_id and kafka_timestamp",
    "quarantine": "folder of the table that keeps refused rows",
    "outcomes": "folder of the table that records what became of each refused row",
    "old_table": "folder of the table that takes the old events",
    "output": "folder of a table that a job has written",
    "data_dir": "folder with one Parquet table per input",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    options.job(spark or build_session(), options)


def _setup(spark: SparkSession, options: Namespace) -> None:
    """Create the event table if it is missing. Safe to repeat."""
    _open_event_store(spark, options).create()


def _load(spark: SparkSession, options: Namespace) -> None:
    """Create the event table if it is missing and bulk-load stored events into it. Safe to repeat."""
    initialize_event_table(spark, options.table, spark.read.parquet(options.events))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """The producer: turn feed polls into event messages."""
    producer = Producer(
        spark,
        open_topic(spark, options.topic),
        options.folder,
        age_cutoff=not options.keep_late,
    )
    producer.start(
        _read_snapshot_stream(spark, options), options.interval
    ).awaitTermination()


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """The consumer: store each event of the topic once."""
    store = _open_event_store(spark, options, options.journal)
    messages = open_topic(spark, options.topic).read_stream()
    Consumer(spark, store, options.folder).start(
        messages, options.interval
    ).awaitTermination()


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """The dashboard: write its six panels from the stored events, once or on a timer."""
    store = _open_event_store(spark, options)
    dashboard = Dashboard(spark, options.folder)
    limit = options.limit or None
    if options.every:
        start_timed_refresh(
            store, dashboard, options.hours, limit, interval=options.every
        ).awaitTermination()
    else:
        as_of = options.as_of or datetime.now(UTC)
        dashboard.refresh(
            store.read(as_of - timedelta(hours=max(options.hours))),
            options.hours,
            as_of,
            limit,
        )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run setup, producer, consumer and dashboard once, going on from saved progress."""
    run_pipeline(
        _read_snapshot_stream(spark, options), options.folder, as_of=options.as_of
    ).read("summary").show()


def _watch_feed(spark: SparkSession, options: Namespace) -> None:
    """Follow the feed with a monitor."""
    monitor = _FEED_MONITORS[options.monitor](spark, options.folder)
    monitor.start(
        _read_snapshot_stream(spark, options), options.interval
    ).awaitTermination()


def _watch_topic(spark: SparkSession, options: Namespace) -> None:
    """Follow the topic with a monitor."""
    monitor = _TOPIC_MONITORS[options.monitor](spark, options.folder)
    monitor.start(
        open_topic(spark, options.topic).read_stream(), options.interval
    ).awaitTermination()


def _watch_table(spark: SparkSession, options: Namespace) -> None:
    """Follow, with a monitor, what a consumer that was started with --journal stores."""
    monitor = _TABLE_MONITORS[options.monitor](spark, options.folder)
    monitor.start(
        EventTable(spark, options.table).journal().read_stream(), options.interval
    ).awaitTermination()


def _alert(spark: SparkSession, options: Namespace) -> None:
    """Raise notices from the topic: for saved searches if they are given, otherwise for magnitude escalations."""
    if options.searches:
        monitor = SearchAlerts(
            spark, options.folder, spark.read.parquet(options.searches)
        )
    else:
        monitor = MagnitudeEscalations(spark, options.folder)
    messages = open_topic(spark, options.topic).read_stream()
    arrivals = decode(messages).withColumn(
        "arrival_id", F.struct(*message_order(messages))
    )
    monitor.start(arrivals, options.interval).awaitTermination()


def _pack(spark: SparkSession, options: Namespace) -> None:
    """Add loose feed documents to the packed archive."""
    append_to_archive(read_documents(spark, options.documents), options.archive)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Add the events of the feed archive that the table lacks."""
    store = _open_event_store(spark, options).create()
    print(
        f"Added {backfill(read_archive(spark, options.archive), store, Table(spark, options.quarantine))} events"
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Insert the arriving events whose id is not stored yet."""
    store = _open_event_store(spark, options).create()
    print(
        f"Added {merge_new(spark.read.parquet(options.arrivals), store, Table(spark, options.quarantine))} events"
    )


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Insert new events and replace those of which a newer revision has arrived."""
    table = initialize_event_table(spark, options.table)
    merge_revisions(
        spark.read.parquet(options.arrivals), table, Table(spark, options.quarantine)
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Repair the quarantined arrivals, and store those whose id is still missing."""
    quarantine = Table(spark, options.quarantine)
    outcomes = Table(spark, options.outcomes)
    replay_quarantine(
        quarantine, initialize_event_table(spark, options.table), outcomes
    )


def _offload(spark: SparkSession, options: Namespace) -> None:
    """Copy to a Parquet table what the database has gained since the last run."""
    print(
        f"Copied {offload(_open_event_store(spark, options), EventTable(spark, options.table))} events"
    )


def _maintain(spark: SparkSession, options: Namespace) -> None:
    """Move events older than the longest lookback to another table, and merge small files."""
    cutoff = (options.as_of or datetime.now(UTC)) - timedelta(hours=max(LOOKBACK_HOURS))
    maintain(
        spark,
        EventTable(spark, options.table),
        EventTable(spark, options.old_table),
        cutoff,
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of a quarantine, a metrics table or a monitor's log, even while its job runs."""
    Table(spark, options.output).compact()


def _republish(spark: SparkSession, options: Namespace) -> None:
    """Publish all stored events again, for a new consumer to replay."""
    republish(
        _open_event_store(spark, options).read(), open_topic(spark, options.topic)
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the stored events as GeoJSON lines, and print the folder of each day."""
    export = export_geojson(_open_event_store(spark, options).read(), options.folder)
    print("\n".join(f"{export.path}/{day}" for day in export.partitions()))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _open_event_store(
    spark: SparkSession, options: Namespace, keep_journal: bool = False
) -> EventStore:
    password = options.password_file and options.password_file.read_text(
        encoding="utf-8"
    ).rstrip("\r\n")
    given = {"user": options.user, "password": password, "driver": options.jdbc_class}
    return open_store(
        spark,
        options.store,
        {key: value for key, value in given.items() if value},
        keep_journal,
    )


def _read_snapshot_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.feed:
        return poll_feeds(spark, options.feed, options.timeout)
    if options.documents:
        return read_documents(spark, options.documents, streaming=True)
    return read_archive(spark, options.archive, streaming=True)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tremorline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job: Callable, *paths: str, **choices: Sequence[str]) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__[1:].replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        added.set_defaults(job=job)
        for name, allowed in choices.items():
            added.add_argument(
                name, choices=allowed, metavar=name, help=", ".join(allowed)
            )
        for name in paths:
            added.add_argument(name, help=_PATH_HELP[name])
        return _add_credential_args(added) if "store" in paths else added

    command(_setup, "store")
    command(_load, "table").add_argument(
        "events", help="Parquet file or folder of events with distinct ids"
    )
    publish = _add_feed_args(
        _add_interval_arg(command(_publish, "topic", "folder"), POLL_INTERVAL_SECONDS)
    )
    publish.add_argument(
        "--keep-late",
        action="store_true",
        help="also publish events older than the previous poll",
    )
    ingest = _add_interval_arg(command(_ingest, "topic", "store", "folder"))
    ingest.add_argument(
        "--journal",
        action="store_true",
        help="also log the inserted rows, for watch-table",
    )
    refresh = command(_refresh, "store", "folder")
    _add_clock_arg(refresh.add_mutually_exclusive_group()).add_argument(
        "--every",
        type=float,
        nargs="?",
        const=BATCH_INTERVAL_SECONDS,
        help="keep refreshing, after so many seconds or 30",
    )
    refresh.add_argument(
        "--hours",
        type=int,
        nargs="+",
        default=[DEFAULT_LOOKBACK_HOURS],
        help="lookbacks (default: 24)",
    )
    refresh.add_argument(
        "--limit",
        type=int,
        default=ROW_LIMIT,
        help="rows per lookback, 0 for all (default: 1000)",
    )
    _add_feed_args(_add_clock_arg(command(_run, "folder")))
    _add_feed_args(
        _add_interval_arg(
            command(_watch_feed, "folder", monitor=list(_FEED_MONITORS)),
            POLL_INTERVAL_SECONDS,
        )
    )
    _add_interval_arg(
        command(_watch_topic, "topic", "folder", monitor=list(_TOPIC_MONITORS))
    )
    _add_interval_arg(
        command(_watch_table, "table", "folder", monitor=list(_TABLE_MONITORS))
    )
    _add_interval_arg(command(_alert, "topic", "folder")).add_argument(
        "--searches", help="Parquet table of searches"
    )
    command(_pack, "documents", "archive")
    command(_backfill, "archive", "store", "quarantine")
    command(_merge, "arrivals", "store", "quarantine")
    command(_upsert, "arrivals", "table", "quarantine")
    command(_repair, "quarantine", "table", "outcomes")
    command(_offload, "store", "table")
    _add_clock_arg(command(_maintain, "table", "old_table"))
    command(_compact, "output")
    command(_republish, "store", "topic")
    command(_export, "store", "folder")
    query = command(_query, "data_dir", name=sorted(discover_queries()))
    query.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing its start",
    )
    return parser


def _add_feed_args(command: ArgumentParser) -> ArgumentParser:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--feed", nargs="+", metavar="URL", help="GeoJSON feeds to poll"
    )
    source.add_argument("--documents", help=_PATH_HELP["documents"])
    source.add_argument("--archive", help=_PATH_HELP["archive"])
    command.add_argument(
        "--timeout",
        type=float,
        default=REQUEST_TIMEOUT_SECONDS,
        help="seconds to wait for a feed",
    )
    return command


def _add_credential_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("--user", help="user of the database")
    command.add_argument(
        "--password-file", type=Path, help="file that holds the user's password"
    )
    command.add_argument(
        "--jdbc-class", help="the database's JDBC class, such as org.postgresql.Driver"
    )
    return command


def _add_interval_arg(
    command: ArgumentParser, seconds: int = BATCH_INTERVAL_SECONDS
) -> ArgumentParser:
    command.add_argument(
        "--interval",
        type=float,
        default=seconds,
        help=f"seconds per batch (default: {seconds})",
    )
    command.add_argument(
        "--catch-up",
        dest="interval",
        action="store_const",
        const=CATCH_UP_INTERVAL,
        help="process what is there and stop",
    )
    return command


def _add_clock_arg(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--as-of",
        type=_instant,
        help="ISO time, in UTC unless it has an offset (default: now)",
    )
    return command


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
