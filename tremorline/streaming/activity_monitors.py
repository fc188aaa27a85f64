"""Streaming jobs that aggregate and join stored events by event time, including late-arriving events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorline.functions.events import has_valid_magnitude, network_key
from tremorline.functions.geo import (
    to_cartesian,
    degree_cell,
    distance_km,
    has_valid_position,
)
from tremorline.functions.numbers import finite_or_null, floor_div
from tremorline.functions.time import HOUR_MS, event_time, has_event_time, utc_date
from tremorline.operators.charts import magnitude_summary
from tremorline.operators.grid import cube, explode_nearby_cells
from tremorline.operators.joins import ROWS_PER_TASK, uniform_salted_join
from tremorline.session import materialize
from tremorline.sources.datasets import load
from tremorline.sources.table import Batch, Table
from tremorline.streaming.monitor import Monitor

_CELL_KEY = ["cell_lon", "cell_lat"]
_TRACKED_COLUMNS = (
    "id",
    "net",
    "timestamp",
    "magnitude",
    "longitude",
    "latitude",
    "created_at",
)
_PAIR_COLUMNS = ("id", "timestamp", "longitude", "latitude")
_SLOT_KEY = ["is_shock", "slot"]


class SlidingSummary(Monitor):
    """Maintains event counts and magnitude statistics per network over six-hour windows that slide hourly."""

    mode = "update"
    key = ("net", "window_start")
    partition_by = ("window_date",)

    def transform(self, events: DataFrame) -> DataFrame:
        windows = events.filter(has_event_time()).groupBy(
            network_key(), F.window(event_time(), "6 hours", "1 hour")
        )
        return windows.agg(F.count("*").alias("events"), *magnitude_summary()).select(
            "net",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "events",
            "mean_magnitude",
            "max_magnitude",
            utc_date("window.start").alias("window_date"),
        )


class SwarmSessions(Monitor):
    """Sessionizes events per one-degree grid cell, starting a new session after a gap of more than an hour.

    Spark's session windows require either a watermark or complete output mode, so this job uses the
    output table as its state. Each batch is merged with the stored sessions of its own cells only, and
    a late event can still merge two sessions. Only the date and bucket partitions that contain a
    changed session are rewritten.
    """

    PAUSE_MS = HOUR_MS
    LEAST_EVENTS = 3
    # A cell has at most 24 sessions a day, so a few buckets keep every partition small at any scale.
    CELL_BUCKETS = 4
    partition_by = ("ended_date", "bucket")

    def transform(self, events: DataFrame) -> DataFrame:
        valid_events = events.filter(
            has_event_time() & has_valid_position()
        ).withColumns(degree_cell())
        return valid_events.select(
            *_CELL_KEY,
            F.col("timestamp").alias("started_ms"),
            F.col("timestamp").alias("ended_ms"),
            F.lit(1).alias("events"),
            finite_or_null("magnitude").alias("max_magnitude"),
        )

    def write(self, events: DataFrame, batch: Batch) -> None:
        # Events in the same clock hour always share a session, so pre-aggregate to one row per cell and hour.
        incoming = materialize(
            _merge_sessions(events, floor_div("started_ms", self.PAUSE_MS))
        )
        existing = (
            self._stored_near(incoming) if self.output.exists() else incoming.limit(0)
        )
        segments = incoming.withColumn("is_new", F.lit(True)).unionByName(
            existing.withColumn("is_new", F.lit(False))
        )
        changed = materialize(self._in_changed_sessions(segments))
        sessions = _merge_sessions(changed, F.col("session"))
        outdated = changed.filter(~F.col("is_new"))
        self.output.upsert(
            self._placed(sessions),
            [*_CELL_KEY, "started_ms"],
            batch,
            self._placed(outdated),
        )

    def read(self) -> DataFrame:
        """Return the sessions with enough events to qualify as swarms, including open sessions."""
        return (
            self.output.read()
            .filter(F.col("events") >= self.LEAST_EVENTS)
            .select(
                *_CELL_KEY,
                F.timestamp_millis("started_ms").alias("started_at"),
                F.timestamp_millis("ended_ms").alias("ended_at"),
                "events",
                "max_magnitude",
            )
        )

    def _stored_near(self, incoming: DataFrame) -> DataFrame:
        """Read stored sessions within the session gap of each cell's incoming time range, pruning earlier dates."""
        cell_bounds = incoming.groupBy(*_CELL_KEY).agg(
            (F.min("started_ms") - self.PAUSE_MS).alias("from_ms"),
            (F.max("ended_ms") + self.PAUSE_MS).alias("to_ms"),
        )
        from_ms, to_ms = map(
            F.lit, cell_bounds.agg(F.min("from_ms"), F.max("to_ms")).first()
        )
        recent_sessions = self.output.read().filter(
            F.col("ended_date") >= utc_date(F.timestamp_millis(from_ms))
        )
        candidates = recent_sessions.filter(F.col("started_ms") <= to_ms).join(
            cell_bounds, _CELL_KEY
        )
        return candidates.filter("ended_ms >= from_ms AND started_ms <= to_ms").select(
            *incoming.columns
        )

    def _in_changed_sessions(self, segments: DataFrame) -> DataFrame:
        """Reassign session ids per cell and return the segments of every session that contains new data."""
        cell_window = Window.partitionBy(*_CELL_KEY).orderBy("started_ms")
        gap_ms = F.col("started_ms") - F.max("ended_ms").over(
            cell_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = segments.withColumn("is_break", gap_ms > self.PAUSE_MS)
        sessionized = flagged.withColumn(
            "session", F.count_if("is_break").over(cell_window)
        )
        is_changed = F.max("is_new").over(Window.partitionBy(*_CELL_KEY, "session"))
        return sessionized.withColumn("is_changed", is_changed).filter("is_changed")

    def _placed(self, sessions: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*_CELL_KEY), F.lit(self.CELL_BUCKETS))
        return sessions.withColumns(
            {"ended_date": utc_date(F.timestamp_millis("ended_ms")), "bucket": bucket}
        )


def _merge_sessions(segments: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate session segments into one row per cell and ``group_key``."""
    return (
        segments.groupBy(*_CELL_KEY, group_key.alias("part"))
        .agg(
            F.min("started_ms").alias("started_ms"),
            F.max("ended_ms").alias("ended_ms"),
            F.sum("events").alias("events"),
            F.max("max_magnitude").alias("max_magnitude"),
        )
        .drop("part")
    )


class AftershockPairs(Monitor):
    """Joins each event to every strong shock nearby in the preceding hour, regardless of arrival order.

    A stream-stream join costs several state store reads and writes per event, even though few events
    follow a shock. Instead, events are appended to the ``seen`` table, and each batch is joined only
    with events in the same or an adjacent hourly bucket (``slot``).
    """

    SHOCK_MAGNITUDE = 6.0
    REACH_KM = 100.0
    WINDOW_MS = HOUR_MS
    # Each partition covers a month. With shorter periods, late events would produce many small files.
    SLOTS_PER_PERIOD = 30 * 24
    BATCHES_PER_COMPACTION = 100
    # Applied to the streaming query's cloned session.
    BATCH_SETTINGS = {
        # Each task writes to few partitions, so concurrent writers avoid a sort before the write.
        "spark.sql.maxConcurrentOutputFileWriters": "32",
        # Use a shuffled hash join when AQE finds the build side small enough, and a sort-merge join otherwise.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # A broadcast join would skew all of a swarm's pairs onto the few tasks that read its events.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = Table(spark, f"{folder}/seen", ["is_shock", "period"])

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(has_event_time() & has_valid_position()).select(
            *_PAIR_COLUMNS,
            "magnitude",
            has_valid_magnitude(self.SHOCK_MAGNITUDE).cast("int").alias("is_shock"),
            floor_div("timestamp", self.WINDOW_MS).cast("int").alias("slot"),
        )

    def write(self, events: DataFrame, batch: Batch) -> None:
        for key, value in self.BATCH_SETTINGS.items():
            events.sparkSession.conf.set(key, value)
        events = materialize(events)
        batch_id = F.lit(batch.number).cast("bigint")
        self.seen.append(
            events.withColumns({"batch": batch_id, "period": self._period()}), batch
        )

        slot_counts = materialize(events.groupBy(*_SLOT_KEY).count())
        history = materialize(
            self._seen_near(slot_counts)
            .filter(F.col("batch") < batch_id)
            .select(*events.columns)
        )
        candidates = events.withColumn("is_new", F.lit(True)).union(
            history.withColumn("is_new", F.lit(False))
        )
        num_salts = self._salts(slot_counts.union(history.groupBy(*_SLOT_KEY).count()))
        self.output.append(self._new_pairs(candidates, num_salts), batch)

        if (batch.number + 1) % self.BATCHES_PER_COMPACTION == 0:
            to_compact = self.seen.read(
                slot_counts.agg(F.collect_set(self._partition())).first()[0]
            )
            self.seen.swap(
                to_compact, to_compact.hint("rebalance", "is_shock", "period")
            )

    def _seen_near(self, slots: DataFrame) -> DataFrame:
        """Read the candidate shocks for events in these slots, and the candidate aftershocks for their shocks."""
        slot = F.col("slot")
        shock_keys = slots.select(F.lit(1), F.explode(F.array(slot - 1, slot)))
        event_keys = slots.filter("is_shock = 1").select(
            F.explode(F.lit([0, 1])), F.explode(F.array(slot, slot + 1))
        )
        keys = shock_keys.union(event_keys).toDF(*_SLOT_KEY)
        partitions, min_slot, max_slot = keys.agg(
            F.collect_set(self._partition()), F.min(slot), F.max(slot)
        ).first()
        pruned = self.seen.read(set(partitions) & set(self.seen.partitions())).filter(
            slot.between(min_slot, max_slot)
        )
        return pruned.join(F.broadcast(keys), _SLOT_KEY, "left_semi")

    def _salts(self, slot_counts: DataFrame) -> int:
        """Return the join's salt count, assuming the largest event and shock counts fall in the same slot."""
        max_pairs = (
            slot_counts.agg(
                F.max("count") * F.max(F.col("count") * F.col("is_shock"))
            ).first()[0]
            or 0
        )
        return min(1 + max_pairs // ROWS_PER_TASK, self.parallelism())

    def _new_pairs(self, candidates: DataFrame, num_salts: int) -> DataFrame:
        """Return the shock-aftershock pairs in which at least one event is new."""
        cell_size_km = 4 * self.REACH_KM
        slot = F.col("slot")
        points = candidates.withColumns(to_cartesian())
        aftershocks = points.select(
            *_PAIR_COLUMNS,
            "magnitude",
            cube(cell_size_km).alias("cube"),
            "slot",
            "is_new",
        )
        shocks = explode_nearby_cells(
            points.filter("is_shock = 1"), cell_size_km, self.REACH_KM
        ).select(
            F.struct(*_PAIR_COLUMNS).alias("shock"),
            "cube",
            F.explode(F.array(slot, slot + 1)).alias("slot"),
            # Shocks from earlier batches were already joined with earlier events, so match them to new events only.
            F.explode(
                F.when(F.col("is_new"), F.lit([True, False])).otherwise(F.lit([True]))
            ).alias("is_new"),
        )
        pairs = uniform_salted_join(
            aftershocks, shocks, ["cube", "slot", "is_new"], num_salts
        ).select(
            F.col("shock.id").alias("shock_id"),
            "id",
            "magnitude",
            (F.col("timestamp") - F.col("shock.timestamp")).alias("delay_ms"),
            distance_km("shock.longitude", "shock.latitude").alias("distance_km"),
        )
        return pairs.filter(
            F.col("delay_ms").between(1, self.WINDOW_MS)
            & (F.col("distance_km") <= self.REACH_KM)
        )

    def _period(self) -> Column:
        return floor_div("slot", self.SLOTS_PER_PERIOD)

    def _partition(self) -> Column:
        return F.concat(
            F.lit("is_shock="), "is_shock", F.lit("/period="), self._period()
        )


def stream_sliding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table in insertion order and return the sliding window summaries."""
    return SlidingSummary.replay(
        load(spark, data_dir, "earthquakes").select(*_TRACKED_COLUMNS), "created_at"
    )


def stream_swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table in insertion order and return the swarm sessions."""
    return SwarmSessions.replay(
        load(spark, data_dir, "earthquakes").select(*_TRACKED_COLUMNS), "created_at"
    )


def stream_aftershock_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table in insertion order and return the shock-aftershock pairs."""
    return AftershockPairs.replay(
        load(spark, data_dir, "earthquakes").select(*_TRACKED_COLUMNS), "created_at"
    )
