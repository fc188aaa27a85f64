"""Incremental dashboard refresh driven by newly stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.time import micros_to_datetime
from tremorline.operators.search import filter_by_lookback
from tremorline.plans.dashboard.panels import (
    LOOKBACK_HOURS,
    ROW_LIMIT,
    DISPLAY_FIELDS,
    Dashboard,
    get_latest_events,
)
from tremorline.sources.datasets import load
from tremorline.sources.table import Batch
from tremorline.streaming.monitor import Monitor


class LivePanels(Monitor):
    """Rewrites the six panels for every lookback window after each batch, as of the latest insert time.

    The event table is never rescanned. Between batches, the job retains only rows that could still be
    displayed, including rows beyond the limit that will move into it when higher-ranked events expire.
    """

    def __init__(self, spark: SparkSession, folder: str, limit: int = ROW_LIMIT):
        super().__init__(spark, folder)
        self.dashboard = Dashboard(spark, f"{folder}/panels")
        self._limit = limit

    def transform(self, events: DataFrame) -> DataFrame:
        return events.select(*DISPLAY_FIELDS, "created_at")

    def write(self, events: DataFrame, batch: Batch) -> None:
        candidates = (
            events.unionByName(self.output.read()) if self.output.exists() else events
        )
        as_of = micros_to_datetime(
            candidates.agg(F.max(F.unix_micros("created_at"))).first()[0] or 0
        )
        displayed = self.dashboard.refresh(
            candidates, LOOKBACK_HOURS, as_of, self._limit
        )
        # The current batch's latest rows expire last, so they prune the most candidates.
        batch_latest = get_latest_events(
            events, [max(LOOKBACK_HOURS)], as_of, self._limit
        ).withColumn("hours", F.lit(0))
        unexpired = filter_by_lookback(candidates, max(LOOKBACK_HOURS), as_of)
        self.output.replace(
            self._contenders(unexpired, displayed.unionByName(batch_latest)), batch
        )

    def read(self) -> DataFrame:
        """Return one row of summary metrics per lookback window. ``as_of`` is null until the first event arrives."""
        summary = self.dashboard.read("summary").withColumn(
            "as_of", F.when(F.col("has_data"), F.col("as_of"))
        )
        metrics = summary.select(
            "hours", "as_of", "total", "mean_magnitude", "max_magnitude"
        )
        for panel, agg_expr in {
            "map": F.count("*").alias("mapped"),
            "hourly": F.count("*").alias("active_hours"),
            "latest": F.min_by("id", "row_no").alias("first_id"),
        }.items():
            metrics = metrics.join(
                self.dashboard.read(panel).groupBy("hours").agg(agg_expr),
                "hours",
                "left",
            )
        return metrics.fillna(0, ["mapped", "active_hours"])

    def _contenders(self, candidates: DataFrame, displayed: DataFrame) -> DataFrame:
        """Prune candidates that rank below every row of a full panel and expire no later than any of those rows."""
        sort_key = F.struct(F.bitwise_not("timestamp").alias("age"), "id")
        panel_stats = displayed.groupBy("hours").agg(
            F.count("*").alias("rows"),
            F.min("created_at").alias("oldest"),
            F.max(sort_key).alias("last_place"),
        )
        cutoffs = panel_stats.filter(F.col("rows") == self._limit).agg(
            F.collect_list(F.struct("oldest", "last_place"))
        )
        created_at = F.col("created_at")
        is_dominated = F.exists(
            "full",
            lambda panel: (created_at <= panel["oldest"])
            & (sort_key > panel["last_place"]),
        )
        return (
            candidates.withColumn("full", cutoffs.scalar())
            .filter(~is_dominated)
            .drop("full")
        )


def stream_panel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table in insertion order and return the final panel metrics."""
    return LivePanels.replay(
        load(spark, data_dir, "earthquakes").select(*DISPLAY_FIELDS, "created_at"),
        "created_at",
    )
