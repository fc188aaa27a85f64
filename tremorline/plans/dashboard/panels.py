"""Build the six dashboard panels from the latest events inserted within a lookback window."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorline.functions.numbers import format_decimal, finite_or_null
from tremorline.functions.time import utc_text
from tremorline.operators.charts import (
    display_columns,
    histogram,
    hourly_series,
    map_markers,
)
from tremorline.operators.dedup import top_n_per_key
from tremorline.operators.enrich import classify
from tremorline.operators.search import filter_by_lookback
from tremorline.session import materialize, run_concurrently, create_scratch_dir
from tremorline.sources.datasets import PERIOD_END, load
from tremorline.sources.staging import StagedFolder

# Available lookbacks, the default lookback, and the row limits for panel input and the latest-events list.
LOOKBACK_HOURS = (1, 6, 24, 168)
DEFAULT_LOOKBACK_HOURS = 24
ROW_LIMIT = 1_000
LATEST_ROW_LIMIT = 10
PANELS = ("summary", "map", "magnitude", "depth", "hourly", "latest")
DISPLAY_FIELDS = (
    "id",
    "magnitude",
    "place",
    "timestamp",
    "longitude",
    "latitude",
    "depth",
)


def recency_order() -> list[Column]:
    """Return the dashboard's sort order: timestamp descending with nulls first, ties broken by id."""
    return [F.desc_nulls_first("timestamp"), F.asc("id")]


def select_serving_columns(events: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by the dashboard's eleven serving columns."""
    derived_cols = ["magnitude_category", "depth_category", "event_datetime"]
    return classify(events).select(
        *leading_cols, *DISPLAY_FIELDS, *derived_cols, "created_at"
    )


def get_latest_events(
    events: DataFrame, lookbacks: Sequence[int], as_of: datetime, limit: int | None
) -> DataFrame:
    """Return the latest ``limit`` events inserted within each lookback (``hours``), or all if ``limit`` is None.

    The longest lookback is scanned once. Rows that fall in the same lookbacks form an age bucket,
    and only the top ``limit`` rows of each bucket can be among the top rows of any lookback.
    """
    recent = filter_by_lookback(events, max(lookbacks), as_of).select(
        *DISPLAY_FIELDS, "created_at"
    )
    matching_hours = (
        F.when(F.col("created_at") >= as_of - timedelta(hours=hours), hours)
        for hours in lookbacks
    )
    bucketed = recent.withColumn("band", F.array_compact(F.array(*matching_hours)))
    hours = F.explode("band")
    if limit is None:
        latest = bucketed.withColumn("hours", hours)
    elif len(lookbacks) == 1:
        latest = (
            bucketed.orderBy(*recency_order()).limit(limit).withColumn("hours", hours)
        )
    else:
        candidates = top_n_per_key(
            bucketed.withColumn("age", F.size("band")), ["age"], recency_order(), limit
        )
        latest = top_n_per_key(
            candidates.withColumn("hours", hours), ["hours"], recency_order(), limit
        )
    return select_serving_columns(latest, "hours")


def summarize_windows(events: DataFrame, windows: Mapping[int, Column]) -> DataFrame:
    """Compute one summary row per window in a single pass, including empty windows.

    ``windows`` maps each ``hours`` label to the predicate that selects its events.
    """

    def summarize(hours: int, in_window: Column) -> Column:
        magnitude = F.when(in_window, finite_or_null("magnitude"))
        total = F.count_if(in_window)
        return F.struct(
            F.lit(hours).alias("hours"),
            total.alias("total"),
            F.avg(magnitude).alias("mean_magnitude"),
            F.max(magnitude).alias("max_magnitude"),
            (total > 0).alias("has_data"),
        )

    return events.agg(
        F.array(*(summarize(*window) for window in windows.items())).alias("rows")
    ).select(F.inline("rows"))


def format_latest_events(events: DataFrame) -> DataFrame:
    """Format the top ``LATEST_ROW_LIMIT`` rows per lookback from :func:`get_latest_events` for display."""
    latest = top_n_per_key(events, ["hours"], recency_order(), LATEST_ROW_LIMIT)
    return latest.select("hours", "row_no", "id", "place", *display_columns())


def build_panels(events: DataFrame, lookbacks: Sequence[int]) -> dict[str, DataFrame]:
    """Build the six panels from the output of :func:`get_latest_events`.

    An empty lookback produces only a summary row with a no-data notice.
    """
    summary = summarize_windows(
        events, {hours: F.col("hours") == hours for hours in lookbacks}
    )
    text_cols = {
        "mean_text": format_decimal("mean_magnitude", 2),
        "max_text": format_decimal("max_magnitude", 2),
        "notice": F.when(~F.col("has_data"), "No data available"),
    }
    return {
        "summary": summary.withColumns(text_cols),
        "map": map_markers(events, by=["hours"]),
        "magnitude": histogram(events, "magnitude", by=["hours"]),
        "depth": histogram(events, "depth", by=["hours"]),
        "hourly": hourly_series(events, by=["hours"]),
        "latest": format_latest_events(events),
    }


class Dashboard:
    """Stores each panel in its own Parquet directory. Every row includes its lookback and refresh timestamp."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = StagedFolder(spark, folder)
        self._schemas: dict[str, StructType] = {}

    def refresh(
        self,
        events: DataFrame,
        lookbacks: Sequence[int] = (DEFAULT_LOOKBACK_HOURS,),
        as_of: datetime | None = None,
        limit: int | None = ROW_LIMIT,
    ) -> DataFrame:
        """Materialize the latest events, atomically replace all six panels and return those events."""
        as_of = as_of or datetime.now(UTC)
        latest = materialize(get_latest_events(events, lookbacks, as_of, limit))
        panels = {
            name: df.withColumn("as_of", F.lit(as_of))
            for name, df in build_panels(latest, lookbacks).items()
        }
        self.folder.finish_changes()
        with self.folder.change(
            self.folder.names(f"{{{','.join(PANELS)}}}/part-*")
        ) as staging:
            writes = [
                partial(self.write_panel, df, f"{staging.path}/{name}")
                for name, df in panels.items()
            ]
            run_concurrently(events.sparkSession, writes)
        self._schemas = {name: df.schema for name, df in panels.items()}
        return latest

    def write_panel(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def read(self, panel: str) -> DataFrame:
        self.folder.finish_changes()
        return self.folder.spark.read.load(
            f"{self.folder.path}/{panel}", "parquet", self._schemas.get(panel)
        )

    def items(self, by: str = "hours") -> DataFrame:
        """Return all panels in long format: ``hours`` or ``as_of``, then ``panel``, ``item`` and ``value``."""
        metrics = self.read("summary").selectExpr(
            by,
            "double(total) AS total",
            "mean_magnitude AS mean",
            "max_magnitude AS max",
        )
        panel_specs = {
            "summary": (
                metrics.unpivot(by, None, "item", "value"),
                F.col("item"),
                F.col("value"),
            ),
            "map": (self.read("map"), F.col("id"), finite_or_null("magnitude")),
            "magnitude": (self.read("magnitude"), F.col("bin"), F.col("events")),
            "depth": (self.read("depth"), F.col("bin"), F.col("events")),
            "hourly": (
                self.read("hourly"),
                F.substring_index(utc_text("hour"), ":", 1),
                F.col("events"),
            ),
            "latest": (self.read("latest"), F.col("id"), F.col("row_no")),
        }
        panel_dfs = (
            df.select(by, F.lit(panel), item.cast("string"), value.cast("double"))
            for panel, (df, item, value) in panel_specs.items()
        )
        return reduce(DataFrame.union, panel_dfs).toDF(by, "panel", "item", "value")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Refresh the panels for the past day and return them in long format."""
    dashboard = Dashboard(spark, create_scratch_dir(spark))
    dashboard.refresh(load(spark, data_dir, "earthquakes"), as_of=as_of)
    return dashboard.items().drop("hours")


def panel_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Refresh the panels for all four lookbacks without a row limit and return them in long format."""
    dashboard = Dashboard(spark, create_scratch_dir(spark))
    dashboard.refresh(
        load(spark, data_dir, "earthquakes"), LOOKBACK_HOURS, as_of, limit=None
    )
    return dashboard.items()


def recent_events(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return the rows that the dashboard serves for each lookback, ranked by recency."""
    latest = get_latest_events(
        load(spark, data_dir, "earthquakes"), LOOKBACK_HOURS, as_of, ROW_LIMIT
    )
    return top_n_per_key(latest, ["hours"], recency_order(), ROW_LIMIT).select(
        "hours", "row_no", *latest.columns[1:]
    )


def latest_table(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return the ten latest events of the past day, formatted for display."""
    latest = get_latest_events(
        load(spark, data_dir, "earthquakes"),
        [DEFAULT_LOOKBACK_HOURS],
        as_of,
        LATEST_ROW_LIMIT,
    )
    return format_latest_events(latest).drop("hours")
