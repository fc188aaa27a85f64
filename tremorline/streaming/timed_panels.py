"""Periodic dashboard refresh, so that events expire even when no new data arrives."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorline.plans.catalog.loading import create_scratch_table
from tremorline.plans.dashboard.panels import (
    DEFAULT_LOOKBACK_HOURS,
    ROW_LIMIT,
    Dashboard,
)
from tremorline.session import materialize, create_scratch_dir
from tremorline.sources.datasets import PERIOD_END, load
from tremorline.sources.store import EventStore
from tremorline.sources.table import Batch
from tremorline.streaming.recovery import RehearsedCrash, surviving_rehearsed_crash
from tremorline.streaming.runtime import (
    BATCH_INTERVAL_SECONDS,
    CATCH_UP_INTERVAL,
    start_foreach_batch,
)

# Each simulated tick's offset in hours from the start time, and the tick that fails (1-based).
SIMULATED_TICK_HOURS = (0, 12, 23, 24, 72)
FAILING_TICK = 2


def start_timed_refresh(
    store: EventStore,
    dashboard: Dashboard,
    lookbacks: Sequence[int] = (DEFAULT_LOOKBACK_HOURS,),
    limit: int | None = ROW_LIMIT,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
    interval: float | None = BATCH_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Reload the lookback window from the store on every trigger and publish the panels.

    A failed refresh fails the job and leaves the previous six panels in place.
    """

    def refresh_dashboard(tick_df: DataFrame, batch: Batch) -> None:
        as_of = clock()
        dashboard.refresh(
            store.read(as_of - timedelta(hours=max(lookbacks))), lookbacks, as_of, limit
        )

    timer = dashboard.folder.spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return start_foreach_batch(
        timer.load(), refresh_dashboard, f"{dashboard.folder.path}/_timer", interval
    )


class _FailingDashboard(Dashboard):
    def write_panel(self, df: DataFrame, path: str) -> None:
        if path.endswith("/map"):
            raise RehearsedCrash("Stopping with five of the six panels written")
        super().write_panel(df, path)


def timed_refresh(
    spark: SparkSession, data_dir: str, start: datetime = PERIOD_END
) -> DataFrame:
    """Simulate five ticks over three idle days, failing the second, and return the published output after each."""
    table = create_scratch_table(load(spark, data_dir, "earthquakes"))
    folder = create_scratch_dir(spark)

    def run_tick(tick: int, offset_hours: int) -> DataFrame:
        dashboard = (_FailingDashboard if tick == FAILING_TICK else Dashboard)(
            spark, folder
        )
        now = start + timedelta(hours=offset_hours)
        with surviving_rehearsed_crash():
            start_timed_refresh(
                table, dashboard, clock=lambda: now, interval=CATCH_UP_INTERVAL
            ).awaitTermination()
        return materialize(
            dashboard.items("as_of").select(F.lit(tick).alias("tick"), "*")
        )

    return reduce(
        DataFrame.union,
        [run_tick(*step) for step in enumerate(SIMULATED_TICK_HOURS, 1)],
    )
