"""Streaming jobs that emit alerts for incoming event reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import MAGNITUDE_SCALE, has_id
from tremorline.functions.numbers import finite_or_null
from tremorline.operators.search import match_searches
from tremorline.sources.datasets import load
from tremorline.streaming.monitor import Monitor
from tremorline.streaming.runtime import deduplicate_stream

_REPORT_COLUMNS = ("id", "arrival_id", "kafka_timestamp", "magnitude")


class SearchAlerts(Monitor):
    """Emits one alert per saved search and event, on the first report that matches the search."""

    mode = "update"

    def __init__(self, spark: SparkSession, folder: str, searches: DataFrame):
        super().__init__(spark, folder)
        self._searches = searches

    def transform(self, arrivals: DataFrame) -> DataFrame:
        matches = match_searches(arrivals.filter(has_id()), self._searches).select(
            "search_id",
            "id",
            "arrival_id",
            F.col("kafka_timestamp").alias("alerted_at"),
            "magnitude",
            "place",
        )
        return deduplicate_stream(matches, ["search_id", "id"], ["arrival_id"])


class MagnitudeEscalations(Monitor):
    """Emits an alert when a report puts an event in a higher magnitude category than any earlier report.

    Only the first report in a category can trigger an escalation, so the state holds one report per
    event and category. Partial aggregation collapses duplicate reports before the shuffle.
    """

    mode = "update"

    def transform(self, arrivals: DataFrame) -> DataFrame:
        ranked_reports = arrivals.filter(
            has_id() & finite_or_null("magnitude").isNotNull()
        ).withColumns(
            {
                "rank": MAGNITUDE_SCALE.rank("magnitude"),
                "batch_time": F.current_timestamp(),
            }
        )
        report = F.struct(
            "arrival_id", "rank", "magnitude", "kafka_timestamp", "batch_time"
        )
        first_reports = (
            F.min(F.when(F.col("rank") == rank, report))
            for rank in range(len(MAGNITUDE_SCALE.labels))
        )
        event_states = ranked_reports.groupBy("id").agg(
            F.array(*first_reports).alias("firsts")
        )

        is_new = F.col("batch_time") == F.current_timestamp()
        new_reports = event_states.select("id", "firsts", F.inline("firsts")).filter(
            is_new
        )
        earlier_reports = F.filter(
            "firsts", lambda x: x["arrival_id"] < F.col("arrival_id")
        )
        with_previous_rank = new_reports.withColumn(
            "previous_rank", F.array_max(earlier_reports["rank"])
        )
        return with_previous_rank.filter(F.col("rank") > F.col("previous_rank")).select(
            "arrival_id",
            "id",
            MAGNITUDE_SCALE.label(F.col("previous_rank")).alias("previous_category"),
            MAGNITUDE_SCALE.label(F.col("rank")).alias("magnitude_category"),
            "magnitude",
            "kafka_timestamp",
        )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the arrivals and return the alerts for all saved searches."""
    arrivals = load(spark, data_dir, "quake_arrivals").select(
        *_REPORT_COLUMNS, "place", "timestamp", "longitude", "latitude"
    )
    return SearchAlerts.replay(
        arrivals, "arrival_id", searches=load(spark, data_dir, "saved_searches")
    )


def stream_magnitude_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the arrivals and return the magnitude escalation alerts."""
    return MagnitudeEscalations.replay(
        load(spark, data_dir, "quake_arrivals").select(*_REPORT_COLUMNS), "arrival_id"
    )
