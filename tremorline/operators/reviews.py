"""Match an event's first automatic report to its analyst review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorline.functions.events import has_id, has_valid_magnitude, network_key
from tremorline.operators.dedup import first_per_key
from tremorline.operators.joins import JoinLookup


def pair_first_reports_with_reviews(arrivals: DataFrame) -> DataFrame:
    """Return each id's ``first`` automatic report and the earliest subsequent ``review``, if any, as structs.

    Reports without a valid magnitude are ignored.
    """
    report = F.struct("arrival_id", "magnitude", "kafka_timestamp", network_key())
    valid_arrivals = arrivals.filter(has_id() & has_valid_magnitude())
    automatic_reports = valid_arrivals.filter(F.col("status") == "automatic").select(
        "id", report.alias("first")
    )
    first_reports = JoinLookup(
        first_per_key(automatic_reports, ["id"], ["first.arrival_id"]), ["id"]
    )
    reviews = valid_arrivals.filter(F.col("status") == "reviewed").select(
        "id", report.alias("review")
    )
    later_reviews = first_reports.join(reviews).filter(
        F.col("review.arrival_id") > F.col("first.arrival_id")
    )
    return first_reports.rows.join(
        first_per_key(later_reviews.drop("first"), ["id"], ["review.arrival_id"]),
        "id",
        "left",
    )
