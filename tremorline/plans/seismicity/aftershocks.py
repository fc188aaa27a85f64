"""Foreshock and aftershock sequences around main shocks, and their decay rates."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.time import DAY_MS, WEEK_MS
from tremorline.operators.event_groups import EventGroups, PairBounds, located_events
from tremorline.sources.datasets import load

MAIN_SHOCK_MAGNITUDE = 6.0
SEQUENCE_RADIUS_KM = 50.0
# Modified Omori law: the aftershock rate is proportional to (days + c) ** -p.
OMORI_C_DAYS = 0.02
OMORI_P_RANGE = (0.2, 3.0)
# When delays are within this relative tolerance, four moments approximate the mean log delay to 1e-9.
_DELAY_SIMILARITY_TOLERANCE = 0.035
# The minimum lag of each sequence phase, followed by the maximum lag of the last phase.
_PHASE_LAG_EDGES_MS = (-WEEK_MS, -DAY_MS, 0, 1, WEEK_MS)


def summarize_aftershock_sequences(
    events: DataFrame, min_magnitude: float = MAIN_SHOCK_MAGNITUDE
) -> DataFrame:
    """Count the smaller events within 50 km and a week of each main shock, and find its largest aftershock."""
    groups = EventGroups(located_events(events))
    main_shocks = groups.events.filter(F.col("magnitude") >= min_magnitude)

    def may_match(bounds: PairBounds) -> np.ndarray:
        overlaps_window = (bounds.min_lag_ms <= WEEK_MS) & (
            bounds.max_lag_ms >= -WEEK_MS
        )
        return (bounds.min_magnitude < bounds.probe_magnitude) & overlaps_window

    def can_aggregate(bounds: PairBounds) -> np.ndarray:
        is_within_window = (bounds.max_lag_ms <= WEEK_MS) & (
            bounds.min_lag_ms >= -WEEK_MS
        )
        return (bounds.max_magnitude < bounds.probe_magnitude) & is_within_window

    nearby_groups = groups.cover(
        main_shocks, SEQUENCE_RADIUS_KM, may_match, can_aggregate, _PHASE_LAG_EDGES_MS
    )
    with_phase = nearby_groups.withColumn(
        "phase", _sequence_phase(F.col("timestamp") - F.col("strongest.timestamp"))
    )
    is_aftershock = F.col("phase").isin("first day", "later days")
    count_conditions = {
        "foreshocks": F.col("phase") == "week before",
        "aftershocks": is_aftershock,
        "first_day": F.col("phase") == "first day",
    }
    largest_aftershock = F.min(F.when(is_aftershock, F.col("strongest")))
    sequences = with_phase.groupBy("id").agg(
        *(
            F.sum(F.when(condition, F.col("events"))).alias(name)
            for name, condition in count_conditions.items()
        ),
        largest_aftershock["id"].alias("largest_id"),
        largest_aftershock["magnitude"].alias("largest_magnitude"),
    )
    return (
        main_shocks.select("id", "magnitude")
        .join(sequences, "id", "left")
        .fillna(0, list(count_conditions))
    )


def fit_omori_decay(
    events: DataFrame, min_magnitude: float = MAIN_SHOCK_MAGNITUDE, min_events: int = 10
) -> DataFrame:
    """Fit the maximum-likelihood Omori exponent, ``decay_p``, to each main shock's first week of aftershocks.

    The mean log delay is a sufficient statistic for the exponent, so it is aggregated per main shock
    instead of collecting the individual delays.
    """
    groups = EventGroups(located_events(events))
    main_shocks = groups.events.filter(F.col("magnitude") >= min_magnitude)
    offset_ms = OMORI_C_DAYS * DAY_MS

    def may_match(bounds: PairBounds) -> np.ndarray:
        return (
            (bounds.min_magnitude < bounds.probe_magnitude)
            & (bounds.min_lag_ms < 0)
            & (bounds.max_lag_ms >= -WEEK_MS)
        )

    def can_aggregate(bounds: PairBounds) -> np.ndarray:
        all_match = (
            (bounds.max_magnitude < bounds.probe_magnitude)
            & (bounds.max_lag_ms < 0)
            & (bounds.min_lag_ms >= -WEEK_MS)
        )
        return all_match & (
            bounds.max_lag_ms - bounds.min_lag_ms
            <= (offset_ms - bounds.max_lag_ms) * _DELAY_SIMILARITY_TOLERANCE
        )

    def mean_log_delay(
        mean: np.ndarray, moment2: np.ndarray, moment3: np.ndarray, moment4: np.ndarray
    ) -> np.ndarray:
        delay_ms = mean + offset_ms
        taylor_correction = (
            -moment2 / 2 + (moment3 / 3 - moment4 / 4 / delay_ms) / delay_ms
        ) / delay_ms**2
        return np.log(delay_ms / DAY_MS) + taylor_correction

    sequences = (
        groups.cover(
            main_shocks,
            SEQUENCE_RADIUS_KM,
            may_match,
            can_aggregate,
            (-WEEK_MS, -1),
            mean_log_delay,
        )
        .groupBy("id", "magnitude")
        .agg(
            F.sum("events").alias("aftershocks"),
            (F.sum("total") / F.sum("events")).alias("mean_log"),
        )
    )
    eligible_sequences = sequences.filter(F.col("aftershocks") >= min_events)
    return eligible_sequences.withColumn(
        "decay_p", _estimate_omori_exponent(F.col("mean_log"))
    ).drop("mean_log")


def _sequence_phase(lag_ms: Column) -> Column:
    """Classify an event into a sequence phase by its lag, which is positive before the main shock."""
    return (
        F.when(lag_ms > WEEK_MS, "too early")
        .when(lag_ms > 0, "week before")
        .when(lag_ms == 0, "same instant")
        .when(lag_ms >= -DAY_MS, "first day")
        .when(lag_ms >= -WEEK_MS, "later days")
        .otherwise("too late")
    )


def _estimate_omori_exponent(mean_log: Column) -> Column:
    """Solve by bisection for the p that gives the observed mean of ln(delay + c), which decreases with p."""
    min_log = math.log(OMORI_C_DAYS)
    log_range = math.log(WEEK_MS / DAY_MS + OMORI_C_DAYS) - min_log

    def bisection_step(bracket: Column, _: Column) -> Column:
        midpoint = (bracket[0] + bracket[1]) / 2
        slope = (1 - midpoint) * log_range
        normalized_mean = F.when(F.abs(slope) < 1e-3, 0.5 + slope / 12).otherwise(
            -1 / F.expm1(-slope) - 1 / slope
        )
        is_too_low = min_log + normalized_mean * log_range > mean_log
        return F.when(is_too_low, F.array(midpoint, bracket[1])).otherwise(
            F.array(bracket[0], midpoint)
        )

    initial_bracket = F.lit(list(OMORI_P_RANGE))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(50)),
        initial_bracket,
        bisection_step,
        lambda bracket: F.round(bracket[0], 12),
    )


def aftershock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the foreshocks and aftershocks of every stored event of magnitude 6 or more."""
    return summarize_aftershock_sequences(load(spark, data_dir, "earthquakes"))


def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the aftershock decay rate for stored events of magnitude 6 or more."""
    return fit_omori_decay(load(spark, data_dir, "earthquakes"))
