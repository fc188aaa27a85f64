"""A self-exciting model of seismicity (ETAS; Ogata, 1998), fitted by expectation-maximisation (EM).

The event rate is a background rate per one-degree cell plus a triggered rate from every event in the
past week within 100 km, which grows with magnitude and decays as a power law in time and distance.
Each event's predecessors are counted once, exactly, into magnitude, lag and distance bins. Each EM
iteration then distributes every event over its bins (Veen and Schoenberg, 2008) without a join;
only one total per bin is collected to the driver to estimate the next parameters.
"""

import math
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import has_valid_magnitude
from tremorline.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    to_cartesian,
    has_valid_position,
)
from tremorline.functions.numbers import clamp
from tremorline.functions.time import DAY_MS, WEEK_MS, has_event_time
from tremorline.operators.event_groups import EventGroups, located_events
from tremorline.operators.nested_boxes import decode_sparse_counts
from tremorline.operators.search import in_time_range
from tremorline.session import create_scratch_dir
from tremorline.sources.datasets import PERIOD_END, PERIOD_START, load

# The catalogue is assumed to contain every event at or above this magnitude.
COMPLETENESS_MAGNITUDE = 2.0
REACH_KM = 100.0
_EVENT_COLUMNS = ("id", "timestamp", "magnitude", "fitted")

# Lag and distance bins double in width, up to one week and REACH_KM respectively.
_LAG_EDGES_DAYS = np.append(0, 7 * 2.0 ** np.arange(-13, 1))
_DISTANCE_EDGES_KM = np.append(0, REACH_KM * 2.0 ** np.arange(-8, 1))
_MAGNITUDE_STEP = 0.5
_EXCESS_MAGNITUDES = (np.arange(17) + 0.5) * _MAGNITUDE_STEP
_TRIGGER_BIN_SHAPE = (
    len(_EXCESS_MAGNITUDES),
    len(_LAG_EDGES_DAYS) - 1,
    len(_DISTANCE_EDGES_KM) - 1,
)
# Candidate causes share one index space: trigger bins first, then background cells.
_NUM_TRIGGER_BINS = math.prod(_TRIGGER_BIN_SHAPE)
_CELL_AREAS_KM2 = np.repeat(
    np.diff(np.sin(np.radians(np.arange(-90, 91))))
    * math.radians(1)
    * EARTH_RADIUS_KM**2,
    360,
)


@dataclass(frozen=True)
class TriggeringModel:
    """Parameters of the ETAS triggering kernel.

    An event M magnitude units above completeness has ``productivity * exp(alpha * M)`` direct aftershocks.
    Their density follows ``(days + c_days) ** -p`` in time and ``(km ** 2 + d_km ** 2) ** -q`` in space.
    """

    productivity: float = 0.1
    alpha: float = 1.0
    c_days: float = 0.01
    p: float = 1.1
    d_km: float = 3.0
    q: float = 1.5

    def bin_rates(self) -> np.ndarray:
        """Return the rate contributed by one predecessor in each bin, in events per day per square km."""
        offspring = self.productivity * np.exp(self.alpha * _EXCESS_MAGNITUDES)
        per_day = _power_law_bin_probabilities(
            _LAG_EDGES_DAYS, self.c_days, self.p
        ) / np.diff(_LAG_EDGES_DAYS)
        per_km2 = _power_law_bin_probabilities(
            _DISTANCE_EDGES_KM**2, self.d_km**2, self.q
        ) / np.diff(math.pi * _DISTANCE_EDGES_KM**2)
        return np.einsum("m,t,r->mtr", offspring, per_day, per_km2).ravel()


class TriggeringFit(NamedTuple):
    triggering: TriggeringModel
    # Per event: id, timestamp, magnitude, fitted, background_rate, triggered_rate and aftershock_probability.
    events: DataFrame
    passes: int
    settled: bool


def fit_triggering_model(
    events: DataFrame,
    start: datetime,
    end: datetime,
    completeness: float = COMPLETENESS_MAGNITUDE,
    tolerance: float = 0.003,
    max_passes: int = 50,
) -> TriggeringFit:
    """Fit the ETAS model and score every event with its aftershock probability.

    Only events at or above the ``completeness`` magnitude trigger others. Those within the period
    form the training set and are flagged ``fitted``. All other events are scored with the same
    parameters, and get null only if they lack a time or a position. ``settled`` reports convergence:
    within ``max_passes``, an iteration reassigned at most a ``tolerance`` fraction of the training
    events to a different cause.

    A duplicate report from a second network looks like an immediate aftershock, so merging aliases
    first gives more accurate parameters.
    """
    has_time_and_position = F.coalesce(
        has_event_time() & has_valid_position(), F.lit(False)
    )
    is_fitted = F.coalesce(
        has_time_and_position
        & in_time_range(start, end)
        & has_valid_magnitude(completeness),
        F.lit(False),
    )
    flagged = events.withColumn("fitted", is_fitted)
    parents = EventGroups(located_events(events, completeness))
    probes = (
        flagged.filter(has_time_and_position)
        .withColumns(to_cartesian())
        .groupBy(*_EVENT_COLUMNS, *AXES)
        .agg(F.count("*").alias("copies"))
    )
    # Only the training events' counts are read more than once, so only they are persisted, as compressed Parquet.
    causes_path = f"{create_scratch_dir(events.sparkSession)}/causes"
    _build_candidate_causes(
        probes.filter("fitted"), parents, completeness
    ).write.parquet(causes_path, compression="zstd")
    training_causes = events.sparkSession.read.parquet(causes_path)
    exposure = _compute_exposure(parents.events, start, end, completeness)
    cell_exposure = _CELL_AREAS_KM2 * ((end - start) / timedelta(days=1))

    model = TriggeringModel()
    expected_counts = (
        _expectation_step(
            training_causes,
            np.concatenate([np.zeros(_NUM_TRIGGER_BINS), 1 / cell_exposure]),
        )
        / 2
    )
    passes, converged = 0, not expected_counts.any()
    while not converged and passes < max_passes:
        rates = np.concatenate(
            [model.bin_rates(), expected_counts[_NUM_TRIGGER_BINS:] / cell_exposure]
        )
        expected_counts, previous_counts = (
            _expectation_step(training_causes, rates),
            expected_counts,
        )
        model = _maximization_step(
            expected_counts[:_NUM_TRIGGER_BINS].reshape(_TRIGGER_BIN_SHAPE),
            exposure,
            model.alpha,
        )
        passes = passes + 1
        converged = bool(
            np.abs(expected_counts - previous_counts).sum()
            <= 2 * tolerance * expected_counts.sum()
        )
    rates = np.concatenate(
        [model.bin_rates(), expected_counts[_NUM_TRIGGER_BINS:] / cell_exposure]
    )
    causes = training_causes.unionByName(
        _build_candidate_causes(probes.filter("NOT fitted"), parents, completeness)
    )
    scored = _score_events(causes, rates).unionByName(
        flagged.filter(~has_time_and_position).select(*_EVENT_COLUMNS),
        allowMissingColumns=True,
    )
    return TriggeringFit(model, scored, passes, converged)


def _build_candidate_causes(
    probes: DataFrame, parents: EventGroups, completeness: float
) -> DataFrame:
    """Return one row per probe with its background ``cell`` and the ``bins`` and ``counts`` of its predecessors."""

    def log2_bin_index(value: np.ndarray, first_edge: float) -> np.ndarray:
        return 1 - np.frexp(first_edge / np.maximum(value, first_edge))[1]

    def trigger_bin_index(
        magnitude: np.ndarray, lag_ms: np.ndarray, distance_km: np.ndarray
    ) -> np.ndarray:
        magnitude_bin = np.minimum(
            (magnitude - completeness) / _MAGNITUDE_STEP, _TRIGGER_BIN_SHAPE[0] - 1
        ).astype(np.int32)
        lag_bin = log2_bin_index(lag_ms, _LAG_EDGES_DAYS[1] * DAY_MS)
        return (magnitude_bin * _TRIGGER_BIN_SHAPE[1] + lag_bin) * _TRIGGER_BIN_SHAPE[
            2
        ] + log2_bin_index(distance_km, _DISTANCE_EDGES_KM[1])

    lat_index = clamp(F.floor(F.degrees(F.atan2("z", F.hypot("x", "y"))) + 90), 0, 179)
    lon_index = clamp(F.floor(F.degrees(F.atan2("y", "x")) + 180), 0, 359)
    predecessor_counts = parents.count_predecessors(
        probes, REACH_KM, WEEK_MS, trigger_bin_index, _NUM_TRIGGER_BINS
    )
    return predecessor_counts.select(
        *_EVENT_COLUMNS,
        "copies",
        (lat_index * 360 + lon_index + _NUM_TRIGGER_BINS).alias("cell"),
        "bins",
        "counts",
    )


def _compute_exposure(
    parents: DataFrame, start: datetime, end: datetime, completeness: float
) -> np.ndarray:
    """Count parent events per magnitude and lag bin, weighted by the fraction of the lag bin within the period."""

    def elapsed_fraction(instant: datetime, low: float, high: float) -> Column:
        days = (F.unix_millis(F.lit(instant)) - F.col("timestamp")) / DAY_MS
        return clamp((days - low) / (high - low), 0.0, 1.0)

    lag_bins = pairwise(_LAG_EDGES_DAYS.tolist())
    lag_exposure = F.array(
        *(
            F.sum(elapsed_fraction(end, *edges) - elapsed_fraction(start, *edges))
            for edges in lag_bins
        )
    )
    exposure = np.zeros(_TRIGGER_BIN_SHAPE[:2])
    by_magnitude = parents.groupBy(_magnitude_bin(F.col("magnitude"), completeness))
    for magnitude_bin, totals in by_magnitude.agg(lag_exposure).collect():
        exposure[magnitude_bin] = totals
    return exposure


def _expectation_step(causes: DataFrame, rates: np.ndarray) -> np.ndarray:
    """Compute the expected number of events attributed to each cause, given the rate of each (the E-step)."""

    def sum_responsibilities(batches):
        totals = np.zeros(len(rates))
        for batch in batches:
            event_index, cause_index, count = decode_sparse_counts(batch)
            cell = batch["cell"].to_numpy()
            contribution = rates[cause_index] * count
            total_rate = rates[cell] + np.bincount(
                event_index, contribution, len(batch)
            )
            totals += np.bincount(
                cause_index, contribution / total_rate[event_index], len(rates)
            )
            totals += np.bincount(cell, rates[cell] / total_rate, len(rates))
        yield pa.record_batch(
            {"cause": np.flatnonzero(totals), "events": totals[totals != 0]}
        )

    partial_sums = causes.select("cell", "bins", "counts").mapInArrow(
        sum_responsibilities, "cause bigint, events double"
    )
    totals = (
        partial_sums.groupBy("cause").agg(F.sum("events").alias("events")).toArrow()
    )
    return np.bincount(
        totals["cause"].to_numpy(), totals["events"].to_numpy(), len(rates)
    )


def _score_events(causes: DataFrame, rates: np.ndarray) -> DataFrame:
    def sum_rates(batches):
        for batch in batches:
            event_index, cause_index, count = decode_sparse_counts(batch)
            triggered_rate = np.bincount(
                event_index, rates[cause_index] * count, len(batch)
            ).astype(float)
            scored = batch.select(list(_EVENT_COLUMNS))
            for name, rate in {
                "background": rates[batch["cell"].to_numpy()],
                "triggered": triggered_rate,
            }.items():
                scored = scored.append_column(
                    f"{name}_rate", rate * batch["copies"].to_numpy()
                )
            yield scored

    schema = f"{causes.select(*_EVENT_COLUMNS).schema.toDDL()}, background_rate double, triggered_rate double"
    probability = F.coalesce(
        F.try_divide(
            "triggered_rate", F.col("triggered_rate") + F.col("background_rate")
        ),
        F.lit(0.0),
    )
    return causes.mapInArrow(sum_rates, schema).withColumn(
        "aftershock_probability", probability
    )


def _maximization_step(
    triggered_counts: np.ndarray, exposure: np.ndarray, alpha: float
) -> TriggeringModel:
    """Grid-search the parameters that maximise the likelihood of the expected counts per bin (the M-step)."""
    d_squared, q = _fit_power_law(
        _DISTANCE_EDGES_KM**2,
        triggered_counts.sum(axis=(0, 1)),
        np.ones(_TRIGGER_BIN_SHAPE[2]),
    )
    lag_exposure = np.exp(alpha * _EXCESS_MAGNITUDES) @ exposure
    c_days, p = _fit_power_law(
        _LAG_EDGES_DAYS, triggered_counts.sum(axis=(0, 2)), lag_exposure
    )

    alphas = np.linspace(0, 3, 301)
    magnitude_counts = triggered_counts.sum(axis=(1, 2))
    magnitude_exposure = exposure @ _power_law_bin_probabilities(
        _LAG_EDGES_DAYS, c_days, p
    )
    weighted_exposure = (
        np.exp(np.outer(alphas, _EXCESS_MAGNITUDES)) @ magnitude_exposure
    )
    best_index = np.argmax(
        alphas * (magnitude_counts @ _EXCESS_MAGNITUDES)
        - triggered_counts.sum() * np.log(weighted_exposure)
    )
    return TriggeringModel(
        float(triggered_counts.sum() / weighted_exposure[best_index]),
        float(alphas[best_index]),
        c_days,
        p,
        math.sqrt(d_squared),
        q,
    )


def _fit_power_law(
    edges: np.ndarray, counts: np.ndarray, exposure: np.ndarray
) -> tuple[float, float]:
    """Return the maximum-likelihood offset and exponent, given the count and exposure of each bin."""
    grid = np.meshgrid(
        np.geomspace(edges[1] / 4, edges[-1] / 4, 120), np.arange(0.205, 4, 0.01)
    )
    offsets, exponents = (axis.reshape(-1, 1) for axis in grid)
    probabilities = _power_law_bin_probabilities(edges, offsets, exponents)
    best_index = np.argmax(
        np.log(probabilities) @ counts - counts.sum() * np.log(probabilities @ exposure)
    )
    return offsets[best_index].item(), exponents[best_index].item()


def _power_law_bin_probabilities(
    edges: np.ndarray, offset: np.ndarray | float, exponent: np.ndarray | float
) -> np.ndarray:
    """Return the probability of each bin under a density proportional to ``(x + offset) ** -exponent``."""
    mass = np.diff((edges + offset) ** (1 - exponent))
    return mass / mass.sum(axis=-1, keepdims=True)


def _magnitude_bin(magnitude: Column, completeness: float) -> Column:
    return clamp(
        F.floor((magnitude - completeness) / _MAGNITUDE_STEP),
        0,
        _TRIGGER_BIN_SHAPE[0] - 1,
    )


def _log2_bin(value: Column, edges: np.ndarray) -> Column:
    return clamp(F.ceil(F.log2(value / edges[1].item())), 0, len(edges) - 2)


def triggering_model_fit(
    spark: SparkSession, data_dir: str, completeness: float = COMPLETENESS_MAGNITUDE
) -> DataFrame:
    """Score every stored event's aftershock probability with a model fitted to the monitored period."""
    fit = fit_triggering_model(
        load(spark, data_dir, "earthquakes"), PERIOD_START, PERIOD_END, completeness
    )
    fit_summary = asdict(fit.triggering) | {"settled": fit.settled}
    return fit.events.withColumns(
        {name: F.lit(value) for name, value in fit_summary.items()}
    )
