"""Outlier detection that ranks automatic solutions for review against their network and magnitude class."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import network_key
from tremorline.functions.numbers import finite_or_null
from tremorline.operators.enrich import classify
from tremorline.operators.joins import lookup_join
from tremorline.operators.ordered import assign_row_numbers
from tremorline.sources.datasets import load

# Scale of each measure's asinh transform, which is roughly linear below this value and logarithmic above it.
MEASURE_SCALES = {"depth": 5.0, "nst": 1.0, "gap": 30.0, "rms": 0.05}
MIN_PEER_COUNT = 30
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the deviation, so that near-constant peer groups do not inflate z-scores.
_MIN_DEVIATION = 0.1


def rank_solution_outliers(events: DataFrame) -> DataFrame:
    """Return every automatic solution with its outlier ``score``, ``rank`` (highest score first) and main cause.

    Each measure gets a robust z-score, such as ``depth_z``, against all events of the same network
    and magnitude class, falling back to the class alone when there are too few peers. The score is
    the root mean square of the non-null z-scores, and ``main_cause`` is the measure with the largest
    absolute z-score.
    """
    classified = classify(events, unknown="Unknown").withColumn("net", network_key())
    solutions = classified.filter(F.lower("status") == "automatic").select(
        "id", "net", "magnitude", "magnitude_category", *MEASURE_SCALES
    )
    with_stats = solutions
    for name, group_key in {
        "own": ["net", "magnitude_category"],
        "all": ["magnitude_category"],
    }.items():
        peer_stats = classified.groupBy(*group_key).agg(
            F.struct(*map(_robust_stats, MEASURE_SCALES)).alias(name)
        )
        with_stats = lookup_join(with_stats, peer_stats, group_key, "left")
    with_z_scores = with_stats.select(
        *solutions.columns,
        *(_z_score(name).alias(f"{name}_z") for name in MEASURE_SCALES),
    )

    abs_z_scores = {name: F.abs(f"{name}_z") for name in MEASURE_SCALES}
    sum_of_squares = sum(
        F.coalesce(abs_z * abs_z, F.lit(0.0)) for abs_z in abs_z_scores.values()
    )
    non_null_count = sum(
        abs_z.isNotNull().cast("int") for abs_z in abs_z_scores.values()
    )
    max_abs_z = F.greatest(*abs_z_scores.values())
    scored = with_z_scores.withColumns(
        {
            "score": F.sqrt(F.try_divide(sum_of_squares, non_null_count)),
            "main_cause": F.coalesce(
                *(
                    F.when(abs_z == max_abs_z, name)
                    for name, abs_z in abs_z_scores.items()
                )
            ),
        }
    )
    ranked, _ = assign_row_numbers(
        scored, [F.desc_nulls_last("score"), F.asc("id")], "rank"
    )
    return ranked.select((F.col("rank") + 1).alias("rank"), *scored.columns)


def _asinh_scale(measure: str) -> Column:
    return F.asinh(finite_or_null(F.col(measure) / MEASURE_SCALES[measure]))


def _robust_stats(measure: str) -> Column:
    quartiles = F.percentile_approx(_asinh_scale(measure), [0.25, 0.5, 0.75])
    return F.struct(
        F.count(_asinh_scale(measure)).alias("peers"),
        quartiles[1].alias("median"),
        F.greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_DEVIATION)
        ).alias("deviation"),
    ).alias(measure)


def _z_score(measure: str) -> Column:
    network_stats = F.col("own")[measure]
    baseline = F.when(
        network_stats["peers"] >= MIN_PEER_COUNT, network_stats
    ).otherwise(F.col("all")[measure])
    return (_asinh_scale(measure) - baseline["median"]) / baseline["deviation"]


def solution_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored automatic solutions by priority for analyst review."""
    return rank_solution_outliers(load(spark, data_dir, "earthquakes"))
