"""Models trained on earlier events to score later ones. Training excludes all data from the split time onward."""

import math
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorline.functions.events import has_valid_depth, has_valid_magnitude
from tremorline.functions.geo import has_valid_position
from tremorline.functions.numbers import clamp, in_range
from tremorline.functions.time import DAY_MS, has_event_time
from tremorline.operators.joins import lookup_join
from tremorline.operators.reviews import pair_first_reports_with_reviews
from tremorline.session import materialize
from tremorline.sources.datasets import LAST_WEEK_START, load

INTENSITY_RANGE = (1.0, 10.0)
# Magnitude corrections from reviews are clipped to this absolute value.
_MAX_MAGNITUDE_CORRECTION = 1.5
# Shrinkage pseudo-count: with this many reviews, a network's mean correction gets half the weight.
_PRIOR_REVIEWS = 1.0


def score_blasts(events: DataFrame, split_time: datetime) -> DataFrame:
    """Predict the probability that each event stored at or after ``split_time`` is a quarry blast.

    Blasts are shallow, small and occur during working hours, so the logistic regression uses depth,
    magnitude and local solar time as features. The probability is 0.5 if there is no training data.
    """
    is_blast = F.when(
        F.col("event_type").isin("quarry blast", "earthquake"),
        F.col("event_type") == "quarry blast",
    )
    depth = F.when(has_valid_depth(), F.col("depth"))
    magnitude = F.when(has_valid_magnitude(), F.col("magnitude"))
    day_fraction = (
        F.pmod("timestamp", F.lit(DAY_MS)) / DAY_MS + F.col("longitude") / 360
    )
    solar_angle = F.when(
        has_event_time() & has_valid_position(), day_fraction * math.tau
    )
    features = [
        *(F.tanh(depth / scale_km) for scale_km in (1, 3, 30)),
        *(magnitude, magnitude * magnitude),
        *(
            trig_fn(solar_angle * harmonic)
            for harmonic in (1, 2)
            for trig_fn in (F.sin, F.cos)
        ),
        *(value.isNull().cast("double") for value in (depth, magnitude, solar_angle)),
    ]
    estimator = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=15, tol=1e-4
    )
    log_odds = _fit_linear_model(
        estimator,
        events.filter(F.col("created_at") < split_time),
        features,
        is_blast,
        F.lit(0.0),
    )
    return events.filter(F.col("created_at") >= split_time).select(
        "id",
        is_blast.alias("is_blast"),
        (1 / (1 + F.exp(-log_odds))).alias("blast_probability"),
    )


def predict_intensity(events: DataFrame, split_time: datetime) -> DataFrame:
    """Predict felt intensity for events with a valid magnitude and depth stored at or after ``split_time``.

    As in standard intensity prediction equations, the model is linear in magnitude and in the
    logarithm of the distance from the source, which equals the depth at the epicentre.
    """
    magnitude = F.col("magnitude")
    depth = F.greatest("depth", F.lit(0.0))
    features = [
        magnitude,
        F.greatest(2 - magnitude, F.lit(0.0)),
        F.ln(depth + 10),
        F.ln(F.hypot(depth, 10.0)),
        depth,
    ]
    reported_cdi = F.when(in_range("cdi", *INTENSITY_RANGE), F.col("cdi"))
    valid_events = events.filter(has_valid_magnitude() & has_valid_depth())
    estimator = LinearRegression(solver="normal", regParam=0.001)
    intensity = _fit_linear_model(
        estimator,
        valid_events.filter(F.col("created_at") < split_time),
        features,
        reported_cdi,
        magnitude,
    )
    return valid_events.filter(F.col("created_at") >= split_time).select(
        "id",
        reported_cdi.alias("cdi"),
        clamp(intensity, *INTENSITY_RANGE).alias("predicted_cdi"),
    )


def predict_reviews(arrivals: DataFrame, split_time: datetime) -> DataFrame:
    """Predict the reviewed magnitude of each event first reported at or after ``split_time``.

    Each network's automatic magnitudes have a systematic bias. It is estimated as the mean of the
    network's past corrections, shrunk toward zero when the network has few reviews.
    """
    pairs = materialize(pair_first_reports_with_reviews(arrivals))
    train_pairs = pairs.filter(
        (F.col("first.kafka_timestamp") < split_time)
        & (F.col("review.kafka_timestamp") < split_time)
    )
    correction = clamp(
        F.col("review.magnitude") - F.col("first.magnitude"),
        -_MAX_MAGNITUDE_CORRECTION,
        _MAX_MAGNITUDE_CORRECTION,
    )
    biases = train_pairs.groupBy("first.net").agg(
        (F.sum(correction) / (F.count("*") + _PRIOR_REVIEWS)).alias("bias")
    )
    test_pairs = pairs.filter(F.col("first.kafka_timestamp") >= split_time).withColumn(
        "net", F.col("first.net")
    )
    return lookup_join(test_pairs, biases, ["net"], "left").select(
        "id",
        F.col("first.magnitude").alias("first_magnitude"),
        F.col("review.magnitude").alias("reviewed_magnitude"),
        (F.col("first.magnitude") + F.coalesce("bias", F.lit(0.0))).alias(
            "predicted_magnitude"
        ),
    )


def _fit_linear_model(
    estimator: Estimator,
    df: DataFrame,
    features: list[Column],
    label: Column,
    fallback: Column,
) -> Column:
    """Fit a linear model to the labelled rows and return it as a column expression, so scoring runs during the scan.

    Null features are imputed with zero. Returns ``fallback`` if there are no labelled rows.
    """
    imputed_features = [F.coalesce(feature, F.lit(0.0)) for feature in features]
    train_df = df.filter(label.isNotNull()).select(
        array_to_vector(F.array(*imputed_features)).alias("features"),
        label.cast("double").alias("label"),
    )
    if train_df.isEmpty():
        return fallback
    model = estimator.fit(train_df)
    terms = (
        value * weight
        for value, weight in zip(
            imputed_features, model.coefficients.toArray().tolist(), strict=True
        )
    )
    return sum(terms, F.lit(model.intercept))


def blast_classifier(
    spark: SparkSession, data_dir: str, split_time: datetime = LAST_WEEK_START
) -> DataFrame:
    """Train a classifier to distinguish quarry blasts from earthquakes and score the last week's events."""
    return score_blasts(load(spark, data_dir, "earthquakes"), split_time)


def felt_intensity_model(
    spark: SparkSession, data_dir: str, split_time: datetime = LAST_WEEK_START
) -> DataFrame:
    """Train a felt-intensity regression model and score the last week's events."""
    return predict_intensity(load(spark, data_dir, "earthquakes"), split_time)


def magnitude_revision_model(
    spark: SparkSession, data_dir: str, split_time: datetime = LAST_WEEK_START
) -> DataFrame:
    """Estimate each network's magnitude bias and predict reviewed magnitudes for the last week's automatic reports."""
    return predict_reviews(load(spark, data_dir, "quake_arrivals"), split_time)
