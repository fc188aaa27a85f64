"""Test that the models beat their baselines on holdout data, avoid data leakage, and handle invalid input."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import DAY_MS, HOUR_MS, NAN, NOW, NOW_MS, make_event, make_df
from tests.comparison import distances_km, run_sql, to_unit_vectors
from tremorline.operators import event_groups
from tremorline.plans.models import scoring
from tremorline.plans.models.forecast import activity_forecast, forecast_event_counts
from tremorline.plans.models.outliers import rank_solution_outliers, solution_outliers
from tremorline.plans.models.triggering import (
    TriggeringModel,
    fit_triggering_model,
    triggering_model_fit,
)
from tremorline.sources.datasets import LAST_WEEK_START, PERIOD_END, PERIOD_START, load

SCORED_EVENTS_SQL = "FROM {{stored_rows}} WHERE created_at >= TIMESTAMP '2024-01-24'"


def test_blasts_score_above_earthquakes(spark, sample_dir):
    scores = scoring.blast_classifier(spark, sample_dir).dropna().toPandas()
    blast_scores, quake_scores = (
        scores.blast_probability[scores.is_blast == label].to_numpy()
        for label in (True, False)
    )
    assert (blast_scores[:, None] > quake_scores).mean() >= 0.9


def test_intensity_model_beats_training_mean_baseline(spark, sample_dir):
    train_df = load(spark, sample_dir, "earthquakes").where(
        F.col("created_at") < LAST_WEEK_START
    )
    mean_cdi = train_df.where("cdi BETWEEN 1 AND 10").agg(F.avg("cdi")).first()[0]
    scored = scoring.felt_intensity_model(spark, sample_dir).dropna().toPandas()
    assert np.linalg.norm(scored.cdi - scored.predicted_cdi) <= 0.6 * np.linalg.norm(
        scored.cdi - mean_cdi
    )


def test_revision_model_beats_first_report_baseline(spark, sample_dir):
    scored = scoring.magnitude_revision_model(spark, sample_dir).dropna().toPandas()
    mae = (
        scored[["predicted_magnitude", "first_magnitude"]]
        .sub(scored.reviewed_magnitude, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_magnitude <= 0.85 * mae.first_magnitude


def test_forecast_is_high_in_cells_with_observed_events(spark, sample_dir):
    cells = activity_forecast(spark, sample_dir).toPandas()
    assert 0.5 <= cells.expected.sum() / cells.observed.sum() <= 2
    assert (
        np.average(
            np.log(cells.expected / cells.expected.mean()), weights=cells.observed
        )
        >= 3
    )


def test_models_learn_synthetic_relationships_despite_invalid_rows(spark):
    rng, rows = np.random.default_rng(0), []
    for i in range(600):
        is_blast = i % 4 == 0
        magnitude = rng.uniform(2, 6)
        depth, hour = (
            (rng.uniform(0, 2), rng.uniform(11, 15))
            if is_blast
            else rng.uniform(0, [60, 24])
        )
        labels = {
            "event_type": "quarry blast" if is_blast else "earthquake",
            "cdi": 4 + magnitude - np.log(depth + 10),
        }
        features = {
            "magnitude": magnitude,
            "depth": depth,
            "timestamp": int(hour * HOUR_MS),
        }
        if i % 25 == 0:
            features[rng.choice(["magnitude", "depth", "longitude"])] = rng.choice(
                [None, NAN, 9999.0]
            )
        rows.append(
            make_event(
                str(i),
                **features,
                **labels,
                created_at=PERIOD_START if i < 400 else NOW,
            )
        )
    events_df = make_df(spark, "earthquakes", rows)

    blasts = scoring.score_blasts(events_df, LAST_WEEK_START).toPandas()
    assert (
        len(blasts) == 200
        and ((blasts.blast_probability > 0.5) == blasts.is_blast).mean() >= 0.95
    )
    intensities = scoring.predict_intensity(events_df, LAST_WEEK_START).toPandas()
    assert intensities.predicted_cdi.tolist() == pytest.approx(
        intensities.cdi.tolist(), abs=0.1
    )


def test_revision_model_corrects_bias_for_known_networks_only(spark):
    reports = []
    for net, bias in [("high", -0.4), (None, 0.3)] * 20:
        train_fields = {
            "id": f"past{len(reports)}",
            "net": net,
            "kafka_timestamp": PERIOD_START,
        }
        revisions = [
            ("reviewed", 9.0),
            ("automatic", 3.0),
            ("reviewed", NAN),
            ("reviewed", 3.0 + bias),
            ("reviewed", 0.0),
        ]
        reports += [
            make_event(**train_fields, status=status, magnitude=magnitude)
            for status, magnitude in revisions
        ]
    reports += [
        make_event(str(net), net=net, status="automatic", magnitude=5.0)
        for net in ("high", None, "new")
    ]
    arrivals_df = make_df(
        spark,
        "quake_arrivals",
        [{**row, "arrival_id": n} for n, row in enumerate(reports)] * 2,
    )
    predicted_df = scoring.predict_reviews(arrivals_df, LAST_WEEK_START).select(
        "id", "predicted_magnitude"
    )
    assert dict(predicted_df.collect()) == pytest.approx(
        {"high": 4.6, "None": 5.3, "new": 5.0}, abs=0.03
    )


def test_every_holdout_row_gets_a_valid_score(spark, any_dir):
    blasts = scoring.blast_classifier(spark, any_dir).toPandas()
    assert sorted(blasts.id) == sorted(
        run_sql(f"SELECT id {SCORED_EVENTS_SQL}", any_dir)["id"].to_pylist()
    )
    assert blasts.blast_probability.between(0, 1).all()

    intensities = scoring.felt_intensity_model(spark, any_dir).toPandas()
    valid_events = run_sql(
        f"SELECT id {SCORED_EVENTS_SQL} AND magnitude BETWEEN -2 AND 10 AND depth BETWEEN -10 AND 800",
        any_dir,
    )
    assert sorted(intensities.id) == sorted(valid_events["id"].to_pylist())
    assert intensities.predicted_cdi.between(1, 10).all()

    cells = activity_forecast(spark, any_dir).toPandas()
    assert len(cells.groupby(["cell_lon", "cell_lat"])) == len(cells) == 64_800
    assert cells.expected.between(0, math.inf, inclusive="neither").all()


def test_reviews_are_paired_with_the_first_automatic_report(spark, any_dir):
    expected = run_sql(
        """WITH usable AS (FROM {{arrival_rows}} WHERE id <> '' AND magnitude BETWEEN -2 AND 10),
           firsts AS (SELECT DISTINCT ON (id) * FROM usable WHERE status = 'automatic' ORDER BY arrival_id)
           SELECT id, magnitude, (SELECT arg_min(u.magnitude, u.arrival_id) FROM usable AS u
                                  WHERE u.id = f.id AND u.status = 'reviewed' AND u.arrival_id > f.arrival_id) AS review
           FROM firsts AS f WHERE kafka_timestamp >= TIMESTAMP '2024-01-24' ORDER BY id""",
        any_dir,
    )
    rows = sorted(scoring.magnitude_revision_model(spark, any_dir).collect())
    assert [row[:3] for row in rows] == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    assert all(math.isfinite(row.predicted_magnitude) for row in rows)


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir):
    def collect_predictions(model, df):
        scored_df = model(df, LAST_WEEK_START)
        return dict(scored_df.select("id", scored_df.columns[-1]).collect())

    events_df = load(spark, sample_dir, "earthquakes")
    arrivals_df = load(spark, sample_dir, "quake_arrivals")
    is_holdout = F.col("created_at") >= LAST_WEEK_START
    is_holdout_review = (F.col("kafka_timestamp") >= LAST_WEEK_START) & (
        F.col("status") == "reviewed"
    )
    for model, df, label_col, new_label in [
        (
            scoring.score_blasts,
            events_df,
            "event_type",
            F.when(is_holdout, "quarry blast"),
        ),
        (scoring.predict_intensity, events_df, "cdi", F.when(is_holdout, 9.0)),
        (
            scoring.predict_reviews,
            arrivals_df,
            "magnitude",
            F.when(is_holdout_review, F.col("magnitude") / 2),
        ),
    ]:
        relabelled_df = df.withColumn(label_col, new_label.otherwise(F.col(label_col)))
        assert collect_predictions(model, relabelled_df) == pytest.approx(
            collect_predictions(model, df)
        )


def test_forecast_ignores_events_ingested_after_the_cutoff(spark):
    event_time_ms = NOW_MS - 10 * DAY_MS
    known_event = make_event(
        "known",
        timestamp=event_time_ms,
        longitude=180.0,
        latitude=90.0,
        created_at=NOW - timedelta(days=10),
    )
    events_df = make_df(
        spark, "earthquakes", [known_event, make_event("late", timestamp=event_time_ms)]
    )
    forecast_df = forecast_event_counts(
        events_df, PERIOD_START, LAST_WEEK_START, PERIOD_END
    )
    expected = forecast_df.toPandas().set_index(["cell_lon", "cell_lat"]).expected
    assert expected.sum() == pytest.approx(7 / 23)
    assert (
        expected.idxmax() == (179, 89)
        and expected[-180, 89] > expected[10, 20] == expected.min()
    )


@pytest.mark.parametrize(
    ("only_type", "probability"),
    [("earthquake", 0.0), ("quarry blast", 1.0), (None, 0.5)],
)
def test_classifier_handles_single_class_or_unlabelled_training_data(
    spark, only_type, probability
):
    rows = [
        make_event("old", event_type=only_type, created_at=PERIOD_START),
        make_event("new", depth=None),
    ]
    assert (
        scoring.score_blasts(
            make_df(spark, "earthquakes", rows), LAST_WEEK_START
        ).first()[2]
        == probability
    )


def test_outliers_are_scored_per_network(spark):
    rng = np.random.default_rng(0)

    def make_solution(event_id, net, depth, **overrides):
        defaults = {
            "nst": int(rng.integers(15, 25)),
            "gap": rng.normal(90, 10),
            "rms": rng.normal(0.2, 0.02),
        }
        return make_event(
            event_id,
            net=net,
            depth=depth,
            **{"status": "automatic", **defaults, **overrides},
        )

    rows = [make_solution(f"crust{i}", "crust", rng.normal(8, 1)) for i in range(100)]
    rows += [make_solution(f"slab{i}", "slab", rng.normal(500, 40)) for i in range(100)]
    rows += [
        make_solution("too deep", "crust", 500.0),
        make_solution("misfit", "slab", 500.0, rms=4.0, nst=None),
    ]
    rows += [
        make_solution("checked", "crust", 700.0, status="reviewed"),
        make_event("blank", depth=None, status="automatic"),
    ]
    ranked = sorted(
        rank_solution_outliers(make_df(spark, "earthquakes", rows)).collect()
    )
    assert {(row.id, row.main_cause) for row in ranked[:2]} == {
        ("too deep", "depth"),
        ("misfit", "rms"),
    }
    assert (len(ranked), ranked[-1].id, ranked[-1].score) == (203, "blank", None)


def test_every_automatic_solution_is_ranked_by_score(spark, any_dir):
    ranked = solution_outliers(spark, any_dir).orderBy("rank").toPandas()
    automatic = run_sql(
        "SELECT id FROM earthquakes WHERE lower(status) = 'automatic'", any_dir
    )
    assert ranked["rank"].tolist() == list(range(1, len(automatic) + 1))
    assert ranked.score.dropna().is_monotonic_decreasing


def simulate_catalogue(
    model: TriggeringModel, days: int, num_background_events: int
) -> list[dict]:
    """Generate a synthetic catalogue from the model. The IDs of triggered events start with "after"."""
    rng = np.random.default_rng(1)

    def sample_power_law(offset, exponent, limit):
        low = offset ** (1 - exponent)
        high = (limit + offset) ** (1 - exponent)
        return (low + rng.random() * (high - low)) ** (1 / (1 - exponent)) - offset

    pending = [
        ("back", rng.uniform(0, days), *rng.uniform(0, 5, size=2))
        for _ in range(num_background_events)
    ]
    rows = []
    while pending:
        id_prefix, day, longitude, latitude = pending.pop()
        excess_magnitude = min(rng.exponential(1 / math.log(10)), 4)
        fields = {
            "magnitude": 2 + excess_magnitude,
            "longitude": longitude,
            "latitude": latitude,
        }
        rows.append(
            make_event(
                f"{id_prefix}{len(rows)}",
                timestamp=NOW_MS + int((day - days) * DAY_MS),
                **fields,
            )
        )
        for _ in range(
            rng.poisson(model.productivity * math.exp(model.alpha * excess_magnitude))
            if day < days
            else 0
        ):
            distance_deg = (
                math.sqrt(sample_power_law(model.d_km**2, model.q, 100**2)) / 111.2
            )
            bearing = rng.uniform(0, math.tau)
            aftershock_day = day + sample_power_law(model.c_days, model.p, 7)
            lon_offset = distance_deg * math.cos(bearing)
            lat_offset = distance_deg * math.sin(bearing)
            pending.append(
                ("after", aftershock_day, longitude + lon_offset, latitude + lat_offset)
            )
    return rows


def test_triggering_fit_recovers_true_parameters(spark):
    true_model = TriggeringModel(
        productivity=0.22, alpha=1.5, c_days=0.03, p=1.3, d_km=1.5, q=1.9
    )
    fit = fit_triggering_model(
        make_df(spark, "earthquakes", simulate_catalogue(true_model, 100, 3_000)),
        NOW - timedelta(days=100),
        NOW,
    )
    for name, tolerance in {
        "productivity": 0.2,
        "alpha": 0.1,
        "c_days": 0.4,
        "p": 0.1,
        "d_km": 0.2,
        "q": 0.1,
    }.items():
        assert getattr(fit.triggering, name) == pytest.approx(
            getattr(true_model, name), rel=tolerance
        ), name
    events = fit.events.toPandas()
    assert (
        (events.aftershock_probability > 0.5) == events.id.str.startswith("after")
    ).mean() >= 0.95


@pytest.mark.parametrize("fan_out", [3, 16])
def test_triggered_rates_match_brute_force_pairwise_sum(spark, monkeypatch, fan_out):
    monkeypatch.setattr(event_groups, "FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    swarm = {
        "timestamp": NOW_MS
        - rng.integers(1, 5, 500) * 7 * DAY_MS // 2
        + rng.integers(0, DAY_MS // 4, 500),
        "magnitude": rng.uniform(1.7, 3, 500),
        "longitude": rng.integers(0, 3, 500) * 0.45 + rng.normal(0, 0.01, 500),
        "latitude": rng.normal(0, 0.01, 500),
    }
    rows = [
        make_event(
            f"{n:03}", **{name: values[n].item() for name, values in swarm.items()}
        )
        for n in range(500)
    ]
    fit = fit_triggering_model(
        make_df(spark, "earthquakes", rows), PERIOD_START, PERIOD_END, max_passes=1
    )
    rates = fit.triggering.bin_rates().reshape(17, 14, 9)
    points = to_unit_vectors(swarm)
    for row, point in zip(fit.events.orderBy("id").collect(), points, strict=True):
        lag_days = (row.timestamp - swarm["timestamp"]) / DAY_MS
        chord_km = 6371 * np.linalg.norm(points - point, axis=1)
        is_parent = (
            (lag_days > 0)
            & (lag_days <= 7)
            & (distances_km(points, point) <= 100)
            & (swarm["magnitude"] >= 2)
        )
        lag_bin = np.searchsorted(7 * 2.0 ** np.arange(-13, 1), lag_days[is_parent])
        distance_bin = np.searchsorted(
            100 * 2.0 ** np.arange(-8, 1), chord_km[is_parent]
        )
        magnitude_bin = (2 * (swarm["magnitude"][is_parent] - 2)).astype(int)
        assert row.triggered_rate == pytest.approx(
            rates[magnitude_bin, lag_bin, distance_bin].sum()
        )
    assert not fit.settled


def test_isolated_events_are_all_background(spark):
    rows = [make_event("a"), make_event("b", longitude=-100.0)]
    fit = fit_triggering_model(
        make_df(spark, "earthquakes", rows), PERIOD_START, PERIOD_END
    )
    assert [row.aftershock_probability for row in fit.events.collect()] == [0, 0]
