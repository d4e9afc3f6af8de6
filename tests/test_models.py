"""Model tests using closed-form solutions, holdout accuracy and injected faults."""

import math
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, log, lower, trim, when

from hazeline.models import gain
from hazeline.models.faults import sensor_fault_scores
from hazeline.models.forecast import city_pm25_forecast
from hazeline.models.particulates import pm25_from_pm10
from hazeline.models.profiles import sensor_profile_clusters
from hazeline.models.zones import zone_classifier
from hazeline.plans import learning, load_reference_sql
from hazeline.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    noon_plus,
    connect_duckdb,
    table,
    values,
    write_inputs,
)


def load_positive_readings(data_dir):
    relation = connect_duckdb(data_dir).sql(
        load_reference_sql("exact/positive_sensor_readings")
    )
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def collect_to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def scale_pm25_since(silver_df, start_time, factor):
    should_scale = expr(f"recorded_at >= TIMESTAMP_NTZ '{start_time}' AND pm25 <= 500")
    return silver_df.withColumn(
        "pm25", col("pm25") * when(should_scale, factor).otherwise(1)
    )


@pytest.fixture
def relay_dir(tmp_path):
    """Write readings for staggered sensors, each overlapping in time only with adjacent ones."""
    rows = [
        {
            "sensor_id": f"s{n}",
            "recorded_at": noon_plus(hours=hour),
            "pm25": (20.0 + hour) * 1.2**n,
        }
        for n in range(8)
        for hour in range(10 * n, 10 * n + 20)
    ]
    isolated_row = {"sensor_id": "loner", "recorded_at": noon_plus(days=-9)}
    return write_inputs(tmp_path, silver_history=[*rows, isolated_row])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "relay_dir"])
def test_gains_match_direct_least_squares_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    effect_cols = ["sensor_id", "hour_start"]
    expected = []
    for city, readings in load_positive_readings(data_dir).groupby("city"):
        log_means = np.log(readings.groupby(effect_cols).pm25.mean()).reset_index(
            name="y"
        )
        sensors, hours = (
            pd.get_dummies(log_means[name], dtype=float) for name in effect_cols
        )
        n_sensors = sensors.shape[1]
        design = np.vstack(
            [np.hstack([sensors, hours]), np.eye(n_sensors, n_sensors + hours.shape[1])]
        )
        solution, *_ = np.linalg.lstsq(
            design, np.append(log_means.y, np.zeros(n_sensors))
        )
        for name, log_gain in zip(sensors, solution):
            expected.append((city, name, int(sensors[name].sum()), float(log_gain)))
    gains_df = learning.sensor_relative_gain(spark, data_dir).withColumn(
        "gain", log("gain")
    )
    assert_same_rows(gains_df.collect(), expected, tolerance=5e-4)


def test_pm25_from_pm10_beats_median_baseline_without_target_leakage(spark, large_dir):
    silver_df = read_input(spark, large_dir, "silver_history")
    split = datetime(2025, 3, 2)
    estimates_df = pm25_from_pm10(silver_df, split)
    holdout = collect_to_pandas(estimates_df).dropna()
    mae = (holdout.estimated_pm25 - holdout.pm25).abs().mean()
    assert (
        len(holdout) > 1000
        and mae < 0.6 * (holdout.pm25.median() - holdout.pm25).abs().mean()
    )

    perturbed_df = pm25_from_pm10(scale_pm25_since(silver_df, split, 0.5), split)
    assert_same_rows(
        perturbed_df.drop("pm25").collect(), estimates_df.drop("pm25").collect()
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_pm25_from_pm10_estimates_all_eligible_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = load_reference_sql("exact/pm10_rows_to_estimate")
    rows = learning.pm25_from_pm10(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], connect_duckdb(data_dir).sql(query).fetchall()
    )
    assert all(0 <= row.estimated_pm25 < math.inf for row in rows)
    untrained_df = learning.pm25_from_pm10(spark, data_dir, datetime(1900, 1, 1))
    assert set(values(untrained_df, "estimated_pm25")) <= {None}


def test_forecast_beats_persistence_baseline_without_lookahead(spark, large_dir):
    silver_df, cities_df = (
        read_input(spark, large_dir, n) for n in ("silver_history", "city_centroids")
    )
    split = datetime(2025, 3, 1)
    perturbed_from = datetime(2025, 3, 2, 7)
    forecasts_df = city_pm25_forecast(silver_df, cities_df, split)
    holdout = collect_to_pandas(forecasts_df)
    mae = (
        holdout[["forecast_pm25", "previous_pm25"]]
        .sub(holdout.actual_pm25, axis=0)
        .abs()
        .mean()
    )
    assert len(holdout) > 1000 and mae.forecast_pm25 < mae.previous_pm25

    perturbed_df = city_pm25_forecast(
        scale_pm25_since(silver_df, perturbed_from, 0.5), cities_df, split
    )
    cutoff_filter = f"hour_start <= TIMESTAMP_NTZ '{perturbed_from}'"
    assert_same_rows(
        perturbed_df.where(cutoff_filter).drop("actual_pm25").collect(),
        forecasts_df.where(cutoff_filter).drop("actual_pm25").collect(),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_forecast_covers_every_hour_with_previous_hour_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = load_reference_sql("exact/hours_to_forecast")
    rows = learning.city_pm25_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], connect_duckdb(data_dir).sql(query).fetchall()
    )
    assert all(0 <= row.forecast_pm25 <= 500 for row in rows)


@pytest.mark.parametrize("training_hours", [0, 1, 2])
def test_forecast_handles_little_or_no_training_data(spark, training_hours):
    rows = [
        {"recorded_at": noon_plus(hours=hour), "pm25": 10.0 + hour} for hour in range(6)
    ]
    silver_df = table(spark, "silver_history", rows)
    cities_df = table(spark, "city_centroids", [{"city": "Alba"}])
    holdout = collect_to_pandas(
        city_pm25_forecast(silver_df, cities_df, noon_plus(hours=training_hours + 1))
    )
    assert (
        len(holdout) == 5 - training_hours
        and holdout.forecast_pm25.between(5, 30).all()
    )
    assert training_hours or holdout.forecast_pm25.equals(holdout.previous_pm25)


def test_zone_classifier_accuracy_on_holdout_days(spark, large_dir):
    holdout = collect_to_pandas(learning.zone_classifier(spark, large_dir))
    assert holdout.registered_zone.isna().any() and holdout.predicted_zone.notna().all()
    labelled = holdout.dropna()
    assert (
        len(labelled) > 500
        and (labelled.predicted_zone == labelled.registered_zone).mean() > 0.85
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_zone_classifier_covers_every_complete_holdout_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    full_days = (
        connect_duckdb(data_dir)
        .sql(load_reference_sql("exact/full_sensor_days"))
        .fetchall()
    )
    split = date(2025, 3, 2)
    rows = learning.zone_classifier(spark, data_dir, split).collect()
    assert_same_rows(
        [row[:4] for row in rows], [day for day in full_days if day[1] >= split]
    )
    assert {row.predicted_zone for row in rows} <= {"park", "traffic"}


@pytest.mark.parametrize("train_before, zones", [(10, [None, None]), (11, ["park"])])
def test_zone_classifier_handles_zero_or_one_training_example(
    spark, train_before, zones
):
    rows = [
        {"recorded_at": noon_plus(days=day, minutes=minute)}
        for day in (0, 1)
        for minute in range(12)
    ]
    registry_df = table(
        spark, "sensor_registry", [{"sensor_id": "s1", "zone_type": "park"}]
    )
    bronze_df = table(spark, "sensor_readings", rows)
    predictions_df = zone_classifier(
        bronze_df, registry_df, date(2025, 3, train_before)
    )
    assert values(predictions_df, "predicted_zone") == zones


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_profiles_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = load_positive_readings(data_dir)
    hourly_means = readings.pivot_table("pm25", "sensor_id", "hour").dropna()
    profiles = hourly_means.div(hourly_means.mean(axis=1), axis=0)
    clusters_df = learning.sensor_profile_clusters(spark, data_dir)
    actual = collect_to_pandas(clusters_df).set_index("sensor_id").sort_index()
    assert dict(actual.reading_count) == dict(
        readings.sensor_id.value_counts()[profiles.index]
    )

    centroids = profiles.groupby(actual.cluster_id).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert set(centroids.index) <= {0, 1, 2, 3}
    assert actual.distance.values == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert (actual.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("hours, expected", [(23, []), (24, [("s1", 24, 0, 0.0)])])
def test_profile_requires_all_24_hours(spark, hours, expected):
    silver_df = table(
        spark,
        "silver_history",
        [{"recorded_at": noon_plus(hours=n)} for n in range(hours)],
    )
    assert values(sensor_profile_clusters(silver_df)) == expected


def test_distinguishes_injected_faults_from_pollution_events(spark):
    rng = random.Random(3)
    anomalies = {
        "device_fault": [
            {"pm25": 5},
            {"pm10": 0.2},
            {"temperature_c": 1.8},
            {"humidity_pct": 9},
        ],
        "local_event": [{"pm25": 4, "pm10": 4}, {"pm25": 4, "pm10": 4, "co2_ppm": 1.6}],
    }
    rows, labels = [], []
    for hour in range(120):
        cycle = 1 + 0.2 * math.sin(hour * math.tau / 24)
        for sensor in range(8):
            pm25 = (20 + 5 * sensor) * cycle * rng.lognormvariate(0, 0.1)
            baseline = {
                "pm25": pm25,
                "pm10": 1.4 * pm25,
                "co2_ppm": 600,
                "temperature_c": 25 * cycle,
            }
            baseline |= {"humidity_pct": 50 / cycle, "wind_speed_kmh": 10}
            label = rng.choices(["normal", *anomalies], [94, 3, 3])[0]
            factors = rng.choice(anomalies.get(label, [{}]))
            if hour in (50, 51):
                label, factors = "city_event", {"pm25": 4, "pm10": 4}
            measures = {
                name: level * factors.get(name, 1) * rng.lognormvariate(0, 0.03)
                for name, level in baseline.items()
            }
            if sensor == 0 and 80 <= hour < 90:
                label = "device_fault"
                measures = measures | {"pm25": 20.0, "pm10": 28.0}
            rows.append(
                {
                    "sensor_id": f"s{sensor}",
                    "recorded_at": noon_plus(hours=hour),
                    **measures,
                }
            )
            labels.append(label)
    bronze_df = table(spark, "sensor_readings", rows)
    registry_df = table(spark, "sensor_registry", [])
    scores_df = sensor_fault_scores(bronze_df, registry_df)
    verdicts = [verdict for _, verdict in values(scores_df, "reading_id", "verdict")]
    confusion_matrix = Counter(zip(labels, verdicts, strict=True))
    for label, label_count in Counter(labels).items():
        assert confusion_matrix[label, label] >= 0.95 * label_count, label


def test_peers_include_all_other_sensors_in_city_regardless_of_id(spark):
    rows = [
        {
            "sensor_id": f"s{n}",
            "recorded_at": noon_plus(hours=hour),
            "pm25": pm25,
            "pm10": 1.5 * pm25,
        }
        for n in range(40)
        for hour in range(12)
        for pm25 in [(20.0 + hour % 3) * (5 if hour == 6 else 1)]
    ]
    rows[0]["pm25"] = rows[1]["humidity_pct"] = None
    bronze_df = table(spark, "sensor_readings", rows)
    registry_df = table(spark, "sensor_registry", [])
    scores = sensor_fault_scores(bronze_df, registry_df).collect()
    assert {row.peer_count for row in scores} == {39}
    expected_counts = {"city_event": 40, "no_pm25": 1, "device_fault": 1, "normal": 438}
    assert Counter(row.verdict for row in scores) == expected_counts


def test_ignores_recurring_daily_peak_but_flags_off_peak_spike(spark):
    rng, rows = random.Random(5), []
    for hour in range(24 * 20):
        for sensor in range(4):
            is_elevated = sensor == 0 and (hour % 24 == 8 or hour == 50)
            pm_value = (75 if is_elevated else 30) * rng.uniform(0.85, 1.15)
            reading = {
                "recorded_at": noon_plus(hours=hour),
                "pm25": pm_value,
                "pm10": pm_value,
            }
            rows.append({"sensor_id": f"s{sensor}", **reading})
    bronze_df = table(spark, "sensor_readings", rows)
    registry_df = table(spark, "sensor_registry", [])
    anomalies_df = sensor_fault_scores(bronze_df, registry_df).where(
        "verdict <> 'normal'"
    )
    assert values(anomalies_df, "recorded_at", "verdict") == [
        (noon_plus(hours=50), "local_event")
    ]


def test_gain_solver_raises_when_convergence_stalls(spark, monkeypatch):
    monkeypatch.setattr(gain, "_PATIENCE", 2)
    silver_df = table(spark, "silver_history", [{}, {"sensor_id": "s2"}])
    with pytest.raises(ArithmeticError, match="stalled"):
        gain.sensor_relative_gain(silver_df, tolerance=-1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_eligible_reading_has_finite_fault_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = load_reference_sql("exact/readings_to_score")
    is_negative = dict(connect_duckdb(data_dir).sql(query).fetchall())
    rows = learning.sensor_fault_scores(spark, data_dir).collect()
    assert sorted(row.reading_id for row in rows) == sorted(is_negative)
    for row in rows:
        assert 0 <= row.fault_score < math.inf and 0 <= row.event_score < math.inf
        assert (row.verdict in ("device_fault", "no_pm25")) == (row.suspect is not None)
        assert row.suspect == "pm25" or not is_negative[row.reading_id]


def test_verdict_precision_and_recall_against_technician_reviews(spark, large_dir):
    reviews_df = spark.read.parquet(f"{large_dir}/reading_reviews.parquet")
    joined_df = learning.sensor_fault_scores(spark, large_dir).join(
        reviews_df, "reading_id"
    )
    rows = collect_to_pandas(
        joined_df.select(lower(trim("finding")).alias("finding"), "verdict")
    )
    pred_fault = rows.verdict.isin(["device_fault", "no_pm25"])
    true_fault = rows.finding == "device_fault"
    assert pred_fault[true_fault].mean() >= 0.9 and true_fault[pred_fault].mean() >= 0.9
    pred_event = rows.verdict.str.endswith("_event")
    true_event = rows.finding == "pollution_event"
    assert (
        pred_event[true_event].mean() >= 0.75 and true_event[pred_event].mean() >= 0.9
    )
