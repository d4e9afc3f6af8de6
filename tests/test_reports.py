"""Tests for time series reports, using inputs with known expected results."""

import math

import pytest

from hazeline.analytics import daily, health, history, hourly
from tests.support import NOON, assert_same_rows, noon_plus, table, values


def create_hourly_series_df(spark, name, pm25_by_hour, **columns):
    rows = [
        {"recorded_at": noon_plus(hours=h), "pm25": pm25, **columns}
        for h, pm25 in pm25_by_hour
    ]
    return table(spark, name, rows)


def test_detects_resolved_and_ongoing_outages_longer_than_two_hours(spark):
    timestamps = [NOON, noon_plus(hours=2), noon_plus(hours=4, microseconds=1)]
    rows = [{"recorded_at": ts} for ts in timestamps]
    rows.append(
        {"sensor_id": "other", "recorded_at": noon_plus(hours=7, microseconds=1)}
    )
    assert set(
        values(health.sensor_outages(table(spark, "sensor_readings", rows)))
    ) == {
        ("s1", timestamps[1], timestamps[2], 7200.000001),
        ("s1", timestamps[2], None, 10800.0),
    }


def test_interpolates_only_gaps_up_to_three_hours(spark):
    silver_df = create_hourly_series_df(
        spark, "silver_history", [(0, 10.0), (4, 50.0), (9, 90.0)]
    )
    filled_df = hourly.sensor_hourly_filled(silver_df).filter("is_filled")
    assert values(filled_df, "hour_start", "pm25") == [
        (noon_plus(hours=h), 10.0 + 10 * h) for h in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    "earlier, latest, expected",
    [
        (40.0, 50.0, (50 + 0.8 * 40) / 1.8),
        (10.0, 100.0, (100 + 0.5 * 10) / 1.5),
        (0.0, 0.0, 0.0),
    ],
)
def test_nowcast_weights_latest_hour_more_as_variability_rises(
    spark, earlier, latest, expected
):
    silver_df = create_hourly_series_df(
        spark, "silver_history", [(-12, 300.0), (-1, earlier), (0, latest)]
    )
    assert values(hourly.city_nowcast(silver_df), "nowcast_pm25") == [
        pytest.approx(expected)
    ]


def test_daily_exceedances_use_hourly_means_and_require_minimum_coverage(spark):
    compliant_day_with_burst = [(hour, 30.0) for hour in range(-12, 6)] + [
        (-12, 90.0)
    ] * 50
    exceedance_day = [(hour, 36.0) for hour in range(12, 30)]
    incomplete_day = [(hour, 99.0) for hour in range(36, 53)]
    silver_df = create_hourly_series_df(
        spark,
        "silver_history",
        compliant_day_with_burst + exceedance_day + incomplete_day,
    )
    assert values(daily.city_limit_exceedances(silver_df)) == [
        ("Alba", 2, 1, 1, 36.0, 50.0)
    ]


def test_sensor_drift_controls_for_citywide_variation(spark):
    rows = [
        {
            "sensor_id": sensor_id,
            "recorded_at": noon_plus(hours=hour),
            "pm25": (50 + 30 * math.sin(hour / 9)) * growth ** (max(hour, 0) / 24),
        }
        for sensor_id, growth in [("creeping", 1.05), ("steady", 1.0), ("stable", 1.0)]
        for hour in [-220_000, *range(96), 90_000]
    ]
    rows += [
        {"sensor_id": "alone", "city": "Dara", "recorded_at": noon_plus(hours=n)}
        for n in range(96)
    ]
    rows += [
        {"sensor_id": "lost", "city": None},
        {"sensor_id": "late", "recorded_at": None},
    ]
    drift_df = health.sensor_drift(table(spark, "silver_history", rows))
    evaluated_df = drift_df.filter("not_judged IS NULL").drop(
        "city", "period_start", "not_judged"
    )
    expected = [
        ("creeping", 96, 5.0, 1.0),
        ("steady", 96, 0.0, None),
        ("stable", 96, 0.0, None),
    ]
    assert_same_rows(evaluated_df.collect(), expected)
    assert dict(
        values(drift_df.filter("drift_pct_per_day IS NULL"), "sensor_id", "not_judged")
    ) == {
        **dict.fromkeys(["creeping", "steady", "stable"], "too few hours"),
        "alone": "too few other sensors",
        "lost": "no city",
        "late": "no time",
    }


def test_station_reverting_to_previous_name_creates_new_version(spark):
    snapshots = [
        {},
        {},
        {"station_name": None},
        {"latitude": math.nan},
        {"latitude": None},
        {},
    ]
    rows = [
        {"ingested_at": noon_plus(hours=n), **row} for n, row in enumerate(snapshots)
    ]
    versions_df = history.station_history(table(spark, "station_readings", rows))
    assert values(
        versions_df, "version_no", "valid_to", "change_type", "row_count"
    ) == [
        (1, noon_plus(hours=2), "first", 2),
        (2, noon_plus(hours=3), "renamed", 1),
        (3, noon_plus(hours=5), "both", 2),
        (4, None, "moved", 1),
    ]
