"""Tests on small inputs with hand-calculated expected results."""

import json
from datetime import date

import pytest

from hazeline.plans.catalogue import PLANS
from hazeline.schemas import STATION_SOURCE
from tests.support import NOON, assert_same_rows, noon_plus, values, write_inputs

DAY = date(2025, 3, 10)


@pytest.fixture
def result(spark, tmp_path):
    def run_plan(name, *options, **tables):
        return PLANS[name](spark, write_inputs(tmp_path, **tables), *options)

    return run_plan


def test_aqi_grid_weights_points_by_inverse_squared_distance(result):
    # Distances from the cell centre (latitude 0.05) are 0.1, 0.2 and 0.3: weights 100, 25 and 0.
    points = [(0.15, 80.0), (0.15, 120.0), (0.25, 200.0), (0.35, 500.0)]
    station = {"source": STATION_SOURCE, "longitude": 0.05}
    rows = [
        station | {"latitude": latitude, "aqi_value": aqi} for latitude, aqi in points
    ]
    cell_df = result("aqi_grid", silver_history=rows).filter(
        "cell_y = 0 AND cell_x = 0"
    )
    assert_same_rows(cell_df.collect(), [(DAY, 0, 0, 2, 120.0)])


def test_calibration_fits_linear_regression_to_noisy_readings(result):
    # Station values are 2x + 5 with residuals of +/-1, so they exceed the sensor by 14, 16, 24 and 26.
    rows = []
    for hour, (sensor_pm25, station_pm25) in enumerate(
        [(10, 24), (10, 26), (20, 44), (20, 46)] * 6
    ):
        rows.append({"recorded_at": noon_plus(hours=hour), "pm25": float(sensor_pm25)})
        rows.append(rows[-1] | {"source": STATION_SOURCE, "pm25": float(station_pm25)})
    calibration_df = result("sensor_calibration", silver_history=rows)
    assert_same_rows(
        calibration_df.collect(), [("Alba", "s1", 24, 2.0, 5.0, 1.0, 426**0.5)]
    )


def test_correlation_requires_three_pairs_and_nonzero_variance(result):
    readings = [(1.0, 1.0, 20.0), (2.0, 3.0, 25.0), (3.0, 2.0, None)]
    rows = [
        {
            "recorded_at": noon_plus(hours=pm25),
            "pm25": pm25,
            "wind_speed_kmh": wind,
            "temperature_c": temperature,
        }
        for pm25, wind, temperature in readings
    ]
    correlation_df = result("weather_correlation", sensor_readings=rows).drop(
        "sensor_id"
    )
    expected = [
        ("wind_speed_kmh", 3, 0.5),
        ("humidity_pct", 3, None),
        ("temperature_c", 2, None),
    ]
    assert_same_rows(correlation_df.collect(), expected)


def test_risk_rollup_computes_dominant_risk_per_grouping_level(result):
    risks = {
        "Alba": ["LOW", "LOW", "HIGH", None],
        "Dara": ["HIGH", "HIGH", "CRITICAL", "CRITICAL"],
    }
    rows = [
        {"city": city, "health_risk": risk} for city in risks for risk in risks[city]
    ]
    alba = (4, 2, 0, 1, 0, 1, 0.0, "LOW")
    dara = (4, 0, 0, 2, 2, 0, 50.0, "CRITICAL")
    grand_total = (8, 2, 0, 3, 2, 1, 25.0, "HIGH")
    assert set(values(result("risk_rollup", silver_history=rows))) == {
        ("city_day", "Alba", DAY, *alba),
        ("city_day", "Dara", DAY, *dara),
        ("city", "Alba", None, *alba),
        ("city", "Dara", None, *dara),
        ("day", None, DAY, *grand_total),
        ("all", None, None, *grand_total),
    }


def test_station_is_stale_after_more_than_two_days(result):
    readings = [
        (1, NOON),
        (1, NOON),
        (2, noon_plus(days=-2)),
        (3, noon_plus(days=-2, seconds=-1)),
        (4, None),
    ]
    rows = [
        {"location_id": location_id, "recorded_at": ts} for location_id, ts in readings
    ]
    staleness_df = result("stale_stations", station_readings=rows).drop(
        "station_name", "last_recorded_at"
    )
    assert values(staleness_df) == [
        (1, 2, 1, 0, False),
        (2, 1, 1, 2, False),
        (3, 1, 1, 2, True),
        (4, 1, 0, None, True),
    ]


def test_rolling_24h_mean_weights_hours_equally_and_requires_18_hours(result):
    # Seventeen hourly means of 5 and one of 23 average to 6, the midpoint of the first AQI band.
    readings = [(hour, 5.0) for hour in range(17)] + [(23, 20.0), (23, 26.0), (25, 5.0)]
    rows = [
        {"recorded_at": noon_plus(hours=hour), "pm25": pm25} for hour, pm25 in readings
    ]
    last_three = (
        result("sensor_rolling_day", silver_history=rows).orderBy("hour_start").tail(3)
    )
    assert [row[1:] for row in last_three] == [
        (noon_plus(hours=16), 5.0, 17, None, None, None),
        (noon_plus(hours=23), 23.0, 18, 6.0, 25.0, "Good"),
        (noon_plus(hours=25), 5.0, 17, None, None, None),
    ]


def test_fetch_audit_reconciles_counts_from_station_list_to_bronze(result):
    stations = [
        {"id": 7, "sensors": [{"id": 1, "parameter": {"name": "pm25"}}]},
        {"name": "No id"},
    ]
    body = json.dumps(
        {"results": [{"sensorsId": 1, "value": 3}, {"sensorsId": 2, "value": 4}]}
    )
    response = {"request_path": "/locations/7/latest", "body": body}
    audit_df = result(
        "fetch_audit",
        station_pages=[{"body": json.dumps({"results": stations})}, {"body": "{}"}],
        station_responses=[
            response,
            response | {"http_status": 429},
            response | {"body": "{}"},
        ],
    )
    assert values(audit_df) == [(1, True, 2, 3, 1, 2, 1), (2, False, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    "lookup, between", [("closed", "Hazardous"), ("ladder", "Moderate")]
)
def test_category_for_aqi_between_bands_depends_on_lookup_mode(result, lookup, between):
    rows = [{"aqi_value": 50.0}, {"aqi_value": 50.5}]
    labelled_df = result("labels_by_reported_aqi", lookup, sensor_readings=rows)
    assert values(labelled_df, "reading_id", "aqi_category") == [
        (1, "Good"),
        (2, between),
    ]
