"""Tests for cleaning and aggregation rules, using inputs small enough to verify by hand."""

from datetime import date
from math import inf, nan

import pytest

from hazeline.analytics import monitoring
from hazeline.analytics.spikes import flag_spikes
from hazeline.operators import enrich, gold, selection, silver
from hazeline.sources.inputs import read_input
from tests.awkward_data import CITIES
from tests.support import NOON, assert_same_rows, noon_plus, create_df, table, values


@pytest.fixture
def cities(spark):
    return table(spark, "city_centroids", CITIES)


def test_validation_uses_inclusive_bounds_and_rejects_missing_values(spark):
    rows = [
        {"pm25": 500.0},
        {"pm25": 500.1},
        {"co2_ppm": 400.0},
        {"co2_ppm": 399.9},
        {"co2_ppm": None},
        {"humidity_pct": nan},
        {"aqi_value": nan},
        {"pm10": None},
    ]
    valid_df = silver.valid_sensor_readings(table(spark, "sensor_readings", rows))
    assert values(valid_df, "reading_id") == [1, 3, 8]


def test_invalid_duplicate_does_not_supersede_valid_reading(spark, cities):
    bronze_df = table(
        spark, "sensor_readings", [{"pm25": 10.0}, {"pm25": 20.0}, {"pm25": 600.0}]
    )
    assert values(silver.sensor_silver(bronze_df, cities), "pm25", "aqi_value") == [
        (20.0, 42.0)
    ]
    assert values(
        silver.sensor_rejects(bronze_df), "reading_id", "reason", "kept_reading_id"
    ) == [
        (1, "superseded", 2),
        (3, "pm25_range", None),
    ]


def test_rule_sets_deduplicate_differently(spark, cities):
    bronze_df = table(
        spark, "sensor_readings", [{"ingested_at": noon_plus(hours=1)}, {"pm25": 12.05}]
    )
    columns = ("pm25", "aqi_category", "latitude")
    assert values(silver.sensor_silver(bronze_df, cities), *columns) == [
        (12.05, "Hazardous", 28.5)
    ]
    assert values(
        silver.sensor_silver(bronze_df, cities, "ladder"), "aqi_category"
    ) == ["Moderate"]
    assert values(silver.sensor_silver_warehouse(bronze_df), *columns) == [
        (10.0, "Good", None)
    ]


def test_both_rule_sets_pivot_station_rows(spark, cities):
    pm10_row = {"pollutant_type": "pm10", "pollutant_value": 40.0}
    rows = [
        {"pollutant_value": 10.0},
        {"pollutant_value": 20.0},
        {"pollutant_value": 0.0},
        pm10_row,
        {**pm10_row, "recorded_at": noon_plus(hours=1)},
        {"station_name": None, "recorded_at": noon_plus(hours=2)},
    ]
    bronze_df = table(spark, "station_readings", rows)
    columns = ("recorded_at", "pm25", "pm10", "health_risk")
    assert set(values(silver.station_silver(bronze_df, cities), *columns)) == {
        (NOON, 15.0, 40.0, "LOW"),
        (noon_plus(hours=1), None, 40.0, None),
    }
    assert set(values(silver.station_silver_warehouse(bronze_df), *columns)) == {
        (NOON, 15.0, 40.0, "LOW"),
        (noon_plus(hours=2), 10.0, None, "LOW"),
    }


def test_nearest_city_breaks_ties_by_list_order_and_requires_finite_coordinates(
    spark, cities
):
    positions = [
        ("28.0", "69.25"),
        ("31", "73"),
        ("0", "0"),
        (None, "70"),
        ("north", "70"),
    ]
    stations_df = create_df(
        spark, "latitude string, longitude string", [*positions, (str(inf), "70")]
    )
    nearest = [
        row.nearest_city
        for row in enrich.with_nearest_city(stations_df, cities).collect()
    ]
    assert nearest == ["Brück", "Dara", "Brück", None, None, None]


def test_cleaning_does_not_depend_on_partitioning(spark, awkward_dir, cities):
    feeds = [
        read_input(spark, awkward_dir, f"{kind}_readings")
        for kind in ("sensor", "station")
    ]
    repartitioned_feeds = [feed.repartition(7) for feed in feeds]
    assert_same_rows(
        silver.build_silver(*repartitioned_feeds, cities, NOON).collect(),
        silver.build_silver(*feeds, cities, NOON).collect(),
    )


def test_dedupe_reloaded_rows_is_idempotent(spark, awkward_dir):
    deduped_df = silver.dedupe_reloaded_rows(
        read_input(spark, awkward_dir, "silver_history")
    )
    assert set(values(silver.dedupe_reloaded_rows(deduped_df), "copies")) == {1}


def test_gold_variants_round_and_count_differently(spark):
    rows = [
        {"aqi_value": 10.25, "health_risk": "MEDIUM"},
        {"aqi_value": 10.25, "health_risk": "LOW"},
        {"aqi_value": nan},
        {"aqi_value": None, "city": None},
    ]
    silver_df = table(spark, "silver_history", rows)
    columns = ("city", "avg_aqi", "max_aqi", "dominant_risk", "reading_count")
    assert values(gold.city_daily(silver_df), *columns) == [
        ("Alba", 10.2, 10.2, "LOW", 3)
    ]
    assert values(gold.city_daily_live(silver_df), *columns) == [
        ("Alba", 10.25, 10.25, "LOW", 2)
    ]
    assert set(values(gold.city_daily_warehouse(silver_df), *columns)) == {
        ("Alba", 10.3, 10.25, "LOW", 3),
        (None, None, None, None, 1),
    }


def test_time_window_bounds_are_inclusive(spark):
    timestamps = [noon_plus(hours=-1, microseconds=-1), noon_plus(hours=-1), NOON, None]
    silver_df = table(
        spark, "silver_history", [{"recorded_at": ts} for ts in timestamps]
    )
    assert values(selection.trailing_window(silver_df, 1), "clean_id") == [2, 3]
    assert values(
        selection.recent_days(silver_df, 1, noon_plus(hours=23)), "clean_id"
    ) == [2, 3]
    assert selection.recent_days(silver_df, None).count() == 4


@pytest.mark.parametrize(
    "choice, kept", [(None, [1, 2]), ([], [1, 2, 3]), (["Dara"], [2])]
)
def test_select_cities(spark, choice, kept):
    silver_df = table(
        spark, "silver_history", [{"city": city} for city in ("Alba", "Dara", None)]
    )
    assert values(selection.select_cities(silver_df, choice), "clean_id") == kept


def test_spikes_require_sensor_id_and_at_least_twice_a_positive_median(spark):
    series = {"a": [10, 10, 10, 20], "b": [0, 0, 50], None: [1, 1, 9]}
    rows = [
        {"sensor_id": sensor, "pm25": pm25}
        for sensor in series
        for pm25 in series[sensor]
    ]
    spikes_df = flag_spikes(table(spark, "silver_history", rows)).filter("is_anomaly")
    assert values(spikes_df, "sensor_id", "pm25") == [("a", 20.0)]


def test_city_mean_weights_days_equally(spark):
    rows = [{"aqi_value": 100.0}] + [
        {"aqi_value": 200.0, "recorded_at": noon_plus(days=1)}
    ] * 9
    daily_df = gold.city_daily(table(spark, "silver_history", rows))
    assert values(daily_df, "report_date") == [date(2025, 3, 10), date(2025, 3, 11)]
    assert values(monitoring.worst_city(daily_df)) == [("Alba", 150.0)]


def test_monitoring_views_are_sorted(spark, awkward_dir):
    silver_df = read_input(spark, awkward_dir, "silver_history")
    city_names = [row.city for row in monitoring.distinct_cities(silver_df).collect()]
    timestamps = [
        row.recorded_at for row in monitoring.sensor_trend(silver_df).collect()
    ]
    assert city_names == sorted(set(city_names)) and len(city_names) > 5
    assert timestamps == sorted(timestamps) and len(timestamps) > 5
