"""Tests for the physical plan properties needed to scale to a large cluster."""

import re

import pytest
from pyspark.sql.functions import avg, expr

from hazeline.analytics.spikes import flag_spikes
from hazeline.operators.joins import lookup_join
from hazeline.operators.selection import recent_days
from hazeline.plans.catalogue import PLANS
from hazeline.sources.lake import SILVER
from tests.support import noon_plus, settings, table

# Queries whose main work is a single lazy plan, which can be inspected without executing it.
SINGLE_PLANS = """
    approx_active_sensors approx_city_percentiles approx_ingest_lag aqi_by_band aqi_grid
    chosen_cities_kpis city_current_advisory city_daily_live daily_worst_sensors fetch_audit
    latest_readings registry_reconciliation risk_rollup rule_set_disagreements run_audit
    sensor_calibration sensor_hourly_filled sensor_outages sensor_rolling_day sensor_silver
    sensor_station_asof sensor_trend spike_flags stale_stations station_directory station_silver
    stuck_sensor_runs trailing_spikes unhealthy_day_streaks weather_correlation zone_hour_profile
""".split()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster scale by disabling auto-broadcast and lowering the AQE size thresholds."""
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="64",
        adaptive_forceOptimizeSkewedJoin="false",
        adaptive_advisoryPartitionSizeInBytes="8k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="8k",
    ):
        yield


@pytest.fixture
def hot_readings(spark):
    """Return skewed readings in which one sensor accounts for a third of the rows."""
    return spark.range(0, 60_000, numPartitions=12).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hub', string(id % 2000)) AS sensor_id",
        "20 + sin(id) AS pm25",
    )


@pytest.mark.parametrize("name", SINGLE_PLANS)
def test_no_cross_join_python_worker_or_global_window(spark, sample_dir, name):
    plan = physical_plan(PLANS[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("sensor_silver", "LessThanOrEqual(co2_ppm,2000.0)", "temperature_c"),
        ("station_silver", "In(pollutant_type, [pm10,pm25])", "unit"),
    ],
)
def test_silver_pushes_down_filters_and_shuffles_once(
    spark, sample_dir, name, pushed, unread
):
    with settings(spark, maxMetadataStringLength="2000"):
        plan = physical_plan(PLANS[name](spark, sample_dir))
    assert pushed in plan and unread not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_filter_recent_days_prunes_silver_partitions(spark, lake):
    rows = [{"recorded_at": noon_plus(days=-days_ago)} for days_ago in range(5)]
    lake.table(SILVER).append(table(spark, "silver_history", rows))
    assert len(recent_days(lake.read(SILVER), 1, noon_plus()).inputFiles()) == 2


def test_lookup_join_handles_skew_between_aggregations_on_join_key(
    as_on_a_cluster, hot_readings
):
    means_df = hot_readings.groupBy("sensor_id").agg(avg("pm25").alias("mean"))
    joined_df = lookup_join(hot_readings, means_df, ["sensor_id"])
    above_mean_df = joined_df.groupBy("sensor_id").agg(expr("count_if(pm25 > mean)"))
    assert len(above_mean_df.collect()) == 2001
    assert "skew=true" in physical_plan(above_mean_df)


def test_flag_spikes_handles_skew_in_median_join(as_on_a_cluster, hot_readings):
    flagged_df = flag_spikes(hot_readings)
    assert len(flagged_df.collect()) == 60_000
    assert "skew=true" in physical_plan(flagged_df)
