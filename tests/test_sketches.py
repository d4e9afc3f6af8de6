"""Tests that approximate aggregates stay within their stated error bounds."""

import math

import pytest

from hazeline.plans import load_reference_sql, quality, reports
from tests.support import connect_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length):
    rows_by_key = {tuple(row[:key_length]): row[key_length:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def pair_estimates_with_exact(estimates_df, data_dir, query, key_length):
    """Return an (estimated values, exact values) pair for each key."""
    exact = index_by_key(connect_duckdb(data_dir).sql(query).fetchall(), key_length)
    estimated = index_by_key(estimates_df.collect(), key_length)
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def assert_within_rank_error(estimate, sorted_values, quantile, rank_error):
    size = len(sorted_values)
    low = math.floor((quantile - rank_error) * size)
    high = math.ceil((quantile + rank_error) * size) + 1
    assert (
        sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, size) - 1]
    )


def test_spike_baseline(spark, data_dir):
    query = load_reference_sql("exact/sensor_pm25_values")
    estimates_df = reports.approx_spike_baseline(spark, data_dir)
    for (count, median, spike_count), (sorted_values,) in pair_estimates_with_exact(
        estimates_df, data_dir, query, 1
    ):
        assert count == len(sorted_values)
        assert_within_rank_error(median, sorted_values, 0.5, 0.01)
        assert spike_count == sum(0 < 2 * median <= pm25 for pm25 in sorted_values)


def test_city_percentiles(spark, data_dir):
    query = load_reference_sql("exact/city_pm25_values")
    estimates_df = reports.approx_city_percentiles(spark, data_dir)
    for (count, *percentiles), (sorted_values,) in pair_estimates_with_exact(
        estimates_df, data_dir, query, 2
    ):
        assert count == len(sorted_values) and percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, (0.5, 0.95, 0.98), strict=True):
            assert_within_rank_error(estimate, sorted_values, quantile, 0.005)


def test_ingest_lag(spark, data_dir):
    query = load_reference_sql("exact/ingest_lags")
    estimates_df = quality.approx_ingest_lag(spark, data_dir)
    for (count, late_count, p50, p99), (sorted_lags,) in pair_estimates_with_exact(
        estimates_df, data_dir, query, 2
    ):
        assert (count, late_count) == (
            len(sorted_lags),
            sum(lag > 86_400 for lag in sorted_lags),
        )
        assert_within_rank_error(p50, sorted_lags, 0.5, 0.002)
        assert_within_rank_error(p99, sorted_lags, 0.99, 0.002)


def test_active_sensors(spark, data_dir):
    query = load_reference_sql("exact/active_sensors")
    estimates_df = quality.approx_active_sensors(spark, data_dir)
    for (count, *estimated), (expected_count, *exact) in pair_estimates_with_exact(
        estimates_df, data_dir, query, 3
    ):
        assert count == expected_count and min(estimated) >= 1
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)
