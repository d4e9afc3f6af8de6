from datetime import UTC, datetime, timedelta, timezone
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hazeline.functions.numbers import round_binary, round_half_away, round_half_even
from hazeline.functions.sql_text import literal
from hazeline.functions.times import hour_number, hour_start, parse_iso_utc
from hazeline.operators import index
from hazeline.operators.cleaning import normalize_timestamps
from tests.awkward_data import EDGE_CASE_TIMESTAMPS
from tests.support import create_df

# PM2.5 input, then the expected AQI and category using closed breakpoint intervals,
# then the same pair using cascading thresholds (the `*_ladder` functions).
INDEX_CASES = [
    (0.0, 0.0, "Good", 0.0, "Good"),
    (0.3, 1.2, "Good", 1.3, "Good"),
    (2.7, 11.3, "Good", 11.3, "Good"),
    (12.0, 50.0, "Good", 50.0, "Good"),
    (12.1, 51.0, "Moderate", 51.0, "Moderate"),
    (35.4, 100.0, "Moderate", 100.0, "Moderate"),
    (55.4, 150.0, "Unhealthy for Sensitive", 150.0, "Unhealthy for Sensitive"),
    (100.0, 174.0, "Unhealthy", 174.0, "Unhealthy"),
    (150.4, 200.0, "Unhealthy", 200.0, "Unhealthy"),
    (250.4, 300.0, "Very Unhealthy", 300.0, "Very Unhealthy"),
    (500.4, 500.0, "Hazardous", 500.0, "Hazardous"),
    (inf, 500.0, "Hazardous", 500.0, "Hazardous"),
    (-6.0, 0.0, "Good", -25.0, "Good"),
    (12.05, 111.1, "Hazardous", 50.9, "Moderate"),
    (35.45, 129.8, "Hazardous", 100.9, "Unhealthy for Sensitive"),
    (55.45, 145.7, "Hazardous", 151.0, "Unhealthy"),
    (150.45, 221.3, "Hazardous", 201.0, "Very Unhealthy"),
    (250.45, 301.0, "Hazardous", 301.0, "Hazardous"),
    (nan, None, None, None, None),
    (None, None, None, None, None),
]


def evaluate_expression(spark, dtype, inputs, expression):
    rows = (
        create_df(spark, f"x {dtype}", [(value,) for value in inputs])
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


def test_aqi_at_breakpoints_in_gaps_and_out_of_range(spark):
    readings_df = create_df(spark, "pm25 double", [case[:1] for case in INDEX_CASES])
    interval_df = index.classify_pm25(index.with_aqi(readings_df))
    threshold_df = index.classify_pm25_ladder(index.with_aqi_ladder(readings_df))
    assert interval_df.select("aqi_value", "aqi_category").collect() == [
        c[1:3] for c in INDEX_CASES
    ]
    assert threshold_df.select("aqi_value", "aqi_category").collect() == [
        c[3:] for c in INDEX_CASES
    ]


def test_threshold_aqi_is_non_decreasing(spark):
    readings_df = spark.range(-500, 52_000).selectExpr("id / 100D AS pm25")
    aqi_values = [row.aqi_value for row in index.with_aqi_ladder(readings_df).collect()]
    assert aqi_values == sorted(aqi_values)


def test_severity_ranges_have_gaps_but_display_bands_are_contiguous(spark):
    aqi_df = create_df(
        spark, "aqi_value double", [(50.0,), (50.5,), (51.0,), (501.0,), (None,)]
    )
    rows = index.with_display_band(index.classify_aqi(aqi_df), "aqi_value").collect()
    assert [row.severity for row in rows] == [
        "GOOD",
        "HAZARDOUS",
        "MODERATE",
        "HAZARDOUS",
        None,
    ]
    assert [row.display_band for row in rows] == [1, 2, 2, 6, 0]


def test_round_binary_matches_python_round_near_ties(spark):
    ties = [(2 * tenth + 1) / 20 for tenth in range(-100, 5000)]
    assert evaluate_expression(spark, "double", ties, round_binary(col("x"))) == [
        round(x, 1) for x in ties
    ]


@given(st.lists(st.floats(-1e6, 1e6), min_size=1))
def test_round_binary_matches_python_round(spark, numbers):
    rounded = evaluate_expression(spark, "double", numbers, round_binary(col("x")))
    assert rounded == [round(x, 1) for x in numbers]


def test_decimal_rounding_tolerates_floating_point_error(spark):
    ties = [10.25, 10.35, 10.25 + 1e-12, 10.35 - 1e-12, -10.25]
    half_even = evaluate_expression(spark, "double", ties, round_half_even("x"))
    half_away = evaluate_expression(spark, "double", ties, round_half_away("x"))
    assert half_even == [10.2, 10.4, 10.2, 10.4, -10.2]
    assert half_away == [10.3, 10.4, 10.3, 10.4, -10.3]


@given(
    st.lists(st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30)), min_size=1),
    st.integers(-18 * 60, 18 * 60),
    st.sampled_from("T "),
)
def test_iso_timestamp_formats_round_trip(spark, timestamps, offset_minutes, separator):
    tz = timezone(timedelta(minutes=offset_minutes))
    texts = [
        *(ts.isoformat(separator) for ts in timestamps),
        *(f" {ts.isoformat(separator)}Z " for ts in timestamps),
        *(
            ts.replace(tzinfo=UTC).astimezone(tz).isoformat(separator)
            for ts in timestamps
        ),
    ]
    assert (
        evaluate_expression(spark, "string", texts, parse_iso_utc("x"))
        == timestamps * 3
    )


def test_invalid_timestamps_parse_to_null(spark):
    texts = EDGE_CASE_TIMESTAMPS + [
        f"2025-03-09T02:30:00{suffix}" for suffix in ("\n", "+05:60", "z", ".")
    ]
    parsed = [
        ts
        for ts in evaluate_expression(spark, "string", texts, parse_iso_utc("x"))
        if ts
    ]
    assert parsed == [datetime(2025, 3, 9, 20, 30, 0, 500_000)]


def test_normalizes_timezone_aware_timestamps_to_utc(spark):
    tz_aware_df = spark.sql(
        "SELECT TIMESTAMP_LTZ '2024-01-02 03:00:00+05:00' AS recorded_at"
    )
    assert normalize_timestamps(tz_aware_df).first()[0] == datetime(2024, 1, 1, 22)


def test_hour_truncation_ignores_session_dst_and_supports_pre_epoch_timestamps(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 59, 59)]
    hour_starts = evaluate_expression(
        spark, "timestamp_ntz", timestamps, hour_start(hour_number("x"))
    )
    assert hour_starts == [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]


@pytest.mark.parametrize(
    "value",
    [
        "O'Kor\\",
        "two\nlines",
        "${spark.app.name}",
        0.1,
        -inf,
        -7,
        datetime(2025, 3, 9, 2),
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
