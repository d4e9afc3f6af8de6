from math import inf, nan

from pyspark.sql import functions as F

from hazeline.functions.numbers import round_half_away
from hazeline.jobs.restatement import restate_aqi
from hazeline.jobs.silver import copy_into_silver
from hazeline.sources.lake import SILVER
from tests.support import noon_plus, counting_rows, create_df, table, values


def test_restate_aqi_avoids_shuffling_readings_and_writes_one_file_per_day(spark, lake):
    rows = [{"recorded_at": noon_plus(days=n % 3), "pm25": 9.1} for n in range(900)]
    copy_into_silver(lake, table(spark, "silver_history", rows))
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with counting_rows(spark) as row_counts:
        restate_aqi(lake)
    assert row_counts["shuffled"] < len(rows) / 10
    assert values(lake.read(SILVER), "clean_id", "aqi_value") == [
        (n, 51.0) for n in range(1, 901)
    ]
    assert len(lake.read(SILVER).inputFiles()) == 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_round_half_away_matches_decimal_rounding_near_ties(spark):
    offsets = (
        0,
        1e-13,
        -1e-13,
        4e-7,
        -4e-7,
        -4.99e-7,
        -5e-7,
        -5.01e-7,
        -6e-7,
        0.03,
        -0.03,
    )
    numbers = [
        (2 * n + 1) / 20 + offset for n in range(-300, 5000) for offset in offsets
    ]
    numbers += [
        0.0,
        -0.0,
        -1e-9,
        999_999.95,
        1e6,
        1e15 + 0.25,
        -1e308,
        inf,
        -inf,
        nan,
        None,
    ]
    rounded_df = create_df(spark, "x double", [(x,) for x in numbers]).select(
        round_half_away("x"), F.round(F.round("x", 6), 1)
    )
    assert [row for row in rounded_df.collect() if repr(row[0]) != repr(row[1])] == []
