"""Journal definitions for the streaming Silver and Gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hazeline.operators.cleaning import dedupe_keep_last
from hazeline.operators.silver import (
    PARTICULATE_TOTALS,
    SENSOR_KEY,
    sum_particulate_totals,
    with_aqi_from_totals,
)
from hazeline.schemas import (
    CITY_DAY_SCHEMA,
    CLEAN_READING_SCHEMA,
    STATION_SCHEMA,
    STATION_SOURCE,
)
from hazeline.sources.journal import BATCH_NO_SCHEMA, JournalSpec
from hazeline.sources.tables import PartitionSpec, TableSpec

BY_DAY = PartitionSpec("report_date", "date", "CAST(recorded_at AS DATE)")
BY_YEAR = PartitionSpec("report_year", "int", "year(report_date)")

PROCESSED_READING_SCHEMA = {**CLEAN_READING_SCHEMA, "processed_at": "timestamp_ntz"}


def _merge_station_totals(rows: DataFrame) -> DataFrame:
    group_keys = [
        *(name for name in STATION_SCHEMA if name != "city"),
        "locality",
        "recorded_at",
    ]
    latest_aggs = expr("max_by(city, processed_at) AS city"), expr(
        "max(processed_at) processed_at"
    )
    constant_cols = {
        "source": lit(STATION_SOURCE),
        "sensor_id": lit(None),
        "co2_ppm": lit(None),
    }
    return with_aqi_from_totals(
        sum_particulate_totals(rows, group_keys, *latest_aggs)
    ).withColumns(constant_cols)


def _latest_daily_rows(rows: DataFrame) -> DataFrame:
    rank_sql = (
        "rank() OVER (PARTITION BY report_date ORDER BY batch_no DESC) AS version"
    )
    return rows.selectExpr("*", rank_sql).filter("version = 1")


LIVE_SENSOR_SILVER = JournalSpec(
    TableSpec(
        "clean",
        "sensor_readings_live",
        {"reading_id": "bigint", **PROCESSED_READING_SCHEMA},
        BY_DAY,
    ),
    merge=lambda readings: dedupe_keep_last(readings, SENSOR_KEY),
)

# Station rows also store their grouping keys and running totals, so later values can be merged in.
LIVE_STATION_SILVER = JournalSpec(
    TableSpec(
        "clean",
        "station_readings_live",
        {
            **PROCESSED_READING_SCHEMA,
            **STATION_SCHEMA,
            "locality": "string",
            **PARTICULATE_TOTALS,
        },
        BY_DAY,
    ),
    merge=_merge_station_totals,
)

# A batch overwrites whole days. Each day has a null-city sentinel row so it can also be emptied.
LIVE_GOLD = JournalSpec(
    TableSpec(
        "analytics", "city_daily_live", {**CITY_DAY_SCHEMA, **BATCH_NO_SCHEMA}, BY_YEAR
    ),
    merge=_latest_daily_rows,
    show=lambda rows: rows.filter("city IS NOT NULL").select(*CITY_DAY_SCHEMA),
)
