"""Reports by city and UTC day that supplement the Gold aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    desc,
    expr,
    row_number,
    when,
)

from hazeline.analytics.hourly import hourly_means
from hazeline.functions.aqi import HEALTH_RISKS
from hazeline.functions.numbers import round_float_noise, percent
from hazeline.functions.times import hour_start
from hazeline.operators.cleaning import require_columns
from hazeline.operators.gold import (
    CITY_DAY_KEY,
    daily_mean_aqi,
    dated_city_rows,
    dominant_risk,
)
from hazeline.operators.selection import select_cities, sensor_rows

GRAINS = {
    "city_day": CITY_DAY_KEY,
    "city": ("city",),
    "day": ("report_date",),
    "all": (),
}


def expand_to_grains(city_days: DataFrame, *grains: str) -> DataFrame:
    """Explode each city-day row into one row per `grain`, setting rolled-up keys to null."""

    def build_grain_sql(grain: str) -> str:
        keys = (
            f"{key if key in GRAINS[grain] else 'NULL'} AS {key}"
            for key in CITY_DAY_KEY
        )
        return f"struct('{grain}' AS grain, {', '.join(keys)})"

    value_cols = (name for name in city_days.columns if name not in CITY_DAY_KEY)
    return city_days.selectExpr(
        f"inline(array({', '.join(map(build_grain_sql, grains))}))", *value_cols
    )


def daily_worst_sensors(silver: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` sensors by mean AQI for each city and day."""
    rank_window = Window.partitionBy(*CITY_DAY_KEY).orderBy(
        desc("mean_aqi"), "sensor_id"
    )
    return (
        dated_city_rows(require_columns(sensor_rows(silver), ["aqi_value"]))
        .groupBy(*CITY_DAY_KEY, "sensor_id")
        .agg(
            round_float_noise(avg("aqi_value")).alias("mean_aqi"),
            count("*").alias("reading_count"),
        )
        # Spark also applies this limit within each partition before the shuffle.
        .withColumn("sensor_rank", row_number().over(rank_window))
        .filter(col("sensor_rank") <= n)
        .select(*CITY_DAY_KEY, "sensor_rank", "sensor_id", "mean_aqi", "reading_count")
    )


def risk_rollup(silver: DataFrame) -> DataFrame:
    """Return the health risk distribution per city and day, with city, day and grand totals."""
    risk_counts = dated_city_rows(silver).groupBy(*CITY_DAY_KEY, "health_risk").count()
    group_keys = ["grain", *CITY_DAY_KEY]
    rolled_up = expand_to_grains(risk_counts, *GRAINS).groupBy(
        *group_keys, "health_risk"
    )
    risk_cols = {risk: f"{risk.lower()}_rows" for risk in HEALTH_RISKS}
    distribution = dominant_risk(
        rolled_up.agg(F.sum("count").alias("rows")),
        group_keys,
        F.sum("rows").alias("reading_count"),
        *(
            expr(f"sum(IF(health_risk = '{risk}', rows, 0)) AS {name}")
            for risk, name in risk_cols.items()
        ),
    )
    return distribution.select(
        *group_keys,
        "reading_count",
        *risk_cols.values(),
        expr(" - ".join(["reading_count", *risk_cols.values()])).alias("unrated_rows"),
        percent("critical_rows", "reading_count").alias("critical_pct"),
        "dominant_risk",
    )


def city_limit_exceedances(
    silver: DataFrame, limit: float = 35, min_hours: int = 18
) -> DataFrame:
    """Count the days on which each city exceeded a 24-hour PM2.5 `limit`.

    The limit is in micrograms per cubic metre and defaults to the US EPA standard. As in compliance
    reports, the daily value is the mean of the hourly means, so a burst of readings does not skew
    it. Only days with at least `min_hours` hourly means are evaluated.
    """
    valid_day_pm25 = when(col("hours") >= min_hours, col("pm25"))
    return (
        hourly_means(select_cities(silver), "city")
        .groupBy("city", hour_start("hour").cast("date"))
        .agg(round_float_noise(avg("pm25")).alias("pm25"), count("*").alias("hours"))
        .groupBy("city")
        .agg(
            count(valid_day_pm25).alias("judged_days"),
            count_if(valid_day_pm25.isNull()).alias("incomplete_days"),
            count_if(valid_day_pm25 > limit).alias("exceeded_days"),
            F.max(valid_day_pm25).alias("highest_pm25"),
        )
        .withColumn("exceeded_pct", percent("exceeded_days", "judged_days"))
    )


def unhealthy_day_streaks(silver: DataFrame, threshold: float = 150) -> DataFrame:
    """Find runs of consecutive dates on which a city's mean AQI exceeded `threshold`."""
    city_window = Window.partitionBy("city").orderBy("report_date")
    return (
        daily_mean_aqi(silver)
        .filter(col("avg_aqi") > threshold)
        .withColumn("streak", date_sub("report_date", row_number().over(city_window)))
        .groupBy("city", "streak")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.max("avg_aqi").alias("peak_aqi"),
            expr("min_by(report_date, struct(-avg_aqi, report_date)) AS peak_date"),
        )
        .drop("streak")
    )
