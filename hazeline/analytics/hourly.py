"""Hourly time series and sensor-to-station comparisons.

Readings are aggregated by hour before windowing, so the time range bounds each partition's sort.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    hour,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from hazeline.functions.numbers import round_float_noise
from hazeline.functions.times import hour_number, hour_start
from hazeline.operators.asof import asof_join
from hazeline.operators.cleaning import in_range, nan_to_null, require_columns
from hazeline.operators.index import classify_pm25_ladder, with_aqi_ladder
from hazeline.operators.selection import (
    is_sensor_row,
    is_station_row,
    select_cities,
    sensor_rows,
)


def filter_valid_readings(silver: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp and a PM2.5 value within the valid sensor range."""
    return silver.filter("recorded_at IS NOT NULL").filter(in_range("pm25"))


def hourly_means(silver: DataFrame, *keys: str) -> DataFrame:
    """Compute mean `pm25` and `reading_count`, grouped by `keys` and `hour` (an `hour_number`)."""
    grouped = filter_valid_readings(silver).groupBy(*keys, hour_number().alias("hour"))
    return grouped.agg(avg("pm25").alias("pm25"), count("*").alias("reading_count"))


def sensor_hourly_filled(silver: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Return each sensor's hourly PM2.5, linearly interpolating gaps of up to `max_gap_hours`."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    hourly = hourly_means(sensor_rows(silver), "sensor_id").withColumns(
        {
            "hours_to_next": lead("hour").over(sensor_window) - col("hour"),
            "rise": lead("pm25").over(sensor_window) - col("pm25"),
        }
    )
    fill_count_sql = f"IF(hours_to_next <= {max_gap_hours + 1}, hours_to_next - 1, 0)"
    return hourly.selectExpr(
        "*", f"explode(sequence(0, {fill_count_sql})) AS step"
    ).select(
        "sensor_id",
        hour_start(expr("hour + step")).alias("hour_start"),
        expr("IF(step = 0, pm25, pm25 + rise * step / hours_to_next) AS pm25"),
        expr("IF(step = 0, reading_count, 0) AS reading_count"),
        expr("step > 0 AS is_filled"),
    )


def sensor_rolling_day(silver: DataFrame, min_hours: int = 18) -> DataFrame:
    """Compute each sensor's 24-hour rolling average of hourly means and the corresponding AQI.

    The average is null if the window has fewer than `min_hours` hours of data.
    """
    window_24h = Window.partitionBy("sensor_id").orderBy("hour").rangeBetween(-23, 0)
    hour_count = count("*").over(window_24h)
    rolling = hourly_means(sensor_rows(silver), "sensor_id").select(
        "sensor_id",
        hour_start("hour").alias("hour_start"),
        col("pm25").alias("hour_pm25"),
        hour_count.cast("int").alias("hours_covered"),
        when(
            hour_count >= min_hours, round_float_noise(avg("pm25").over(window_24h))
        ).alias("pm25"),
    )
    classified = classify_pm25_ladder(with_aqi_ladder(rolling)).drop("health_risk")
    return classified.withColumnsRenamed(
        {"pm25": "rolling_pm25", "aqi_value": "rolling_aqi"}
    )


def city_nowcast(silver: DataFrame) -> DataFrame:
    """Compute each city's hourly NowCast, the US EPA's real-time estimate on the daily AQI scale.

    NowCast is an exponentially weighted average of the last 12 hourly means. The decay factor is
    their min/max ratio, floored at 0.5, so it responds quickly to sudden changes. It is reported
    only for hours that have readings and where at least one of the previous two hours does too.
    """
    city_window = Window.partitionBy("city").orderBy("hour")
    window_12h = city_window.rangeBetween(-11, 0)
    min_max_ratio = try_divide(
        F.min("pm25").over(window_12h), F.max("pm25").over(window_12h)
    )
    weighted_sum = "aggregate(recent, 0D, (total, h) -> total + {} * pow(factor, hour - h.hour))".format
    nowcasts = (
        hourly_means(select_cities(silver), "city")
        .withColumns(
            {
                "recent": collect_list(struct("hour", "pm25")).over(window_12h),
                "factor": greatest(min_max_ratio, lit(0.5)),
                "hour_before": lag("hour").over(city_window),
            }
        )
        .filter("hour - hour_before <= 2")
        .select(
            "city",
            hour_start("hour").alias("hour_start"),
            col("pm25").alias("hour_pm25"),
            round_float_noise(
                expr(f"{weighted_sum('h.pm25')} / {weighted_sum('1')}")
            ).alias("pm25"),
        )
    )
    classified = classify_pm25_ladder(with_aqi_ladder(nowcasts))
    return classified.withColumnsRenamed(
        {"pm25": "nowcast_pm25", "aqi_value": "nowcast_aqi"}
    )


def zone_hour_profile(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Average PM2.5 and CO2 by registered city, zone and UTC hour, weighting sensors equally."""
    per_sensor = (
        nan_to_null(filter_valid_readings(sensor_rows(silver)))
        .groupBy("sensor_id", hour("recorded_at").alias("utc_hour"))
        .agg(
            count("*").alias("rows"),
            avg("pm25").alias("pm25"),
            avg("co2_ppm").alias("co2"),
        )
    )
    return (
        per_sensor.join(registry, "sensor_id")
        .groupBy("city", "zone_type", "utc_hour")
        .agg(
            count("*").alias("sensor_count"),
            F.sum("rows").alias("reading_count"),
            avg("pm25").alias("avg_pm25"),
            avg("co2").alias("avg_co2"),
        )
    )


def sensor_station_hourly(silver: DataFrame) -> DataFrame:
    """Compute each source's mean PM2.5 and the sensor-to-station `ratio` per city and hour."""
    source_filters = {"sensor": is_sensor_row(), "station": is_station_row()}
    readings = filter_valid_readings(silver).filter("city IS NOT NULL")
    return (
        readings.filter(is_sensor_row() | is_station_row())
        .groupBy("city", hour_number().alias("hour_start"))
        .agg(
            *(
                count_if(cond).alias(f"{name}_rows")
                for name, cond in source_filters.items()
            ),
            *(
                avg(when(cond, col("pm25"))).alias(f"{name}_pm25")
                for name, cond in source_filters.items()
            ),
        )
        .withColumns(
            {
                "hour_start": hour_start("hour_start"),
                "ratio": try_divide("sensor_pm25", "station_pm25"),
            }
        )
    )


def sensor_station_asof(
    silver: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Left as-of join each sensor row to its city's latest mean station PM2.5 within `max_age`."""
    stations = (
        require_columns(silver.filter(is_station_row()), ["pm25"])
        .groupBy("city", "recorded_at")
        .agg(avg("pm25").alias("reference_pm25"))
    )
    sensors = nan_to_null(silver.filter(is_sensor_row())).select(
        "clean_id", "sensor_id", "city", "recorded_at", "pm25"
    )
    matched = asof_join(sensors, stations, ["city"], "reference_pm25", max_age)
    return matched.withColumnRenamed("matched_at", "reference_at")
