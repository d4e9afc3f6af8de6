"""Load the monitoring dashboard's source data and refresh its views."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_json

from hazeline.analytics import monitoring, summary
from hazeline.analytics.spikes import sensor_medians
from hazeline.functions.numbers import round_half_even
from hazeline.functions.times import span, utc_now
from hazeline.operators.cleaning import nan_to_null
from hazeline.operators.gold import city_daily_live
from hazeline.operators.selection import (
    latest_timestamp,
    select_cities,
    sensor_rows,
    trailing_window,
)
from hazeline.schemas import CITY_DAY_SCHEMA
from hazeline.session import materialize, scratch_scope, run_concurrently
from hazeline.sources.lake import GOLD, LAYERS, SILVER, Lake
from hazeline.sources.parquet import scan_parquet
from hazeline.sources.paths import SharedPath

log = logging.getLogger(__name__)

FROM_TABLES = "Stored tables"
FROM_CSV = "Local CSV"

Views = dict[str, DataFrame]

_READ_ERRORS = (OSError, PySparkException, Py4JJavaError)
_VIEW_ORDER = {
    "sensor_trend": "recorded_at",
    "city_aqi_ranking": "aqi_rank",
    "cities": "city",
    "latest_readings": "row_no",
}


class DashboardSource(NamedTuple):
    """The Gold and Silver DataFrames and the source (`origin`) they were loaded from."""

    gold: DataFrame | None
    silver: DataFrame
    origin: str


def scan_with_fallback(
    lake: Lake,
    silver_path: str | None = None,
    use_gold: bool = True,
    reused: bool = False,
) -> DashboardSource:
    """Read the Gold and Silver tables, falling back to the Silver CSV and Gold derived from it.

    Set `reused` if Silver will be read repeatedly, so that a streamed Silver is merged only once,
    in scratch storage.
    """
    try:
        if silver_path:
            silver = scan_parquet(lake.spark, silver_path, SILVER.stored_columns)
        else:
            silver = _check_readable(lake.snapshot(SILVER, reused))
        gold = (
            _check_readable(lake.snapshot(GOLD).select(*CITY_DAY_SCHEMA))
            if use_gold
            else None
        )
        source = DashboardSource(gold, silver, FROM_TABLES)
    except _READ_ERRORS as error:
        if silver_path:
            raise
        log.warning("Cannot read the stored tables (%s); using the Silver CSV", error)
        silver = lake.read(SILVER, from_csv=True)
        source = DashboardSource(city_daily_live(silver), silver, FROM_CSV)
    log.info("Serving the dashboard from: %s", source.origin)
    return source


def layer_counts(
    lake: Lake,
    from_csv: bool = False,
    logger_lines: Mapping[str, DataFrame] = {},
    known: Mapping[str, DataFrame] = {},
) -> DataFrame:
    """Count the rows in each layer's table, falling back to its CSV files if it is unreadable.

    `logger_lines` maps layers to the raw lines of external Bronze files, which are counted
    excluding one header per file. Missing files count as 0 rows, but the Gold count is null if
    Gold was never written. `known` maps layers to precomputed counts (single-value DataFrames);
    those layers are not read again.
    """

    def count_rows(name: str) -> DataFrame:
        if name in known:
            return known[name]
        layer = LAYERS[name]
        if not from_csv:
            try:
                return _check_readable(lake.snapshot(layer)).selectExpr("count(*)")
            except _READ_ERRORS as error:
                log.warning(
                    "Cannot count the %s table (%s); using its CSV files", name, error
                )
        if name in logger_lines:
            return logger_lines[name].selectExpr("count(*) - count(DISTINCT file_name)")
        if layer == GOLD and not SharedPath(lake.spark, lake.csv_path(GOLD)).exists():
            return lake.spark.sql("SELECT BIGINT(NULL)")
        return lake.read(layer, from_csv=True).selectExpr("count(*)")

    return monitoring.union_counts({name: count_rows(name) for name in LAYERS})


def refresh_dashboard(
    lake: Lake,
    advisories: DataFrame,
    cities: Sequence[str] | None = None,
    silver_path: str | None = None,
    use_gold: bool | None = None,
    count_layers: bool = False,
) -> Views:
    """Compute and write every view for the selected `cities`, and return the views by name.

    With `use_gold`, the ranking and worst city come from the Gold table; otherwise they come from
    all of Silver. It defaults to true unless `silver_path` points to an external Silver dataset.

    All views share one Silver snapshot, because its files are listed once before any view runs.
    The views are written to a new directory under `dashboard/`, which `latest_views` then reads.
    """
    use_gold = not silver_path if use_gold is None else use_gold
    refresh_id = f"{utc_now():%Y%m%dT%H%M%S%f}"
    views = {}

    def write_view(name: str, build_view: Callable[[], DataFrame]) -> None:
        view = build_view()
        path = lake.path("dashboard", refresh_id, name)
        view.write.parquet(path)
        views[name] = lake.spark.read.schema(view.schema).parquet(path)

    # Silver is scanned three times: for the summary, the medians and the candidate rows.
    with scratch_scope():
        source = scan_with_fallback(lake, silver_path, use_gold, reused=True)
        selected_readings = select_cities(source.silver, cities)
        full_summary, medians = run_concurrently(
            lake.spark,
            lambda: materialize(summary.summarise(source.silver)),
            lambda: sensor_medians(sensor_rows(selected_readings)),
        )
        city_summary = select_cities(full_summary, cities)

        def write_reading_views() -> None:
            candidates = materialize(
                _select_candidate_rows(selected_readings, city_summary)
            )
            build_trend = partial(monitoring.sensor_trend, candidates, medians=medians)
            build_worst_reading = partial(
                monitoring.worst_reading, candidates, advisories
            )
            run_concurrently(
                lake.spark,
                partial(write_view, "sensor_trend", build_trend),
                partial(write_view, "worst_reading_advisory", build_worst_reading),
                partial(
                    write_view,
                    "latest_readings",
                    partial(_get_latest_readings, selected_readings, candidates),
                ),
            )

        builders = {
            "city_aqi_ranking": lambda: monitoring.city_aqi_ranking(
                _get_daily_means(source, city_summary, cities)
            ),
            "cities": lambda: summary.cities(full_summary),
            "station_map": lambda: summary.station_map(city_summary),
        }
        if count_layers:
            known_counts = {}
            if source.origin == FROM_TABLES and not silver_path:
                known_counts["silver"] = summary.row_count(full_summary)
            builders["layer_counts"] = lambda: layer_counts(lake, known=known_counts)
        run_concurrently(
            lake.spark,
            write_reading_views,
            *(partial(write_view, *item) for item in builders.items()),
        )
        write_view(
            "headline",
            lambda: _build_headline_metrics(
                full_summary, city_summary, views, source.origin
            ),
        )
    SharedPath(lake.spark, lake.path("dashboard", "latest")).write_note(refresh_id)
    log.info("Dashboard views are in %s", lake.path("dashboard", refresh_id))
    return _sort_views(views)


def latest_views(lake: Lake) -> Views:
    """Return the views from the last completed refresh, or an empty dict if there is none."""
    if not (
        refresh_id := SharedPath(
            lake.spark, lake.path("dashboard", "latest")
        ).read_note()
    ):
        return {}
    refresh_dir = SharedPath(lake.spark, lake.path("dashboard", refresh_id))
    return _sort_views(
        {
            name: lake.spark.read.parquet(str(refresh_dir / name))
            for name in refresh_dir.names()
        }
    )


def build_health_summary(headline: DataFrame, counts: DataFrame) -> DataFrame:
    """Combine a refresh's `origin`, `layer_counts` and headline metrics into a single row."""
    pivoted_counts = (
        counts.groupBy()
        .pivot("layer", list(LAYERS))
        .max("row_count")
        .selectExpr("struct(*)")
    )
    return headline.withColumn("sizes", pivoted_counts.scalar()).selectExpr(
        "origin",
        "sizes.bronze_sensors AS bronze_sensor_rows",
        "sizes.bronze_stations AS bronze_station_rows",
        "sizes.silver AS silver_rows",
        "sizes.gold AS gold_rows",
        *headline.drop("origin", "sensor_rows", "station_rows", "advice").columns,
    )


def _check_readable(df: DataFrame) -> DataFrame:
    """Fetch one row to surface read errors that lazy evaluation would otherwise defer."""
    df.select(to_json(struct("*"))).head()
    return df


def _sort_views(views: Views) -> Views:
    return views | {
        name: views[name].orderBy(column) for name, column in _VIEW_ORDER.items()
    }


def _select_candidate_rows(chosen: DataFrame, city_summary: DataFrame) -> DataFrame:
    """Select the rows with the highest AQI and those in the trend window, flagged as `recent`."""
    window_start = latest_timestamp(city_summary, "newest_sensor_time") - span(
        hours=monitoring.TREND_HOURS
    )
    is_max_aqi = col("aqi_value").eqNullSafe(
        city_summary.agg(F.max("top_aqi")).scalar()
    )
    flagged = nan_to_null(chosen).withColumn(
        "recent", col("recorded_at") >= window_start
    )
    return flagged.filter(col("recent") | is_max_aqi)


def _get_latest_readings(chosen: DataFrame, notable: DataFrame) -> DataFrame:
    """Return the latest readings from the recent rows, or from `chosen` if too few are recent."""
    recent = notable.filter("recent")
    needs_full_scan = (
        len(recent.select("recent").take(monitoring.LATEST_ROWS))
        < monitoring.LATEST_ROWS
    )
    return monitoring.latest_readings(chosen if needs_full_scan else recent)


def _get_daily_means(
    source: DashboardSource, city_summary: DataFrame, cities: Sequence[str] | None
) -> DataFrame:
    """Return daily means for ranking: read from Gold, rounded like Gold, or unrounded for CSV."""
    if source.origin == FROM_CSV:
        return summary.daily_means(city_summary)
    if source.gold is None:
        return summary.daily_means(city_summary).withColumn(
            "avg_aqi", round_half_even("avg_aqi")
        )
    return select_cities(source.gold, cities)


def _build_headline_metrics(
    full_summary: DataFrame, city_summary: DataFrame, views: Views, origin: str
) -> DataFrame:
    """Build one row of metrics. Source counts cover all of Silver, ignoring the city filter."""
    source_counts = summary.source_counts(full_summary).selectExpr("struct(*)")
    worst_city = (
        views["city_aqi_ranking"]
        .filter("aqi_rank = 1")
        .selectExpr("struct(city AS worst_city, mean_aqi AS worst_city_aqi)")
    )
    worst_reading = views["worst_reading_advisory"].selectExpr(
        "struct(aqi_value AS top_aqi, advice)"
    )
    spike_count = trailing_window(views["sensor_trend"], hours=1).agg(
        count_if("is_anomaly")
    )
    return (
        summary.snapshot_kpis(city_summary)
        .select(
            source_counts.scalar().alias("sources"),
            struct("*").alias("snapshot"),
            worst_city.scalar().alias("worst"),
            worst_reading.scalar().alias("top"),
            spike_count.scalar().alias("spikes_last_hour"),
        )
        .select("sources.*", "snapshot.*", "worst.*", "top.*", "spikes_last_hour")
        .withColumn("origin", lit(origin))
    )
