"""Restate the Silver and Gold tables after the PM2.5 breakpoints are revised."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from hazeline.functions.aqi import REVISED_BREAKPOINTS, Bands, Breakpoints, build_bands
from hazeline.functions.numbers import finite_or_null
from hazeline.jobs.gold import run_gold
from hazeline.operators.cleaning import nan_to_null
from hazeline.operators.gold import CITY_DAY_KEY, dated_city_rows
from hazeline.operators.index import classify_pm25_ladder, with_aqi_ladder
from hazeline.schemas import CITY_DAY_SCHEMA
from hazeline.session import materialize
from hazeline.sources.lake import GOLD, SILVER, Lake

_RATING = ("aqi_value", "aqi_category", "health_risk")


def restate_aqi(
    lake: Lake, breakpoints: Breakpoints = REVISED_BREAKPOINTS
) -> DataFrame:
    """Recompute Silver AQI ratings with revised breakpoints, preserving IDs, and rebuild Gold.

    Returns Gold with the previously published values (`previous_avg_aqi`, `previous_risk`) and a
    `relabelled_rows` count. Ratings depend only on PM2.5, so a rerun produces the same layers,
    even after an interrupted run.
    """
    if lake.is_streamed(SILVER):
        raise ValueError(
            "A stream keeps this Silver; build the Silver table before restating it."
        )
    table = lake.table(SILVER)
    join_keys = list(CITY_DAY_KEY)
    restated = _restate_ratings(
        table.read_to_rewrite(periods=None), build_bands(breakpoints)
    )
    relabelled_count = expr(
        "count_if(NOT aqi_category <=> old.aqi_category) AS relabelled_rows"
    )
    previous_columns = ("avg_aqi AS previous_avg_aqi", "dominant_risk AS previous_risk")
    published = lake.table(GOLD).read().selectExpr(*join_keys, *previous_columns)
    change_counts = dated_city_rows(restated).groupBy(*join_keys).agg(relabelled_count)
    audit = materialize(published.join(change_counts, join_keys, "right"))

    row_count = table.rewrite(restated.drop("old"), periods=None, gathered=True)["rows"]
    run_gold(lake, export_csv=False, table_load="replace", silver_rows=row_count)
    return lake.table(GOLD).read().select(*CITY_DAY_SCHEMA).join(audit, join_keys)


def _restate_ratings(silver: DataFrame, bands: Bands) -> DataFrame:
    """Recompute ratings from `bands` where PM2.5 is finite, saving the previous rating in `old`."""
    df = nan_to_null(silver).withColumn("old", struct(*_RATING))
    is_pm25_missing = finite_or_null("pm25").isNull()
    return classify_pm25_ladder(with_aqi_ladder(df, bands), bands).withColumns(
        {
            name: when(is_pm25_missing, col("old")[name]).otherwise(col(name))
            for name in _RATING
        }
    )
