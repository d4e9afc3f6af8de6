"""Change history (SCD Type 2) of station names and coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from hazeline.operators.cleaning import nan_to_null
from hazeline.operators.joins import lookup_join
from hazeline.operators.numbering import with_row_number

_POSITION = ("latitude", "longitude")
_DESCRIPTION = ("location_id", "station_name", *_POSITION)


def station_history(bronze: DataFrame) -> DataFrame:
    """Return one version per run of station readings with the same attributes, in ingestion order.

    `valid_to` is the next version's `valid_from`, and `change_type` is `first`, `renamed`, `moved`
    or `both`. Rows are numbered globally and self-joined to adjacent rows on that number, so
    high-volume stations do not cause partition skew.
    """
    sort_keys = ["location_id", "ingested_at", "raw_id"]
    attributes = bronze.filter("location_id IS NOT NULL")[
        [*sort_keys, "station_name", *_POSITION]
    ]
    numbered = with_row_number(nan_to_null(attributes), "row", sort_keys)
    change_type = (
        when(_has_changed(["location_id"]), "first")
        .when(~_has_changed(_POSITION), "renamed")
        .when(~_has_changed(["station_name"]), "moved")
        .otherwise("both")
    )
    changes = _join_offset_row(numbered, "row", -1, _DESCRIPTION).filter(
        _has_changed(_DESCRIPTION)
    )
    classified = changes.withColumn("change_type", change_type).drop("other")
    version_starts = with_row_number(classified, "nth", ["row"])

    first_versions = version_starts.filter("change_type = 'first'").selectExpr(
        "location_id", "nth AS first_nth"
    )
    versions = _join_offset_row(
        version_starts, "nth", 1, ["location_id", "ingested_at", "row"]
    )
    end_row = coalesce("other.row", numbered.agg(count("*") + 1).scalar())
    return lookup_join(versions, first_versions, ["location_id"]).select(
        "location_id",
        expr("nth - first_nth + 1 AS version_no"),
        "station_name",
        *_POSITION,
        col("ingested_at").alias("valid_from"),
        expr(
            "IF(other.location_id = location_id, other.ingested_at, NULL) AS valid_to"
        ),
        "change_type",
        (end_row - col("row")).alias("row_count"),
    )


def _join_offset_row(
    df: DataFrame, index_col: str, offset: int, columns: Sequence[str]
) -> DataFrame:
    """Add an `other` struct with `columns` from the row at `offset`, a lead/lag via self-join."""
    shifted = df.select(
        (col(index_col) - offset).alias(index_col), struct(*columns).alias("other")
    )
    return df.join(shifted, index_col, "left")


def _has_changed(columns: Sequence[str]) -> Column:
    return ~expr(" AND ".join(f"{name} <=> other.{name}" for name in columns))
