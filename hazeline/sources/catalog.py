"""Catalog table readers and writers. Writes resolve columns by name and return row counts."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.cleaning import lower_case_columns
from hazeline.sources.counting import Counts, Metrics, write_with_metrics


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the table with lowercase column names, refreshing it to see other sessions' writes."""
    spark.catalog.refreshTable(name)
    return lower_case_columns(spark.table(name))


def append_table(df: DataFrame, name: str, metrics: Metrics = ()) -> Counts:
    """Append `df` to the table."""
    return _insert(df, f"INTO {name}", metrics)


def rebuild_table(
    df: DataFrame, name: str, metrics: Metrics = (), partition: str | None = None
) -> Counts:
    """Overwrite the whole table, or only the given `partition`, with `df`."""
    partition_clause = f" PARTITION ({partition})" if partition else ""
    target = (
        f"OVERWRITE {name} WITH ('partitionOverwriteMode' = 'static'){partition_clause}"
    )
    return _insert(df, target, metrics)


def replace_partitions(df: DataFrame, name: str, metrics: Metrics = ()) -> Counts:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    return _insert(
        df, f"OVERWRITE {name} WITH ('partitionOverwriteMode' = 'dynamic')", metrics
    )


def _insert(df: DataFrame, target: str, metrics: Metrics) -> Counts:
    statement = f"INSERT {target} BY NAME SELECT * FROM {{rows}}"
    return write_with_metrics(
        df, lambda rows: rows.sparkSession.sql(statement, rows=rows), metrics
    )
