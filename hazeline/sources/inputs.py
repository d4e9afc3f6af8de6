"""Readers for the input tables in a read-only data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.schemas import INPUT_SCHEMAS
from hazeline.sources.csv_files import scan_csv
from hazeline.sources.parquet import empty_frame, scan_parquet, stream_parquet
from hazeline.sources.paths import SharedPath

# These tables are maintained manually and may be NAME.csv instead of NAME.parquet.
_CONFIG_TABLES = ("sensor_registry", "city_centroids", "health_advisories")


def input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory."""
    parquet_path = input_path(data_dir, name)
    csv_path = f"{data_dir}/{name}.csv"
    if name in _CONFIG_TABLES and SharedPath(spark, csv_path).exists():
        return scan_csv(spark, csv_path, INPUT_SCHEMAS[name])
    return scan_parquet(spark, parquet_path, INPUT_SCHEMAS[name])


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_parquet(
        spark, input_path(data_dir, name), INPUT_SCHEMAS[name], files_per_batch
    )


def read_csv_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw CSV lines for `feed`. Return no rows if the CSV lines table is missing."""
    table_name = "bronze_csv_lines"
    if not SharedPath(spark, input_path(data_dir, table_name)).exists():
        return empty_frame(spark, INPUT_SCHEMAS[table_name])
    return read_input(spark, data_dir, table_name).filter(col("feed") == feed)
