"""Parquet readers. Schemas are always explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.schemas import Columns, to_ddl
from hazeline.sources.paths import SharedPath


def empty_frame(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def scan_parquet(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a snapshot of a Parquet file or directory.

    Files are listed once, at call time, and every action on the result uses that listing. Files
    added later are ignored, and deleted files raise an error.
    """
    return (
        spark.read.schema(to_ddl(schema))
        .option("ignoreMissingFiles", False)
        .parquet(path)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a directory, as a stream."""
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if the path is a glob.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}")
