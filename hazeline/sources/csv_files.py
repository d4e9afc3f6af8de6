"""Read and write CSV exports of the layers, stored as directories of part files with headers."""

import csv
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazeline.functions.sql_text import identifier
from hazeline.operators.cleaning import nan_to_null, normalize_timestamps
from hazeline.schemas import Columns, to_ddl
from hazeline.sources.counting import Counts, Metrics, write_with_metrics
from hazeline.sources.parquet import empty_frame
from hazeline.sources.paths import SharedPath

# RFC 4180 quoting, with whitespace preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Quoted fields may contain newlines, so files are not splittable. This cap keeps read tasks small.
_ROWS_PER_FILE = 1_000_000


def file_order() -> Column:
    """Build a string sort key that orders rows by file path and position, without a shuffle."""
    return expr("""concat_ws(
            ' ',
            _metadata.file_path,
            lpad(_metadata.file_block_start, 19, '0'),
            lpad(monotonically_increasing_id(), 19, '0')
        )""")


def scan_csv(
    spark: SparkSession, path: str, schema: Columns, order_column: str | None = None
) -> DataFrame:
    """Read a layer's CSV export, converting empty strings and NaN to null.

    Columns are matched by header name, and all files must have the same header. A missing path
    returns an empty DataFrame. If `order_column` is set, `file_order` is added under that name.
    """
    order_exprs = {order_column: file_order()} if order_column else {}
    reader = spark.read.options(multiLine=True, recursiveFileLookup=True, **DIALECT)
    first_line = SharedPath(spark, path).exists() and reader.text(path).head()
    if not first_line:
        return empty_frame(spark, {**schema, **dict.fromkeys(order_exprs, "string")})
    (header,) = csv.reader(
        [first_line.value.removeprefix("\N{BYTE ORDER MARK}").lower()]
    )
    if missing := [name for name in schema if name not in header]:
        raise ValueError(f"The header in {path} lacks {', '.join(missing)}.")
    timestamp_cols = [
        name for name, dtype in schema.items() if dtype == "timestamp_ntz"
    ]
    read_types = {
        name: dtype for name, dtype in schema.items() if name not in timestamp_cols
    }
    read_schema = to_ddl(
        {identifier(name): read_types.get(name, "string") for name in header}
    )
    df = reader.csv(path, read_schema, header=True, enforceSchema=False)
    df = df.withColumns(order_exprs).select(*schema, *order_exprs)
    for name in timestamp_cols:
        df = normalize_timestamps(df, name)
    return nan_to_null(df)


def write_csv(df: DataFrame, path: str, metrics: Metrics = ()) -> Counts:
    """Overwrite the CSV export at `path`. Raise if the path contains anything else."""
    if not all(
        fnmatch(name, "part-*.csv")
        for name in SharedPath(df.sparkSession, path).names()
    ):
        raise FileExistsError(f"{path} holds more than an earlier CSV export.")

    def write(observed_df: DataFrame) -> None:
        writer = observed_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).mode(
            "overwrite"
        )
        writer.options(header=True, timestampNTZFormat=_TIME_FORMAT, **DIALECT).csv(
            path
        )

    return write_with_metrics(df, write, metrics)


def append_csv(df: DataFrame, path: str, load_id: str) -> Counts:
    """Append a load to the CSV export at `path`, in its own subdirectory for idempotent reruns."""
    return write_csv(df, f"{path}/{load_id}")
