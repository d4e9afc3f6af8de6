"""Parse raw Bronze CSV line by line, so a malformed line never affects other records.

Data loggers append to these files and can be interrupted, which leaves headers mid-file and lines
that are empty, truncated or concatenated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    from_csv,
    isnull,
    lit,
    when,
)

from hazeline.operators.cleaning import nan_to_null
from hazeline.schemas import Columns, to_ddl
from hazeline.sources.csv_files import DIALECT, file_order
from hazeline.sources.parquet import empty_frame
from hazeline.sources.paths import SharedPath

_TEXT_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+'
_NUMBER_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"NaN|[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
}


def scan_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under `path`, with a `line_id` sort key. A missing path returns no rows."""
    if not SharedPath(spark, path).exists():
        return empty_frame(
            spark, dict.fromkeys(["line_id", "file_name", "line_text"], "string")
        )
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(file_order(), "_metadata.file_path", "value").toDF(
        "line_id", "file_name", "line_text"
    )


def parse_csv_lines(lines: DataFrame, schema: Columns) -> DataFrame:
    """Parse each line into a `record` struct (null if malformed), skipping empty lines and headers.

    A line is malformed if it has an unclosed quote, the wrong number of fields, or anything but a
    plain decimal in a numeric field. Spark's CSV reader tolerates some of these, so each line is
    first validated against a regex built from the schema. Timestamps remain strings.
    """
    line_text = col("line_text")
    is_well_formed = line_text.rlike(
        rf"\A{','.join(map(_field_pattern, schema.values()))}\z"
    )
    read_schema = {
        name: dtype if dtype in _NUMBER_PATTERNS else "string"
        for name, dtype in schema.items()
    }
    # Append a dummy field, or the parser would strip trailing control characters.
    fields = from_csv(
        concat(line_text, lit(",")),
        to_ddl({**read_schema, "_spare": "string", "_corrupt_record": "string"}),
        {**DIALECT, "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    # The explode blocks predicate pushdown, which would make downstream filters reparse each line.
    parsed_fields = explode_outer(array(when(is_well_formed, fields))).alias("fields")
    record = when(
        isnull("fields._corrupt_record"),
        col("fields").dropFields("_spare", "_corrupt_record"),
    )
    return (
        lines.filter(~line_text.isin("", ",".join(schema)))
        .select("*", parsed_fields)
        .select("line_id", "file_name", "line_text", record.alias("record"))
    )


def valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the `line_id` and fields of each valid record, converting NaN to null."""
    return nan_to_null(
        parsed_df.filter("record IS NOT NULL").select("line_id", "record.*")
    )


def broken_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their source file names."""
    return parsed_df.filter("record IS NULL").drop("record")


def _field_pattern(kind: str) -> str:
    if kind not in _NUMBER_PATTERNS:
        return f"(?:{_TEXT_PATTERN})?"
    return f'(?:{_NUMBER_PATTERNS[kind]}|"(?:{_NUMBER_PATTERNS[kind]})?")?'
