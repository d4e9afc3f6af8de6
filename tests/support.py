"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hazeline.plans import load_reference_sql
from hazeline.schemas import INPUT_SCHEMAS, SENSOR_SOURCE, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NOON = datetime(2025, 3, 10, 12)

# Default values for columns that a test does not specify.
_COLUMN_DEFAULTS = {
    "sensor_id": "s1",
    "city": "Alba",
    "source": SENSOR_SOURCE,
    "pm25": 10.0,
    "pm10": 15.0,
    "co2_ppm": 500.0,
    "humidity_pct": 50.0,
    "aqi_value": 42.0,
    "location_id": 1,
    "station_name": "Depot",
    "country_code": "PK",
    "latitude": 30.0,
    "longitude": 70.0,
    "pollutant_type": "pm25",
    "pollutant_value": 10.0,
    "http_status": 200,
    "fetch_id": 1,
    "list_order": 1,
    "recorded_at": NOON,
    "ingested_at": NOON,
    "processed_at": NOON,
    "fetched_at": NOON,
    "received_at": NOON,
}


def noon_plus(**offset):
    """Return NOON shifted by the given `timedelta` arguments."""
    return NOON + timedelta(**offset)


def fill_row_defaults(name, rows):
    """Fill partial input rows with defaults. The first column defaults to a 1-based ID."""
    columns = INPUT_SCHEMAS[name]
    id_column = next(iter(columns))
    filled_rows = (
        {**_COLUMN_DEFAULTS, id_column: row_id, **row}
        for row_id, row in enumerate(rows, start=1)
    )
    return [{column: row.get(column) for column in columns} for row in filled_rows]


def to_arrow_table(name, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(fill_row_defaults(name, rows), schema)


def table(spark, name, rows):
    """Create a DataFrame with the named input table's schema from partial rows."""
    return spark.createDataFrame(
        to_arrow_table(name, rows), to_ddl(INPUT_SCHEMAS[name])
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a flat DDL schema."""
    columns = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_inputs(data_dir, **tables):
    """Write the input tables to `data_dir` as Parquet files and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def values(df, *columns):
    """Collect `columns` (default: all) as sorted tuples, or as scalars if one column is given."""
    rows = sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected, tolerance=2e-6):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in INPUT_SCHEMAS:
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(df, name, data_dir):
    """Assert that `df` matches the named reference query on the columns the query returns."""
    expected = connect_duckdb(data_dir).sql(load_reference_sql(name))
    assert_same_rows(df.select(*expected.columns).collect(), expected.fetchall())


@contextmanager
def settings(spark, **changes):
    """Temporarily override `spark.sql.*` settings. Underscores in argument names map to dots."""
    overrides = {
        f"spark.sql.{key.replace('_', '.')}": value for key, value in changes.items()
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def counting_rows(spark):
    """Yield a dict of Spark stage metrics for the block, populated when the block exits.

    `read`, `shuffled` and `written` are row counts; `shuffled_bytes` is the shuffle write size.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = dict.fromkeys(["read", "shuffled", "shuffled_bytes", "written"], 0)
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics["read"] += stage.inputRecords()
            metrics["shuffled"] += stage.shuffleWriteRecords()
            metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
            metrics["written"] += stage.outputRecords()


class Stop(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping(owner, name, on_call=1):
    """Temporarily patch a function to raise `Stop` right after call number `on_call` completes."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_and_inject_failure(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == on_call:
            raise Stop
        return result

    with patch.object(owner, name, call_and_inject_failure):
        yield


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return type(a) is type(b) and a == b


def _sort_key(row):
    """Sort by non-float values first so floating-point error cannot override their ordering."""
    non_float_keys = [
        (v is None, 0 if v is None else v) for v in row if not isinstance(v, float)
    ]
    float_keys = [
        math.inf if math.isnan(v) else round(v, 4) for v in row if isinstance(v, float)
    ]
    return [isinstance(v, float) for v in row], non_float_keys, float_keys
