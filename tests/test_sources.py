"""Tests for readers and writers. The malformed CSV lines and response bodies are synthetic."""

import csv
import io
import json
import tempfile
from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from hazeline.schemas import to_ddl
from hazeline.session import (
    IterationCheckpoint,
    materialize,
    new_scratch_folder,
    scratch_scope,
    run_concurrently,
)
from hazeline.sources import station_json
from hazeline.sources.csv_files import append_csv, scan_csv, write_csv
from hazeline.sources.csv_lines import (
    broken_lines,
    parse_csv_lines,
    scan_csv_lines,
    valid_records,
)
from hazeline.sources.inputs import input_path, read_input
from hazeline.sources.paths import SharedPath
from tests.support import NOON, create_df, settings, table, values

COLUMNS = {
    "id": "bigint",
    "name": "string",
    "value": "double",
    "recorded_at": "timestamp_ntz",
}
INVALID_DECIMALS = ["ERR", " 2", "2d", "0x1p3", "Infinity", "nan", '"1,5"', "."]
SPECIAL_CHARS = ' \t,"\\#é𝒜a'


def parse_lines(spark, *lines):
    rows = [{"line_text": line, "file_name": "feed.csv"} for line in lines]
    return parse_csv_lines(table(spark, "bronze_csv_lines", rows), COLUMNS)


@given(
    st.lists(
        st.tuples(
            st.none() | st.text(SPECIAL_CHARS + "\r\n", min_size=1),
            st.none() | st.floats(allow_nan=False),
            st.none() | st.datetimes(datetime(1000, 1, 1)),
        )
    )
)
@example(
    [
        (text, 0.1, NOON)
        for text in ("a\rb", "\r\n", '"', '""', ' "a" ', "a\\", "\n", "NaN")
    ]
)
def test_csv_round_trip(spark, records):
    rows = [(row_id, *record) for row_id, record in enumerate(records)]
    path = f"{new_scratch_folder(spark)}/csv"
    assert write_csv(create_df(spark, to_ddl(COLUMNS), rows), path) == {
        "rows": len(rows)
    }
    assert sorted(scan_csv(spark, path, COLUMNS).collect()) == rows


def test_missing_csv_returns_empty_dataframe(spark, tmp_path):
    missing_path = str(tmp_path / "missing")
    assert scan_csv(spark, missing_path, COLUMNS).dtypes == list(COLUMNS.items())
    assert scan_csv(spark, missing_path, COLUMNS).isEmpty()
    assert parse_csv_lines(scan_csv_lines(spark, missing_path), COLUMNS).isEmpty()


def test_scan_csv_resolves_columns_by_name(spark, tmp_path):
    schema = {"latitude": "double", "longitude": "double"}
    (tmp_path / "a.csv").write_text(
        "\N{BYTE ORDER MARK}Longitude,note,latitude\n70,x,30\n"
    )
    assert values(scan_csv(spark, str(tmp_path), schema)) == [(30.0, 70.0)]
    with pytest.raises(ValueError, match="lacks city"):
        scan_csv(spark, str(tmp_path), {"city": "string"})
    (tmp_path / "b.csv").write_text("latitude,note,longitude\n30,x,70\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path), schema).collect()


def test_append_csv_preserves_load_order_without_duplicate_headers(spark, tmp_path):
    for load_id, row_id in [("a", 1), ("b", 2), ("b", 2)]:
        append_csv(
            create_df(spark, to_ddl(COLUMNS), [(row_id, "x", 1.0, NOON)]),
            str(tmp_path),
            load_id,
        )
    parsed_df = parse_csv_lines(scan_csv_lines(spark, str(tmp_path)), COLUMNS)
    assert [
        row.id for row in valid_records(parsed_df).orderBy("line_id").collect()
    ] == [1, 2]
    assert broken_lines(parsed_df).isEmpty()


def test_line_ids_preserve_file_order_across_input_splits(spark, tmp_path):
    lines = [f"{row_id},x,1," for row_id in range(3000)]
    (tmp_path / "feed.csv").write_text("\r\n".join(lines))
    with settings(spark, files_maxPartitionBytes="3000"):
        lines_df = scan_csv_lines(spark, str(tmp_path / "feed.csv"))
        assert lines_df.rdd.getNumPartitions() > 5
        assert [row.line_text for row in lines_df.orderBy("line_id").collect()] == lines


@given(st.lists(st.text(SPECIAL_CHARS + "\r\x00"), min_size=1), st.booleans())
@example(
    ['"', '""', '"a', 'a"', '",', ',"', '" ', ' "', '\\"', "\r", "\x00", "x" * 50_000],
    False,
)
def test_parses_lines_written_by_python_csv_module(spark, names, quote_all):
    def to_csv_line(name):
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, quoting=quoting).writerow([7, name, 1.5, name])
        return buffer.getvalue().removesuffix("\r\n")

    records = sorted(
        valid_records(parse_lines(spark, *map(to_csv_line, names))).collect()
    )
    assert [row[1:] for row in records] == [
        (7, name or None, 1.5, name or None) for name in names
    ]


@pytest.mark.parametrize(
    "line",
    [
        '1,"open,2,t',
        '1,x,2,"open',
        '1,"a"b,2,t',
        "1,x,2",
        "1,x,2,t,",
        "1.0,x,2,t",
        f"{2**63},x,2,t",
    ]
    + [f"1,x,{value},t" for value in INVALID_DECIMALS],
)
def test_malformed_line_is_quarantined_without_affecting_later_lines(spark, line):
    parsed_df = parse_lines(spark, line, '+2,5" pipe,-.5e1,', ",,NaN,")
    assert values(broken_lines(parsed_df)) == [(1, "feed.csv", line)]
    assert sorted(valid_records(parsed_df).collect()) == [
        (2, 2, '5" pipe', -5.0, None),
        (3, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "body",
    [
        '{"results": [{"value": 1}]',
        '{"results": [{"value": 1}]} trailing',
        '{"results": [{"value": 1}]}{}',
        '{"results": [{"value": 1}],}',
        '{"results": [{"value": 1}, {"value": NaN}]}',
        '{"results": [{"value": 1}]}, "more": {}',
        '[{"results": [{"value": 1}]}]',
    ],
)
def test_partially_valid_json_body_yields_no_measurements(spark, body):
    responses_df = table(spark, "station_responses", [{"body": body}])
    assert station_json.flatten_measurements(responses_df).isEmpty()
    assert station_json.log_failed_responses(responses_df) == 1


def test_flatten_measurements_extracts_only_numeric_values_from_objects(spark):
    elements = [
        json.dumps({"sensorsId": 6, "value": 1}),
        {"sensorsId": 6, "value": "1"},
        None,
        [2],
    ]
    duplicate_key_body = '{"results": [{"sensorsId": 7, "value": 1, "value": 2.5e0}]}'
    responses = [
        {"body": json.dumps({"results": elements})},
        {"body": duplicate_key_body},
    ]
    measurements_df = station_json.flatten_measurements(
        table(spark, "station_responses", responses)
    )
    assert measurements_df.select("instrument_id", "pollutant_value").collect() == [
        *[(None, None), (6, None), (None, None), (None, None)],
        (7, 2.5),
    ]


def test_station_bronze_uses_fallback_fields_and_skips_unmatched_measurements(spark):
    def make_sensor(sensor_id, pollutant):
        return {"id": sensor_id, "parameter": {"name": pollutant, "units": "µg/m³"}}

    sensors = [make_sensor(1, "o3"), make_sensor(2, "o3"), make_sensor(1, "pm25")]
    page = {"results": [{"id": 5, "name": "Depot", "locality": "", "sensors": sensors}]}
    measurements = [
        {
            "sensorsId": 0,
            "sensors_id": 1,
            "value": 7,
            "datetime": {"utc": "", "local": "noon"},
        },
        {"sensorsId": 2, "value": 8},
        {"sensorsId": 3, "value": 9},
    ]
    response = {
        "request_path": "/locations/5/latest",
        "body": json.dumps({"results": measurements}),
    }
    invalid_responses = [
        response | {"http_status": 500},
        response | {"request_path": "/locations/005/latest"},
    ]
    bronze_df = station_json.station_bronze(
        table(spark, "station_pages", [{"body": json.dumps(page)}]),
        table(spark, "station_responses", [response, *invalid_responses]),
    )
    assert values(bronze_df) == [
        (5, "Depot", "Depot", "PK", None, None, "pm25", 7.0, "µg/m³", "noon"),
    ]


def test_scan_stations_applies_country_filter_and_limit(spark, awkward_dir):
    pages_path = input_path(awkward_dir, "station_pages")
    assert values(
        station_json.scan_stations(spark, pages_path, limit=2), "location_id"
    ) == [0, 1]
    assert set(
        values(station_json.scan_stations(spark, pages_path, "XA"), "country_code")
    ) == {"XA"}


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_read_input_supports_csv_config_tables(spark, tmp_path):
    lines = ["city,list_order,latitude,longitude", "Alba,1,28.5,69.25"]
    (tmp_path / "city_centroids.csv").write_text("\r\n".join(lines) + "\r\n")
    assert values(read_input(spark, str(tmp_path), "city_centroids")) == [
        ("Alba", 1, 28.5, 69.25)
    ]
    (tmp_path / "health_advisories.csv").write_text(
        "aqi_category,advice\r\nGood,Go\r\n"
    )
    assert values(read_input(spark, str(tmp_path), "health_advisories")) == [
        ("Good", "Go")
    ]


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_folder = new_scratch_folder(spark)
    with scratch_scope():
        (scoped_folder,) = run_concurrently(spark, lambda: new_scratch_folder(spark))
    folders = outer_folder, scoped_folder, new_scratch_folder(spark)
    assert [SharedPath(spark, folder).exists() for folder in folders] == [
        True,
        False,
        True,
    ]


def test_iteration_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    second_df = checkpoint.store(first_df.selectExpr("id + 1 AS id"))
    assert not SharedPath(spark, first_df.inputFiles()[0]).exists()
    assert values(second_df, "id") == [1, 2, 3]
