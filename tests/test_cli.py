import inspect
import json
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from hazeline.cli import COMMANDS, OPTIONS, main
from hazeline.jobs.dashboard import latest_views
from hazeline.sources import tables
from hazeline.sources.lake import GOLD, SILVER
from tests.support import (
    NOON,
    to_arrow_table,
    assert_matches_sql,
    noon_plus,
    table,
    values,
    write_inputs,
)


@pytest.mark.parametrize("name", COMMANDS)
def test_command_arguments_match_job_signature(name):
    job, options, tables, streams = COMMANDS[name]
    assert OPTIONS.keys() >= set(options)
    inspect.signature(job).bind(**dict.fromkeys(["lake", *options, *tables, *streams]))


def test_individual_commands_build_gold_from_landed_input(lake, data_root, capsys):
    data_dir = str(data_root / "sf0.001")
    lake_args = ["--lake", lake.root, "--prefix", lake.prefix]
    main(["create-layers", *lake_args])
    main(["ingest-sensors", *lake_args, "--data", data_dir, "--load-table", "--once"])
    main(["ingest-stations", *lake_args, "--data", data_dir, "--table-load", "append"])
    main(["silver", *lake_args, "--data", data_dir])
    main(
        ["gold", *lake_args, "--from-csv", "--no-export-csv", "--table-load", "replace"]
    )
    main(["count-layers", *lake_args])
    assert_matches_sql(lake.read(GOLD), "landed_to_gold", data_dir)
    assert "bronze_stations" in capsys.readouterr().out


def test_incremental_ingestion_updates_dashboard_end_to_end(lake, tmp_path, capsys):
    sensor = {"id": 1, "parameter": {"name": "pm25"}}
    station = {
        "id": 1,
        "name": "Depot",
        "coordinates": {"latitude": 30, "longitude": 70},
    }
    data_dir = write_inputs(
        tmp_path,
        sensor_registry=[{"sensor_id": "s1"}],
        city_centroids=[{"city": "Alba"}],
        health_advisories=[],
        station_pages=[
            {"body": json.dumps({"results": [station | {"sensors": [sensor]}]})}
        ],
    )
    lake_args = ["--lake", lake.root, "--prefix", lake.prefix]
    (tmp_path / "device_feed.parquet").mkdir()

    def ingest_readings(day, recorded_at, station_pm25):
        message = to_arrow_table(
            "device_feed", [{"message_id": day, "recorded_at": recorded_at}]
        )
        pq.write_table(message, tmp_path / f"device_feed.parquet/{day}.parquet")
        payload = {
            "results": [
                {"sensorsId": 1, "value": station_pm25, "datetime": {"utc": str(NOON)}}
            ]
        }
        response = {"request_path": "/locations/1/latest", "body": json.dumps(payload)}
        write_inputs(tmp_path, station_responses=[response])
        with patch.object(tables, "utc_now", lambda: noon_plus(days=day)):
            main(
                [
                    "ingest-sensors",
                    *lake_args,
                    "--data",
                    data_dir,
                    "--load-table",
                    "--once",
                ]
            )
            main(
                [
                    "ingest-stations",
                    *lake_args,
                    "--data",
                    data_dir,
                    "--table-load",
                    "append",
                ]
            )

    ingest_readings(0, str(NOON), 10)
    main(["stream-gold", *lake_args, "--data", data_dir, "--once"])
    # Compaction covers two days: one the stream has already processed and one it has not.
    ingest_readings(1, "0001-01-01T00:00:00+05:00", 20)
    ingest_readings(2, "9999-12-31T23:00:00-05:00", 60)
    main(["compact", *lake_args])
    main(["stream-gold", *lake_args, "--data", data_dir, "--once"])
    main(["dashboard", *lake_args, "--data", data_dir])
    main(["count-layers", *lake_args])

    assert values(lake.read(SILVER), "pm25") == [10.0, 10.0, 10.0, 30.0]
    headline_df = latest_views(lake)["headline"]
    assert values(headline_df, "total_readings", "worst_city") == [(4, "Alba")]
    output = capsys.readouterr().out.replace(" ", "")
    assert all(
        f"|{row}|" in output for row in ("bronze_sensors|3", "silver|4", "gold|3")
    )


def test_dashboard_ranking_uses_gold_date_range(spark, lake, awkward_dir):
    old_reading = {
        "city": "Dara",
        "aqi_value": 400.0,
        "recorded_at": noon_plus(days=-9),
    }
    lake.table(SILVER).append(table(spark, "silver_history", [{}, old_reading]))
    lake_args = ["--lake", lake.root, "--prefix", lake.prefix]
    main(
        [
            "gold",
            *lake_args,
            "--table-load",
            "replace",
            "--recent-days",
            "2",
            "--as-of",
            str(NOON),
        ]
    )
    for options, worst_city in [([], "Alba"), (["--no-use-gold"], "Dara")]:
        main(["dashboard", *lake_args, "--data", awkward_dir, *options])
        headline_df = latest_views(lake)["headline"]
        assert values(headline_df, "total_readings", "worst_city") == [(2, worst_city)]


def test_result_command_uses_date_arguments(spark, sample_dir, tmp_path):
    command = ["result", "gold_recent_days", "--data", sample_dir, "--out"]
    main([*command, str(tmp_path / "now")])
    main([*command, str(tmp_path / "then"), "--as-of", "2025-03-03T18:00"])
    assert spark.read.parquet(str(tmp_path / "now")).isEmpty()
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "then")), "gold_recent_days", sample_dir
    )
    with pytest.raises(SystemExit, match="--train-before"):
        main(["result", "zone_classifier", "--data", sample_dir])


def test_result_command_writes_parquet(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "map")
    main(["result", "station_map", "--data", sample_dir, "--out", output_path])
    assert_matches_sql(spark.read.parquet(output_path), "station_map", sample_dir)


def test_stream_fails_fast_on_missing_input_directory(lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="silver_history"):
        main(["stream-monitor", "--lake", lake.root, "--data", str(tmp_path), "--once"])
