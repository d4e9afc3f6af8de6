"""Tests that each stream converges to its batch result despite out-of-order rows and failures."""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkRuntimeError, StreamingQueryException

from hazeline.cli import COMMANDS
from hazeline.jobs.dashboard import refresh_dashboard
from hazeline.schemas import SENSOR_READING_SCHEMA
from hazeline.sources import catalog, live
from hazeline.sources.inputs import input_path, read_input, stream_input
from hazeline.sources.journal import Journal, JournalSpec
from hazeline.sources.lake import BRONZE_SENSORS, GOLD
from hazeline.sources.tables import Table
from hazeline.streaming import alerts, boards, flow, ingest, monitor
from tests.awkward_data import awkward_tables
from tests.support import (
    NOON,
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    noon_plus,
    fill_row_defaults,
    counting_rows,
    stopping,
    values,
    write_inputs,
)

# Maps each streaming command to its sink table and the name of the reference SQL it must match.
STREAMS = {
    "stream-alerts": (alerts.ALERTS, "stream_alerts"),
    "stream-episodes": (alerts.ALERT_EPISODES, "stream_alert_episodes"),
    "stream-measurements": (ingest.MEASUREMENT_HISTORY, "stream_new_measurements"),
    "stream-sensor-silver": (live.LIVE_SENSOR_SILVER, "stream_sensor_silver"),
    "stream-station-silver": (live.LIVE_STATION_SILVER, "station_silver"),
    "stream-gold": (live.LIVE_GOLD, "bronze_to_gold"),
    "stream-city-daily": (boards.CITY_METRICS, "stream_city_daily"),
    "stream-city-trend": (boards.CITY_TREND, "stream_city_trend"),
    "stream-sensor-status": (boards.SENSOR_STATUS, "stream_sensor_status"),
    "stream-monitor": (monitor.MONITOR_METRICS, "stream_monitor"),
}


class FileStreamHarness:
    """Run a streaming command against file source directories populated by the test."""

    def __init__(self, command, lake, input_dir, config_dir, **options):
        self.command = COMMANDS[command]
        self.lake = lake
        self.folder = input_dir
        self.arguments = options | {
            parameter: read_input(lake.spark, config_dir, name)
            for parameter, name in self.command.tables.items()
        }
        for name in self.command.streams.values():
            Path(input_path(input_dir, name)).mkdir()

    def deliver(self, name, rows):
        source_dir = Path(input_path(self.folder, name))
        pq.write_table(
            to_arrow_table(name, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )

    def deliver_third(self, offset):
        for name in self.command.streams.values():
            self.deliver(
                name, fill_row_defaults(name, awkward_tables()[name])[offset::3]
            )

    def run(self):
        streams = {
            parameter: stream_input(
                self.lake.spark, self.folder, name, files_per_batch=1
            )
            for parameter, name in self.command.streams.items()
        }
        query = self.command.job(
            lake=self.lake, every_seconds=None, **streams, **self.arguments
        )
        query.awaitTermination()

    def run_with_stops(self, write=(catalog, "_insert")):
        """Process all rows, simulating one failure after a write and one just before a commit."""
        self.deliver_third(0)
        self.run()
        self.deliver_third(1)
        with stopping(*write), pytest.raises(StreamingQueryException, match="Stop"):
            self.run()
        self.run()
        flow.compact_lake(self.lake)
        (checkpoint_dir,) = Path(
            self.lake.path("checkpoints").removeprefix("file:")
        ).iterdir()
        for last_commit in checkpoint_dir.glob("commits/*1*"):
            last_commit.unlink()
        self.deliver_third(2)
        self.run()


@pytest.fixture
def feed(lake, tmp_path, awkward_dir):
    return lambda command, **options: FileStreamHarness(
        command, lake, str(tmp_path), awkward_dir, **options
    )


@pytest.mark.parametrize("command", STREAMS)
def test_stream_matches_batch_result_after_failures(feed, lake, awkward_dir, command):
    spec, sql_name = STREAMS[command]
    if isinstance(spec, JournalSpec):
        feed(command).run_with_stops(write=(Journal, "append"))
        assert_matches_sql(lake.journal(spec).read(), sql_name, awkward_dir)
    else:
        feed(command).run_with_stops()
        assert_matches_sql(lake.table(spec).read(), sql_name, awkward_dir)


def test_dashboard_refresh_merges_streamed_silver_once(spark, feed, lake, awkward_dir):
    rows = [
        {"recorded_at": noon_plus(minutes=n), "aqi_value": float(n % 400)}
        for n in range(10_000)
    ]
    rows += [
        {"sensor_id": None},
        {"recorded_at": None},
        {"sensor_id": "s2", "city": None},
    ]
    stream = feed("stream-gold")
    for batch in (rows, rows[-100:]):
        stream.deliver("sensor_readings", batch)
    stream.run()
    advisories_df = read_input(spark, awkward_dir, "health_advisories")
    with counting_rows(spark) as row_counts:
        views = refresh_dashboard(lake, advisories_df, count_layers=True)
    assert dict(views["layer_counts"].collect())["silver"] == len(rows)
    assert values(views["headline"], "total_readings") == [len(rows) - 1]
    assert row_counts["shuffled"] < 1.3 * len(rows) and row_counts["read"] < 5 * len(
        rows
    )


def poll(time):
    body = {"results": [{"sensorsId": 1, "value": 5, "datetime": {"utc": str(time)}}]}
    return {"request_path": "/locations/1/latest", "body": json.dumps(body)}


@pytest.mark.parametrize(
    "command", sorted({*STREAMS} - {"stream-alerts", "stream-sensor-status"})
)
def test_rows_written_per_batch_do_not_grow_with_table_size(spark, feed, command):
    stream, rows_written = feed(command), []

    def run_batch(row_indices):
        rows = [
            {
                "sensor_id": f"s{n}",
                "city": f"c{n % 2}",
                "severity": "HAZARDOUS",
                "pm25": 1.0 + n,
            }
            | {"recorded_at": noon_plus(minutes=20 * n)}
            | poll(noon_plus(minutes=20 * n))
            for n in row_indices
        ]
        for name in stream.command.streams.values():
            stream.deliver(name, rows)
        stream.run()

    for history in (range(20), range(20, 200)):
        run_batch(history)
        with counting_rows(spark) as row_counts:
            run_batch([0])
        rows_written.append(row_counts["written"])
    assert 0 < rows_written[0] == rows_written[1] < 12


def test_out_of_range_timestamps_do_not_fail_stream(feed, lake):
    timestamps = ["0001-01-01T00:00:00+05:00", "9999-12-31T23:00:00-05:00"]
    stream = feed("stream-measurements")
    for _ in range(2):
        stream.deliver("station_responses", list(map(poll, timestamps)))
        stream.run()
        flow.compact_lake(lake)
    assert values(lake.journal(ingest.MEASUREMENT_HISTORY).read(), "times_seen") == [
        2,
        2,
    ]


def test_ingest_reads_each_batch_once(spark, feed, lake):
    stream = feed("ingest-sensors", load_table=True)
    stream.deliver("device_feed", [{"recorded_at": str(NOON)}] * 2000)
    with counting_rows(spark) as row_counts:
        stream.run()
    assert 2000 <= row_counts["read"] < 2200
    assert values(lake.read(BRONZE_SENSORS), "reading_id") == list(range(1, 2001))


def test_ingest_keeps_table_csv_and_alerts_consistent_after_failures(
    feed, lake, awkward_dir
):
    feed("ingest-sensors", load_table=True).run_with_stops()
    bronze_df = lake.read(BRONZE_SENSORS)
    assert_matches_sql(bronze_df, "sensor_ingest_stream", awkward_dir)
    assert_matches_sql(lake.table(alerts.ALERTS).read(), "stream_alerts", awkward_dir)
    assert len(set(values(bronze_df, "reading_id"))) == bronze_df.count()
    csv_rows = values(lake.read(BRONZE_SENSORS, from_csv=True), *SENSOR_READING_SCHEMA)
    assert_same_rows(
        csv_rows, values(bronze_df.replace("", None), *SENSOR_READING_SCHEMA)
    )


def test_ingest_continues_during_table_outage_and_backfills(feed, lake, caplog):
    stream = feed("ingest-sensors", load_table=True)
    original_append = Table.append

    def fail_bronze_append(target, *args, **kwargs):
        if target.spec == BRONZE_SENSORS:
            raise PySparkRuntimeError("the table is offline")
        return original_append(target, *args, **kwargs)

    stream.deliver(
        "device_feed", [{"pm25": pm25, "recorded_at": str(NOON)} for pm25 in (1.0, 2.0)]
    )
    with patch.object(Table, "append", fail_bronze_append):
        stream.run()
    assert "the table is offline" in caplog.text
    assert lake.read(BRONZE_SENSORS).isEmpty()
    assert lake.read(BRONZE_SENSORS, from_csv=True).count() == 2

    stream.deliver(
        "device_feed", [{"message_id": 3, "pm25": 3.0, "recorded_at": str(NOON)}]
    )
    stream.run()
    ordered_df = (
        lake.read(BRONZE_SENSORS).orderBy("reading_id").select("pm25", "recorded_at")
    )
    assert ordered_df.collect() == [(1.0, NOON), (2.0, NOON), (3.0, NOON)]


def test_correction_removes_stale_city_day_from_gold(feed, lake):
    stream = feed("stream-gold")
    for reading_id, city, expected_cities in [
        (2, "Alba", ["Alba"]),
        (3, "Dara", ["Dara"]),
        (4, None, []),
    ]:
        correction = {"reading_id": reading_id, "city": city}
        outdated = {"reading_id": 1}
        stream.deliver("sensor_readings", [correction, outdated])
        stream.run()
        assert values(lake.read(GOLD), "city") == expected_cities


def test_late_alert_merges_two_episodes_across_days(feed, lake):
    def make_alerts(hours):
        return [
            {"severity": "HAZARDOUS", "recorded_at": noon_plus(hours=hour)}
            for hour in hours
        ]

    stream = feed("stream-episodes")
    stream.deliver("sensor_readings", make_alerts([11.5, *range(13, 80)]))
    stream.run()
    assert values(lake.journal(alerts.ALERT_EPISODES).read(), "alert_count") == [1, 67]
    stream.deliver("sensor_readings", make_alerts([12.5]))
    stream.run()
    episodes_df = lake.journal(alerts.ALERT_EPISODES).read()
    assert values(episodes_df) == [
        ("s1", noon_plus(hours=11.5), noon_plus(hours=79), 69, 42.0)
    ]


def test_monitor_reads_stored_aggregates_once_per_batch(
    spark, feed, lake, tmp_path_factory
):
    rows = [
        {
            "sensor_id": f"s{n % 3}",
            "pm25": (n / 100) ** 2,
            "recorded_at": noon_plus(minutes=n),
        }
        for n in range(3000)
    ]
    rows += [{column: None} for column in ("sensor_id", "city", "pm25", "recorded_at")]
    rows += [
        {"pm25": float("nan")},
        {"pm25": -0.0},
        {"sensor_id": "silent", "pm25": None},
    ]
    stream = feed("stream-monitor")
    for batch_count in (1, 2):
        stream.deliver("silver_history", rows)
        with counting_rows(spark) as row_counts:
            stream.run()
        assert row_counts["read"] < (1.2 + batch_count) * len(rows)
    stream.deliver("silver_history", [])
    stream.run()
    full_history_dir = write_inputs(
        tmp_path_factory.mktemp("history"), silver_history=rows * 2
    )
    assert_matches_sql(
        monitor.current_monitor_metrics(lake), "stream_monitor", full_history_dir
    )


def test_monitor_returns_default_metrics_before_first_batch(feed, lake):
    feed("stream-monitor").run()
    assert values(monitor.current_monitor_metrics(lake)) == [
        (0, None, None, 0, None, 0)
    ]
