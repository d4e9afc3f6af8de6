"""Tests for batch job outputs and metrics on initial runs, reruns and recovery after a failure."""

import logging
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, input_file_name

from hazeline.analytics import summary
from hazeline.jobs import bronze, dashboard, flows, gold, silver
from hazeline.operators.gold import city_daily
from hazeline.operators.silver import build_silver
from hazeline.plans import load_reference_sql
from hazeline.schemas import CITY_DAY_SCHEMA, CLEAN_READING_SCHEMA
from hazeline.sources import tables
from hazeline.sources.csv_files import write_csv
from hazeline.sources.inputs import input_path, read_input
from hazeline.sources.lake import (
    BRONZE_SENSORS,
    BRONZE_STATIONS,
    GOLD,
    LAYERS,
    SILVER,
    Lake,
    csv_columns,
)
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    noon_plus,
    counting_rows,
    connect_duckdb,
    settings,
    stopping,
    table,
    values,
    write_inputs,
)


@pytest.fixture
def read(spark, awkward_dir):
    return lambda name: read_input(spark, awkward_dir, name)


@pytest.fixture
def ask(awkward_dir):
    """Return a function that runs a DuckDB query with the named reference SQL as CTE `r`."""
    connection = connect_duckdb(awkward_dir)
    return lambda name, query: connection.sql(
        f"WITH r AS ({load_reference_sql(name)}) {query}"
    ).fetchall()


@pytest.fixture
def feeds(awkward_dir):
    return {
        "sensors_at": input_path(awkward_dir, "sensor_readings"),
        "stations_at": input_path(awkward_dir, "station_readings"),
    }


@pytest.fixture
def csv_feeds(awkward_dir, tmp_path):
    """Write each feed's CSV lines to a file and return the paths."""
    for feed in bronze.CSV_FEEDS:
        query = f"SELECT line_text FROM bronze_csv_lines WHERE feed = '{feed}' ORDER BY line_id"
        lines = [line for (line,) in connect_duckdb(awkward_dir).sql(query).fetchall()]
        (tmp_path / f"{feed}.csv").write_text("\n".join(lines), encoding="utf-8")
    return {f"{feed}_at": str(tmp_path / f"{feed}.csv") for feed in bronze.CSV_FEEDS}


def test_silver_overwrites_csv_and_appends_to_table(lake, read, ask, feeds, caplog):
    for _ in range(2):
        counts = silver.run_silver(
            lake, read("city_centroids"), **feeds, table_load="append"
        )
    audit_query = "SELECT silver_rows, silver_sensor_rows, silver_station_rows, timeless_rows FROM r"
    assert [tuple(counts.values())] == ask("run_audit", audit_query)
    assert f"{counts['timeless_rows']} of {counts['silver_rows']} rows" in caplog.text

    table_df = lake.read(SILVER)
    csv_df = lake.read(SILVER, from_csv=True)
    assert len(set(values(table_df, "clean_id"))) == 2 * counts["silver_rows"]
    last_run_df = table_df.filter(
        table_df.processed_at == csv_df.agg({"processed_at": "max"}).scalar()
    )
    columns = csv_columns(SILVER)
    assert_same_rows(
        csv_df.collect(), last_run_df.select(*columns).replace("", None).collect()
    )


def test_silver_from_csv_files(lake, read, csv_feeds, awkward_dir):
    silver.run_silver(lake, read("city_centroids"), from_csv=True, **csv_feeds)
    assert_matches_sql(lake.read(SILVER, from_csv=True), "csv_to_silver", awkward_dir)


def test_silver_from_tables_with_upper_case_columns(lake, read, awkward_dir):
    for name in ("sensor_readings", "station_readings"):
        df = read(name)
        df.toDF(*map(str.upper, df.columns)).createOrReplaceTempView(f"upper_{name}")
    silver.run_silver(
        lake,
        read("city_centroids"),
        sensors_at="upper_sensor_readings",
        stations_at="upper_station_readings",
        export_csv=False,
        table_load="append",
    )
    assert_matches_sql(lake.read(SILVER), "bronze_to_silver", awkward_dir)


@pytest.mark.parametrize("from_csv", [False, True])
def test_missing_layers_read_as_empty_and_skip_table_load(spark, lake, read, from_csv):
    assert (
        silver.run_silver(lake, read("city_centroids"), from_csv=from_csv)[
            "silver_rows"
        ]
        == 0
    )
    missing_path = lake.path("nothing")
    counts = gold.run_gold(
        lake, from_csv=from_csv, silver_at=missing_path, table_load="append"
    )
    assert counts == {"silver_rows": 0, "gold_rows": 0}
    assert not spark.catalog.databaseExists(f"{lake.prefix}analytics")
    (csv_file,) = Path(lake.csv_path(GOLD).removeprefix("file:")).glob("*.csv")
    assert csv_file.read_text() == ",".join(CITY_DAY_SCHEMA) + "\n"


def test_gold_reports_recent_row_count(spark, lake):
    timestamps = [noon_plus(days=-3), noon_plus(days=-2), noon_plus(days=1), None]
    lake.table(SILVER).append(
        table(spark, "silver_history", [{"recorded_at": ts} for ts in timestamps])
    )
    counts = gold.run_gold(lake, recent_days=2, as_of=noon_plus())
    assert counts == {
        "silver_rows": 4,
        "dated_rows": 3,
        "recent_rows": 2,
        "gold_rows": 2,
    }
    assert lake.read(GOLD, from_csv=True).count() == 2


def test_csv_load_assigns_ids_in_line_order_and_quarantines_malformed_lines(
    lake, ask, csv_feeds
):
    _, counts = bronze.load_csv_files(lake, "sensors", csv_feeds["sensors_at"])
    loaded_df = (
        lake.read(BRONZE_SENSORS).orderBy("reading_id").select("pm25", "recorded_at")
    )
    line_order_query = "SELECT pm25, recorded_at FROM r ORDER BY line_id"
    assert loaded_df.collect() == ask("sensor_csv_load", line_order_query)
    file_names = values(lake.table(bronze.MALFORMED_LINES).read(), "file_name")
    assert len(file_names) == counts["broken_lines"] > 0
    assert all(file_name.endswith("sensors.csv") for file_name in file_names)


def test_station_ingest_writes_csv_and_table(lake, read, ask):
    pages_df = read("station_pages")
    responses_df = read("station_responses")
    _, counts = bronze.ingest_stations(
        lake, pages_df, responses_df, table_load="append"
    )
    ((expected,),) = ask("station_json_to_bronze", "SELECT count(*) FROM r")
    assert counts["bronze_station_rows"] == expected > 0
    assert counts["stations_found"] == 5
    assert lake.read(BRONZE_STATIONS, from_csv=True).count() == expected
    assert len(set(values(lake.read(BRONZE_STATIONS), "raw_id"))) == expected


def test_bronze_to_gold_recovers_from_failure_between_layers(
    lake, read, feeds, awkward_dir
):
    with stopping(flows, "run_silver"), pytest.raises(Stop):
        flows.bronze_to_gold(lake, read("city_centroids"), **feeds)
    flows.bronze_to_gold(lake, read("city_centroids"), **feeds)
    assert_matches_sql(lake.read(SILVER), "bronze_to_silver", awkward_dir)
    assert_matches_sql(lake.read(GOLD), "bronze_to_gold", awkward_dir)


@pytest.mark.parametrize(
    "flow, inputs",
    [
        (flows.warehouse_run, "sensor_readings station_readings"),
        (
            flows.landed_to_gold,
            "device_feed sensor_registry station_pages station_responses city_centroids",
        ),
    ],
)
def test_flow_rerun_adds_no_rows(lake, read, flow, inputs):
    first_run, second_run = (flow(lake, *map(read, inputs.split())) for _ in range(2))
    row_counts = [first_run["bronze_sensor_rows"], first_run["bronze_station_rows"]]
    row_counts += [
        first_run["sensor_rows"] + first_run["station_rows"],
        first_run["gold_rows"],
    ]
    assert first_run == second_run
    assert dict(dashboard.layer_counts(lake).collect()) == dict(zip(LAYERS, row_counts))


def test_upsert_reports_counts_and_recovers_from_failure(lake, read, ask):
    inputs = lake, read("sensor_readings"), read("city_centroids")
    silver.copy_into_silver(lake, read("silver_history"))
    actions_query = (
        "SELECT merge_action, count(*) FROM r WHERE merge_action <> 'kept' GROUP BY 1"
    )
    assert silver.upsert_sensor_readings(*inputs) == dict(
        ask("silver_upsert", actions_query)
    )

    with stopping(tables, "replace_partitions"), pytest.raises(Stop):
        silver.upsert_sensor_readings(*inputs)
    assert silver.upsert_sensor_readings(*inputs)["inserted"] == 0
    expected = ask("silver_upsert", f"SELECT {', '.join(CLEAN_READING_SCHEMA)} FROM r")
    assert_same_rows(
        lake.read(SILVER).select(*CLEAN_READING_SCHEMA).collect(), expected
    )
    assert len(set(values(lake.read(SILVER), "clean_id"))) == len(expected)


def test_cleanup_and_quarantine_report_removed_row_counts(lake, read, ask):
    removed_count = silver.remove_reloaded_copies(lake, read("silver_history"))[
        "removed_rows"
    ]
    assert [(removed_count,)] == ask(
        "silver_rerun_cleanup", "SELECT sum(copies - 1) FROM r"
    )
    reason_counts = dict(
        ask("sensor_rejects", "SELECT reason, count(*) FROM r GROUP BY 1")
    )
    assert silver.quarantine_rejects(lake, read("sensor_readings")) == reason_counts


def test_gold_refresh_preserves_unaffected_city_days(spark, lake):
    rows = [
        {"city": "Alba"},
        {"city": "Dara"},
        {"city": "Dara", "processed_at": noon_plus(hours=1)},
    ]
    lake.table(SILVER).append(table(spark, "silver_history", rows))
    gold.refresh_gold(lake, loaded_before=noon_plus(minutes=1))
    rows_before = lake.read(GOLD).filter("city = 'Alba'").collect()
    assert values(gold.refresh_gold(lake), "city", "new_rows") == [("Dara", 1)]
    assert lake.read(GOLD).filter("city = 'Alba'").collect() == rows_before
    assert values(lake.read(GOLD), "city", "reading_count") == [
        ("Alba", 1),
        ("Dara", 2),
    ]


def test_gold_refresh_matches_full_rebuild_after_city_change_and_backdated_load(
    spark, lake, read
):
    loads = [
        ({"city": "Alba"}, 0),
        ({"city": "Dara"}, 1),
        ({"recorded_at": noon_plus(days=3)}, -5),
    ]
    for reading, offset in loads:
        batch_df = table(spark, "sensor_readings", [reading])
        silver.upsert_sensor_readings(
            lake, batch_df, read("city_centroids"), noon_plus(hours=offset)
        )
        gold.refresh_gold(lake)
        assert values(lake.read(GOLD), *CITY_DAY_SCHEMA) == values(
            city_daily(lake.read(SILVER))
        )
    lake.table(GOLD).clear()
    gold.refresh_gold(lake)
    assert values(lake.read(GOLD), "city") == ["Alba", "Dara"]


def test_silver_overwrite_limits_shuffle_and_splits_large_partition(
    spark, lake, read, tmp_path
):
    rng = random.Random(5)
    rows = [
        {"sensor_id": f"sensor-{n % 100}", "recorded_at": noon_plus(seconds=n // 100)}
        | {"city": rng.choice(["Alba", "Dara"]), "pm25": rng.randrange(3000) / 10}
        for n in range(40_000)
    ]
    path = input_path(write_inputs(tmp_path, sensor_readings=rows), "sensor_readings")
    small_partition_conf = settings(
        spark,
        adaptive_advisoryPartitionSizeInBytes="512k",
        adaptive_coalescePartitions_minPartitionSize="1k",
    )
    with small_partition_conf, counting_rows(spark) as metrics:
        flows.bronze_to_gold(lake, read("city_centroids"), sensors_at=path)
        assert (
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "512k"
        )
    assert metrics["shuffled_bytes"] < 55 * len(rows)
    assert len(lake.read(SILVER).inputFiles()) > 1


def test_silver_preserves_edge_case_rows_with_one_file_per_partition(
    spark, lake, read, feeds
):
    cities_df = read("city_centroids").union(
        read("city_centroids").filter("city = 'Alba'")
    )
    shuffle_conf = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive_coalescePartitions_enabled": False,
    }
    with settings(spark, **shuffle_conf):
        flows.bronze_to_gold(lake, cities_df, **feeds)
    silver_df = lake.read(SILVER)
    expected_df = build_silver(
        read("sensor_readings"), read("station_readings"), cities_df
    )
    assert_same_rows(
        values(silver_df, *CLEAN_READING_SCHEMA),
        values(expected_df, *CLEAN_READING_SCHEMA),
    )
    files_df = silver_df.select("source", "report_date", input_file_name()).distinct()
    assert set(values(files_df.groupBy("source", "report_date").count(), "count")) == {
        1
    }


def test_dashboard_scans_silver_at_most_three_times(spark, lake, read, tmp_path):
    rows = [
        {"recorded_at": noon_plus(minutes=n), "aqi_value": float(n % 400)}
        for n in range(20_000)
    ]
    path = input_path(write_inputs(tmp_path, silver_history=rows), "silver_history")
    with counting_rows(spark) as metrics:
        dashboard.refresh_dashboard(lake, read("health_advisories"), silver_path=path)
    assert len(rows) <= metrics["read"] < 3.3 * len(rows)


@pytest.mark.parametrize("recent", [0, 24, 25, 40])
def test_latest_readings_are_not_limited_to_trend_window(lake, read, tmp_path, recent):
    older_rows = [
        {"sensor_id": None, "recorded_at": noon_plus(days=-age)} for age in range(1, 20)
    ]
    edge_cases = [
        {"recorded_at": None, "aqi_value": 500.0},
        {"city": None, "recorded_at": noon_plus(days=1)},
    ]
    data_dir = write_inputs(
        tmp_path, silver_history=[{}] * recent + older_rows + edge_cases
    )
    path = input_path(data_dir, "silver_history")
    views = dashboard.refresh_dashboard(
        lake, read("health_advisories"), silver_path=path
    )
    assert_matches_sql(views["latest_readings"], "latest_readings", data_dir)


def test_dashboard_and_layer_counts_fall_back_to_csv_after_failed_overwrite(
    lake, read, feeds
):
    run_counts = flows.bronze_to_gold(
        lake, read("city_centroids"), **feeds, export_csv=True
    )
    with pytest.raises(Exception, match="disk full"):
        failing_exprs = [expr("max(STRING(raise_error('disk full'))) AS never")]
        lake.table(SILVER).replace(read("silver_history"), failing_exprs)
    scan = dashboard.scan_with_fallback(lake)
    counts = dict(dashboard.layer_counts(lake).collect())
    assert scan.origin == dashboard.FROM_CSV
    assert scan.silver.count() == counts["silver"] == run_counts["silver_rows"]


def test_csv_to_dashboard_matches_reference_sql(lake, read, csv_feeds, ask):
    cities_df = read("city_centroids")
    advisories_df = read("health_advisories")
    summary_df = flows.csv_to_dashboard(lake, cities_df, advisories_df, **csv_feeds)
    columns = ["origin", *summary_df.columns[3:]]
    expected = ask("csv_to_dashboard", f"SELECT {', '.join(columns)} FROM r")
    assert_same_rows(values(summary_df, *columns), expected)


def test_dashboard_filters_by_city_when_only_csv_exists(spark, lake, read, caplog):
    assert dashboard.scan_with_fallback(lake).gold.isEmpty()
    silver_df = table(
        spark, "silver_history", [{"city": "Dara", "aqi_value": 300.0}, {}, {}]
    )
    write_csv(silver_df.select(*csv_columns(SILVER)), lake.csv_path(SILVER))
    with caplog.at_level(logging.INFO, "hazeline"):
        views = dashboard.refresh_dashboard(lake, read("health_advisories"), ["Alba"])
    headline_df = views["headline"]
    assert values(headline_df, "sensor_rows", "total_readings", "worst_city") == [
        (3, 2, "Alba")
    ]
    assert dashboard.FROM_CSV in caplog.text


def test_dashboard_falls_back_to_csv_when_tables_are_corrupt(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for layer in (SILVER, GOLD):
        Path(lake.table_path(layer)).mkdir(parents=True)
        # Simulate corruption with a file that is not valid Parquet.
        Path(lake.table_path(layer), "part-0.parquet").write_text("damaged")
    assert dashboard.scan_with_fallback(lake).origin == dashboard.FROM_CSV
