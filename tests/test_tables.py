from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from hazeline.session import scratch_scope
from hazeline.sources import journal, tables
from hazeline.sources.catalog import scan_table
from hazeline.sources.journal import JournalSpec
from hazeline.sources.lake import LAYERS, SILVER, Lake, create_layers
from hazeline.sources.live import BY_DAY
from hazeline.sources.staging import Staging
from hazeline.sources.tables import BatchKey, TableSpec
from tests.support import (
    NOON,
    Stop,
    noon_plus,
    counting_rows,
    create_df,
    settings,
    stopping,
    table,
    values,
)

COLUMNS = {"total": "bigint", "recorded_at": "timestamp_ntz"}
DAILY = TableSpec(
    "clean", "daily", COLUMNS, BY_DAY, id_column="id", audit_column="stored_at"
)
LOADS = TableSpec("raw", "loads", COLUMNS, by_load=True, id_column="id")
TOTALS = JournalSpec(
    TableSpec("clean", "totals", COLUMNS, BY_DAY),
    merge=lambda rows: rows.groupBy("recorded_at").agg(F.sum("total").alias("total")),
)
TODAY = date(2025, 3, 10)
TOMORROW = date(2025, 3, 11)


@pytest.fixture
def rows(spark):
    """Return rows whose column order differs from the table schemas, with one null timestamp."""
    totals = [(NOON, 1), (noon_plus(days=1), 2), (None, 3)]
    return create_df(spark, "recorded_at timestamp_ntz, total bigint", totals)


@pytest.fixture
def daily(lake, rows):
    daily_table = lake.table(DAILY)
    daily_table.append(rows)
    return daily_table


def increment_totals(target, days, change_id=None):
    existing_df = target.read_to_rewrite(days)
    target.rewrite(
        existing_df.withColumn("total", existing_df.total + 10), days, change=change_id
    )


def freeze_time_at_day(day_offset):
    return patch.object(tables, "utc_now", lambda: noon_plus(days=day_offset))


def test_append_matches_columns_by_name_and_keeps_ids_unique(daily, rows):
    assert daily.append(rows.repartition(3)) == {"rows": 3}
    assert values(daily.read(), "total") == [1, 1, 2, 2, 3, 3]
    assert len(set(values(daily.read(), "id"))) == 6
    assert len(set(values(daily.read(), "stored_at"))) == 2


def test_ids_stay_unique_when_append_fails_after_write(daily, rows):
    with stopping(tables, "append_table"), pytest.raises(Stop):
        daily.append(rows)
    daily.append(rows)
    assert len(set(values(daily.read(), "id"))) == 9


def test_append_with_same_load_id_overwrites_load(lake, rows):
    loads = lake.table(LOADS)
    for day, load_id in enumerate(("first", "second", "second")):
        with freeze_time_at_day(day):
            loads.append(rows, load_id=load_id)
    assert set(values(lake.read(LOADS), "load_id")) == {"first", "second"}
    assert len(set(values(loads.read(), "id"))) == loads.read().count() == 6


def test_row_ids_are_contiguous_across_loads(lake, rows):
    for batch_id in range(3):
        lake.table(LOADS).append(
            rows.repartition(7), load_id=BatchKey("feed", batch_id)
        )
    assert values(lake.read(LOADS), "id") == list(range(1, 10))


@pytest.mark.parametrize("step", [(Staging, "write"), (tables, "rebuild_table")])
def test_compaction_keeps_rows_exactly_once_after_failure_and_replay(lake, rows, step):
    loads = lake.table(LOADS)
    for load_index, day in enumerate([0, 0, 1, 2, 2]):
        with freeze_time_at_day(day):
            loads.append(rows.coalesce(1), load_id=f"load{load_index}")
    rows_before = values(loads.read())
    files_before = set(loads.read().inputFiles())
    with stopping(*step), pytest.raises(Stop):
        loads.compact_loads()
    loads.compact_loads()
    assert loads.append(rows, load_id="load0") == {"rows": 0}
    assert loads.compact_loads()["days"] == 0 and values(loads.read()) == rows_before
    files_after = set(loads.read().inputFiles())
    assert (len(files_after), len(files_after & files_before)) == (4, 2)


def test_failed_replace_blocks_table_access_until_retried(lake, daily, rows):
    with pytest.raises(Exception, match="executor lost"):
        daily.replace(rows.filter("isnull(raise_error('executor lost'))"))
    for operation in (lake.read, lake.snapshot, lambda _: daily.append(rows)):
        with pytest.raises(OSError, match="half replaced"):
            operation(DAILY)
    daily.replace(rows)
    assert values(lake.read(DAILY), "total") == [1, 2, 3]


@pytest.mark.parametrize("step", [(Staging, "write"), (tables, "replace_partitions")])
def test_journal_applies_batches_exactly_once_across_compactions(
    lake, rows, monkeypatch, step
):
    monkeypatch.setattr(journal, "MOST_WAITING_BATCHES", 2)
    totals = lake.journal(TOTALS)
    for batch_id in (0, 0, 1, 2):
        totals.append(rows, BatchKey("feed", batch_id))
    assert values(totals.table.read(), "total") == [2, 4, 6]
    with stopping(*step), pytest.raises(Stop):
        totals.compact()
    totals.append(rows, BatchKey("feed", 2))
    totals.append(rows.filter("total = 1"), BatchKey("feed", 3))
    assert values(totals.read(), "total") == [4, 6, 9]
    assert values(totals.read([TODAY, None]), "total") == [4, 9]
    with pytest.raises(ValueError, match="another stream"):
        totals.append(rows, BatchKey("other", 0))


def test_journal_read_shuffles_only_to_merge_separate_writes(spark, lake, rows):
    totals = lake.journal(TOTALS)

    def count_shuffled_rows(df, expected_totals):
        with counting_rows(spark) as row_counts:
            assert values(df, "total") == expected_totals
        return row_counts["shuffled"]

    assert not count_shuffled_rows(totals.read(reused=True), [])
    totals.append(rows.union(rows), BatchKey("feed", 0))
    assert not count_shuffled_rows(totals.read(), [2, 4, 6])
    totals.compact()
    assert not count_shuffled_rows(totals.read([TODAY, None]), [2, 6])
    totals.append(rows.filter("total = 3"), BatchKey("feed", 1))
    assert count_shuffled_rows(totals.read(), [2, 4, 9])
    assert not count_shuffled_rows(totals.read(reused=True), [2, 4, 9])


def test_scratch_lake_drops_namespace_on_scope_exit(spark):
    with scratch_scope():
        table_name = Lake.scratch(spark).table(DAILY).name
    assert not spark.catalog.databaseExists(table_name.partition(".")[0])


def test_replace_overwrites_all_partitions_in_dynamic_overwrite_mode(
    spark, daily, rows
):
    with settings(spark, sources_partitionOverwriteMode="dynamic"):
        daily.replace(rows.filter("total = 2"))
    assert values(daily.read(), "total") == [2]


def test_rewrite_preserves_files_in_other_partitions(daily):
    def list_tomorrow_files():
        return {file for file in daily.read().inputFiles() if str(TOMORROW) in file}

    files_before = list_tomorrow_files()
    increment_totals(daily, [TODAY, None])
    assert values(daily.read(), "total") == [2, 11, 13]
    assert list_tomorrow_files() == files_before != set()


def test_rewrite_resolves_partitions_for_extreme_timestamps(spark, daily):
    timestamps = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31, 23)]
    outliers_df = create_df(
        spark, "recorded_at timestamp_ntz, total bigint", [(ts, 5) for ts in timestamps]
    )
    out_of_range = (
        "TIMESTAMP_NTZ '0000-12-31 19:00:00'",
        "TIMESTAMP_NTZ '+10000-01-01 04:00:00'",
    )
    outliers_df = outliers_df.union(
        spark.sql(f"SELECT explode(array({', '.join(out_of_range)})), 5L")
    )
    daily.append(outliers_df)
    increment_totals(daily, daily.periods_of(outliers_df))
    assert values(daily.read(), "total") == [1, 2, 3, *[15] * 5]


def test_rewrite_with_no_rows_clears_partitions(daily):
    daily.rewrite(daily.read([TODAY]).limit(0), [TODAY, None])
    assert values(daily.read(), "total") == [2]


def test_rewrite_is_idempotent_per_change_id(daily):
    for change_id in ("first", "first", "second"):
        increment_totals(daily, [TODAY], change_id)
    assert values(daily.read(), "total") == [2, 3, 21]


@pytest.mark.parametrize(
    "step",
    [
        (Staging, "write"),
        (Staging, "seal"),
        (tables, "replace_partitions"),
        (Staging, "mark_published"),
    ],
)
def test_retried_change_is_applied_once_after_failure_at_any_step(daily, step):
    with stopping(*step), pytest.raises(Stop):
        increment_totals(daily, [TODAY], "only")
    increment_totals(daily, [TODAY], "only")
    assert values(daily.read(), "total") == [2, 3, 11]


def test_partition_lost_during_publish_is_recovered(spark, lake, daily):
    with stopping(tables, "replace_partitions"), pytest.raises(Stop):
        increment_totals(daily, [TODAY])
    spark.sql(f"ALTER TABLE {daily.name} DROP PARTITION (report_date = '{TODAY}')")
    with pytest.raises(OSError, match="half rewritten"):
        lake.read(DAILY)
    assert values(daily.read_to_rewrite(None), "total") == [2, 3, 11]


def test_partially_overwritten_staging_data_is_not_published(daily, rows):
    increment_totals(daily, None)
    with pytest.raises(Exception, match="executor lost"):
        daily.rewrite(rows.filter("isnull(raise_error('executor lost'))"), None)
    assert values(daily.read_to_rewrite(None), "total") == [11, 12, 13]


def test_new_catalog_registers_existing_lake_files(spark, lake, daily):
    reopened_lake = Lake(spark, lake.root, f"{lake.prefix}again_")
    assert values(reopened_lake.table(DAILY).read()) == values(daily.read())


def test_lake_rejects_tables_registered_by_another_lake(spark, lake, daily, tmp_path):
    with pytest.raises(ValueError, match="another prefix"):
        Lake(spark, str(tmp_path), lake.prefix).table(DAILY)


def test_create_layers_replaces_existing_tables(spark, lake):
    create_layers(lake)
    lake.table(SILVER).append(table(spark, "silver_history", [{}]))
    create_layers(lake)
    for layer in LAYERS.values():
        layer_df = scan_table(spark, f"{lake.prefix}{layer.namespace}.{layer.name}")
        assert layer_df.dtypes == [
            *layer.file_columns.items(),
            *layer.partition_columns.items(),
        ]
        assert layer_df.isEmpty()
