"""Parquet catalog tables with surrogate ids, audit timestamps and idempotent writes."""

import uuid
from collections.abc import Callable, Collection
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, greatest, lit

from hazeline.functions.sql_text import literal
from hazeline.functions.times import utc_literal, utc_now
from hazeline.operators.cleaning import with_audit_time
from hazeline.operators.numbering import with_sparse_id, with_surrogate_id
from hazeline.schemas import Columns, to_ddl
from hazeline.session import cached, spreading_large_files
from hazeline.sources.catalog import (
    append_table,
    rebuild_table,
    replace_partitions,
    scan_table,
)
from hazeline.sources.counting import Counts, Metrics
from hazeline.sources.parquet import empty_frame, scan_parquet
from hazeline.sources.paths import SharedPath
from hazeline.sources.staging import Staging

# Partition values are strings because faulty clocks produce dates outside Python's range.
PartitionValues = Collection[str | None]

# The segment that holds a day's compacted loads, and the target minimum rows per compacted file.
COMPACTED = "compacted"
ROWS_PER_FILE = 500_000


class PartitionSpec(NamedTuple):
    """A partition column, usually a calendar period, and the SQL expression that derives it."""

    name: str
    kind: str
    expression: str

    def of(self, rows: DataFrame) -> PartitionValues:
        """Collect the distinct partition values of `rows`."""
        periods = rows.selectExpr(f"STRING({self.expression})").distinct()
        return [period for (period,) in periods.collect()]

    def among(self, periods: PartitionValues, rows: DataFrame) -> Column:
        """Build a null-safe predicate matching `rows` in `periods`. Supports partition pruning."""
        partition_col = expr(
            self.name if self.name in rows.columns else self.expression
        )
        literals = [
            lit(str(period)).cast(self.kind) for period in periods if period is not None
        ]
        return (partition_col.isNotNull() & partition_col.isin(literals)) | (
            partition_col.isNull() & lit(None in periods)
        )


LOAD_DATE = PartitionSpec("load_date", "date", "load_date")


class BatchKey(NamedTuple):
    """A micro-batch identifier. Numbering starts at 0, and only the latest can be replayed."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:012d}"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and partitioning: by `period`, `by_load` or unpartitioned.

    `id_column` and `audit_column` are added to `columns` and populated on write. A `by_load`
    table is partitioned by load date, with one segment subpartition per load.
    """

    namespace: str
    name: str
    columns: Columns
    period: PartitionSpec | None = None
    by_load: bool = False
    id_column: str | None = None
    audit_column: str | None = None

    @property
    def stored_columns(self) -> Columns:
        """The id, data and audit columns, excluding load metadata and partition columns."""
        schema = {
            self.id_column: "bigint",
            **self.columns,
            self.audit_column: "timestamp_ntz",
        }
        return {name: data_type for name, data_type in schema.items() if name}

    @property
    def file_columns(self) -> Columns:
        """All columns except the partition columns."""
        return (
            {**self.stored_columns, "load_id": "string"}
            if self.by_load
            else self.stored_columns
        )

    @property
    def partition_columns(self) -> Columns:
        """The partition columns, if there are any."""
        if self.period:
            return {self.period.name: self.period.kind}
        return {"load_date": "date", "segment": "string"} if self.by_load else {}


@dataclass(frozen=True)
class Table:
    """A lake table and its state files (`notes`). Supports only one writer at a time."""

    spark: SparkSession
    spec: TableSpec
    name: str
    location: str
    staging: Staging
    notes: SharedPath

    def register(self) -> None:
        """Create the catalog table if it is missing, picking up existing files at its location."""
        table_dir = SharedPath(self.spark, self.location)
        description = f"Air-quality table at {table_dir.absolute()}"
        if self.spark.catalog.tableExists(self.name):
            if self.spark.catalog.getTable(self.name).description != description:
                raise ValueError(
                    f"{self.name} belongs to something else; choose another prefix."
                )
            return
        has_files = table_dir.exists()
        table_dir.make_folder()
        partition_columns = self.spec.partition_columns
        partition_clause = (
            f"PARTITIONED BY ({to_ddl(partition_columns)})" if partition_columns else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl(self.spec.file_columns)}) USING parquet "
            f"{partition_clause} LOCATION {literal(table_dir.absolute())} COMMENT {literal(description)}"
        )
        if partition_columns and has_files:
            self.spark.catalog.recoverPartitions(self.name)

    def require_whole(self) -> None:
        """Raise OSError if an interrupted or in-progress write has left the table incomplete."""
        if self.staging.unpublished():
            raise OSError(f"{self.name} is half rewritten; let that job finish.")
        if (self.notes / "replacing").read_note():
            raise OSError(
                f"{self.name} is half replaced; let that job finish, or run it again."
            )

    def read(
        self, periods: PartitionValues | None = None, without: PartitionValues = ()
    ) -> DataFrame:
        """Read the stored columns of partitions in `periods` (default: all), except `without`."""
        df = scan_table(self.spark, self.name)
        if periods is not None:
            df = df.filter(self.spec.period.among(periods, df))
        if without:
            df = df.filter(~self.spec.period.among(without, df))
        return df.select(*self.spec.stored_columns)

    def periods_of(self, rows: DataFrame) -> PartitionValues | None:
        """Collect the partition values of `rows`. Calendar periods keep the result size bounded."""
        return self.spec.period and self.spec.period.of(rows)

    def next_id(self) -> int:
        """Return the next id saved by the last write, or scan for it after an interrupted write."""
        if saved_id := (self.notes / "next_id").read_note():
            return saved_id
        if not SharedPath(self.spark, f"{self.location}/*").exists():
            return 1
        return (self.read().agg(F.max(self.spec.id_column)).first()[0] or 0) + 1

    def next_batch(self, stream: str) -> int:
        """Return the number of the stream's first batch that is not fully written to the table."""
        last_started, _ = (self.notes / f"begun/{stream}").read_note() or (0, None)
        return max(last_started, (self.notes / f"next_batch/{stream}").read_note() or 0)

    def append(
        self,
        rows: DataFrame,
        metrics: Metrics = (),
        load_id: BatchKey | str | None = None,
    ) -> Counts:
        """Append rows. For a `by_load` table, the write is idempotent per `load_id`.

        Rerunning a named load overwrites its previous output. A committed micro-batch or an
        already compacted load is left unchanged.
        """
        self.finish_rewrite()
        self.require_whole()
        insert = replace_partitions if load_id and self.spec.by_load else append_table
        write = partial(insert, name=self.name)
        if not self.spec.by_load:
            return self._write(self._by_period(rows), write, metrics)

        load_columns = self._place_of_load(rows, load_id)
        if load_id and self._holds(load_id, rows.withColumns(load_columns)):
            return self._write(
                self._placed(rows.limit(0), load_columns), write, metrics
            )
        if self.spec.id_column in (None, *rows.columns):
            counts = self._write(self._placed(rows, load_columns), write, metrics)
        else:
            with cached(rows):
                rows_with_ids = with_surrogate_id(
                    rows, self.spec.id_column, self.next_id()
                )
                counts = self._write(
                    self._placed(rows_with_ids, load_columns), write, metrics
                )
        if isinstance(load_id, BatchKey):
            (self.notes / f"next_batch/{load_id.stream}").write_note(load_id.number + 1)
        return counts

    def replace(
        self, rows: DataFrame, metrics: Metrics = (), gathered: bool = False
    ) -> Counts:
        """Overwrite the table with `rows`, which must not derive from it. Ids restart at 1.

        Existing data is deleted first, so the table is marked incomplete until the write ends.
        Set `gathered` to skip the shuffle when rows are already clustered by partition.
        """
        self.finish_rewrite()
        if self.spec.by_load:
            rows = self._placed(rows, self._place_of_load(rows, load_id=None))
        (self.notes / "replacing").write_note(True)
        write = partial(rebuild_table, name=self.name)
        counts = self._write(
            self._by_period(rows, gathered), write, metrics, first_id=1
        )
        (self.notes / "replacing").write_note(False)
        return counts

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(empty_frame(self.spark, self.spec.columns))

    def read_to_rewrite(self, periods: PartitionValues | None) -> DataFrame:
        """Publish any pending rewrite, then read `periods` as input for the next `rewrite`."""
        self.finish_rewrite()
        self.require_whole()
        return self.read(periods)

    def rewrite(
        self,
        rows: DataFrame,
        periods: PartitionValues | None,
        metrics: Metrics = (),
        change: str | None = None,
        gathered: bool = False,
    ) -> Counts:
        """Overwrite `periods`, or the whole table, with `rows`, which may derive from the table.

        Plain Parquet has no transactions, so rows are staged and then published. If the job fails
        in between, the next writer republishes them. `change` is an idempotency key: repeating
        the most recent one is a no-op, so replays are safe even when they increment counts.

        Set `gathered` to publish without a shuffle when rows are already clustered by partition,
        such as after reading the table and applying only narrow transformations.
        """
        self.finish_rewrite()
        last_manifest = self.staging.sealed()
        if change and last_manifest and last_manifest.change == change:
            return {}
        partition_expr = self.spec.period.expression if self.spec.period else "0"
        periods_metric = expr(
            f"collect_set(coalesce(string({partition_expr}), 'None')) AS filled"
        )
        metrics = metrics if periods is None else [periods_metric, *metrics]
        with spreading_large_files(self.spark) if gathered else nullcontext():
            counts = self._write(rows, self.staging.write, metrics)
        written_periods = set(counts.pop("filled", ()))
        empty_periods = (
            None
            if periods is None
            else [literal(p) for p in periods if str(p) not in written_periods]
        )
        self.staging.seal(change, empty_periods)
        self.finish_rewrite(gathered)
        return counts

    def compact_loads(self) -> Counts:
        """Compact the files of every load date except the latest, preserving ids and values."""
        self.finish_rewrite()
        self.require_whole()
        table_df = scan_table(self.spark, self.name)
        has_uncompacted = bool_or(col("segment") != COMPACTED)
        status_by_day = (
            table_df.groupBy("load_date")
            .agg(has_uncompacted.alias("loose"))
            .orderBy("load_date")
        )
        closed_days = status_by_day.selectExpr("STRING(load_date)", "loose").collect()[
            :-1
        ]
        if not (
            days := [day for day, needs_compaction in closed_days if needs_compaction]
        ):
            return {"days": 0, "rows": 0}
        rows = table_df.filter(LOAD_DATE.among(days, table_df)).drop("segment")
        counts = self.staging.write(
            rows.hint("rebalance", "load_date"), partition_by="load_date"
        )
        self.staging.seal(change=None, emptied=list(map(literal, days)))
        self.finish_rewrite()
        return {"days": len(days), **counts}

    def finish_rewrite(self, gathered: bool = False) -> None:
        """Publish any staged rows that have not been published yet."""
        manifest = self.staging.unpublished()
        if not manifest:
            return
        staged_df = scan_parquet(
            self.spark, self.staging.rows_path, self.spec.file_columns
        )
        if self.spec.by_load:
            for day in manifest.emptied:
                day_df = staged_df.filter(f"load_date = {day}").drop("load_date")
                repartitioned_df = day_df.repartition(
                    max(1, day_df.count() // ROWS_PER_FILE)
                )
                compacted_df = repartitioned_df.withColumn("segment", lit(COMPACTED))
                rebuild_table(
                    compacted_df, self.name, partition=f"load_date = {day}, segment"
                )
        elif manifest.emptied is None:
            rebuild_table(self._by_period(staged_df, gathered), self.name)
        else:
            replace_partitions(self._by_period(staged_df, gathered), self.name)
            for period in manifest.emptied:
                partition = f"{self.spec.period.name} = {period}"
                rebuild_table(staged_df.limit(0), self.name, partition=partition)
        self.staging.mark_published(manifest)

    def _by_period(self, rows: DataFrame, gathered: bool = False) -> DataFrame:
        if partition_spec := self.spec.period:
            # Rebalancing avoids small files while still splitting skewed partitions.
            df = rows.withColumn(partition_spec.name, expr(partition_spec.expression))
            return df if gathered else df.hint("rebalance", partition_spec.name)
        return rows

    def _place_of_load(
        self, rows: DataFrame, load_id: BatchKey | str | None
    ) -> dict[str, Column]:
        """Build a load's metadata and partition columns. `rows` may supply its own metadata."""
        audit_column = self.spec.audit_column
        if audit_column in rows.columns:
            load_time = col(audit_column)
        else:
            load_time = utc_literal(
                self._first_attempt(load_id) if load_id else utc_now()
            )
        if "load_id" in rows.columns and not load_id:
            load_id_col = col("load_id")
        else:
            load_id_col = lit(str(load_id or f"load-{uuid.uuid4().hex}"))
        load_columns = {
            "load_date": load_time.cast("date"),
            "load_id": load_id_col,
            "segment": load_id_col,
        }
        return (
            load_columns | {audit_column: load_time} if audit_column else load_columns
        )

    def _placed(self, rows: DataFrame, load_columns: dict[str, Column]) -> DataFrame:
        return rows.drop(*set(rows.columns) - set(self.spec.file_columns)).withColumns(
            load_columns
        )

    def _first_attempt(self, load_id: BatchKey | str) -> datetime:
        """Get or record the time of a load's first attempt, so retries use the same load date."""
        source_id, batch_id = load_id if isinstance(load_id, BatchKey) else (load_id, 0)
        state_file = self.notes / f"begun/{source_id}"
        last_started, started_at = state_file.read_note() or (-1, None)
        if last_started < batch_id:
            started_at = utc_now().isoformat()
            state_file.write_note([batch_id, started_at])
        return datetime.fromisoformat(started_at)

    def _holds(self, load_id: BatchKey | str, rows: DataFrame) -> bool:
        """Return whether the load is a committed micro-batch or has already been compacted."""
        if isinstance(load_id, BatchKey) and load_id.number < self.next_batch(
            load_id.stream
        ):
            return True
        if not self.staging.was_used():
            return False
        for day in LOAD_DATE.of(rows):
            segment = SharedPath(
                self.spark, f"{self.location}/load_date={day}/segment={COMPACTED}"
            )
            if segment.exists():
                load_ids_df = scan_parquet(
                    self.spark, str(segment), {"load_id": "string"}
                )
                if not load_ids_df.filter(col("load_id") == str(load_id)).isEmpty():
                    return True
        return False

    def _write(
        self,
        rows: DataFrame,
        write: Callable[..., Counts],
        metrics: Metrics,
        first_id: int | None = None,
    ) -> Counts:
        """Add missing audit timestamps and ids, call `write`, and save the next available id."""
        if (self.notes / "streamed").read_note():
            (self.notes / "streamed").write_note(False)
        audit_column = self.spec.audit_column
        id_column = self.spec.id_column
        if audit_column and audit_column not in rows.columns:
            rows = with_audit_time(rows, audit_column)
        if not id_column:
            return write(rows, metrics=metrics)
        first_id = first_id or self.next_id()
        (self.notes / "next_id").write_note(None)
        last_id = greatest(F.max(id_column), lit(first_id - 1)).alias("last_id")
        counts = write(
            with_sparse_id(rows, id_column, first_id), metrics=[last_id, *metrics]
        )
        (self.notes / "next_id").write_note(counts.pop("last_id") + 1)
        return counts
