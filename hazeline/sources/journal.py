"""Append-only, merge-on-read tables that let each streaming micro-batch write only its own rows.

Each batch is pre-merged and written to its own directory. Readers merge those directories with the
affected partitions of the compacted table. Compaction persists the result of that merge.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazeline.operators.cleaning import dedupe_by_max
from hazeline.operators.joins import lookup_join
from hazeline.schemas import to_ddl
from hazeline.session import materialize
from hazeline.sources.parquet import empty_frame
from hazeline.sources.paths import SharedPath
from hazeline.sources.tables import BatchKey, PartitionValues, Table, TableSpec

Transform = Callable[[DataFrame], DataFrame]

# Streams auto-compact a journal at this many pending batches, which bounds the merge cost on read.
MOST_WAITING_BATCHES = 240

# Optional column for journal tables. If present, it is populated with the batch number.
BATCH_NO_SCHEMA = {"batch_no": "bigint"}


@dataclass(frozen=True)
class JournalSpec:
    """A journal's `table`, its `merge` function, and the `show` transform applied on read.

    `merge` must be associative: merging incrementally must give the same result as merging all rows
    at once. It must not combine rows from different partitions.
    """

    table: TableSpec
    merge: Transform
    show: Transform = lambda rows: rows.drop(*BATCH_NO_SCHEMA)


def latest_per_key(key: Sequence[str]) -> Transform:
    """Return an upsert merge function that keeps the row from the latest batch for each key."""
    return lambda rows: dedupe_by_max(rows, key, "batch_no")


@dataclass(frozen=True)
class Journal:
    """A merge-on-read table that supports one writer at a time and is bound to a single stream."""

    spec: JournalSpec
    table: Table
    register: Callable[[], object]
    folder: SharedPath

    def append(self, rows: DataFrame, key: BatchKey) -> DataFrame:
        """Write a batch and return the stored rows. A replay overwrites the previous attempt."""
        owner_file = self.folder / "stream"
        if owner_file.read_note() is None:
            owner_file.write_note(key.stream)
        elif owner_file.read_note() != key.stream:
            raise ValueError(
                f"{self.table.name} is kept by another stream, or another checkpoint."
            )
        if (
            self.table.staging.unpublished()
            or key.number - self._folded() >= MOST_WAITING_BATCHES
        ):
            self.compact()
        batch_dir = self.folder / str(key.number)
        merged_df = self._merged(rows.withColumn("batch_no", lit(key.number)))
        merged_df.write.parquet(str(batch_dir), "overwrite")
        (batch_dir / "_whole").write_note(True)
        return self._scan([batch_dir])

    def read(
        self,
        periods: PartitionValues | None = None,
        keys: DataFrame | None = None,
        reused: bool = False,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by partition (`periods`) and by `keys`.

        Each action on the result recomputes the merge. With `reused`, partitions that need merging
        are materialized in scratch space, while the others are still read in place.
        """
        self.table.require_whole()
        pending_batches = self._waiting()
        compacted_count = self._folded()
        df = self._scan(pending_batches)
        unchanged_df = None
        if periods is not None:
            df = df.filter(self.spec.table.period.among(periods, df))
        if compacted_count:
            self.register()
            affected_partitions = (
                self.table.periods_of(df) if periods is None else periods
            )
            df = df.union(self.table.read(affected_partitions))
            if periods is None and affected_partitions is not None:
                unchanged_df = _filter_by_keys(
                    self.table.read(without=affected_partitions), keys
                )
        df = _filter_by_keys(df, keys)
        # Batches and the table are each merged on write, so a single source needs no further merge.
        if len(pending_batches) + bool(compacted_count) > 1:
            df = materialize(self._merged(df)) if reused else self._merged(df)
        return self.spec.show(df if unchanged_df is None else df.union(unchanged_df))

    def compact(self) -> int:
        """Merge pending batches into the table and return the number of batches compacted.

        Batch directories are retained for in-flight readers, but later reads ignore them.
        """
        if self.table.staging.unpublished():
            self.register()
            self.table.finish_rewrite()
        if not (pending_batches := self._waiting()):
            return 0
        self.register()
        # Staging removes the previous compaction's manifest, so persist its batch count first.
        (self.folder / "folded").write_note(compacted_count := self._folded())
        pending_df = self._scan(pending_batches)
        affected_partitions = self.table.periods_of(pending_df)
        merged_df = self._merged(pending_df.union(self.table.read(affected_partitions)))
        self.table.rewrite(
            merged_df,
            affected_partitions,
            change=str(compacted_count + len(pending_batches)),
        )
        return len(pending_batches)

    def _folded(self) -> int:
        """Return the number of batches already compacted into the table."""
        manifest = self.table.staging.sealed()
        return (
            int(manifest.change)
            if manifest
            else (self.folder / "folded").read_note() or 0
        )

    def _waiting(self) -> list[SharedPath]:
        batch_dirs = (self.folder / str(batch_no) for batch_no in count(self._folded()))
        return list(
            takewhile(lambda batch_dir: (batch_dir / "_whole").exists(), batch_dirs)
        )

    def _scan(self, batch_dirs: list[SharedPath]) -> DataFrame:
        spark = self.table.spark
        schema = self.spec.table.columns
        if not batch_dirs:
            return empty_frame(spark, schema)
        return spark.read.schema(to_ddl(schema)).parquet(*map(str, batch_dirs))

    def _merged(self, rows: DataFrame) -> DataFrame:
        casts = (
            f"CAST({name} AS {dtype}) {name}"
            for name, dtype in self.spec.table.columns.items()
        )
        return self.spec.merge(rows).selectExpr(*casts)


def _filter_by_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    return (
        rows
        if keys is None
        else lookup_join(rows, keys.distinct(), keys.columns, "left_semi")
    )
