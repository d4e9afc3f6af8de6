"""Data lake storage layout and catalog namespaces for the Bronze, Silver and Gold layers."""

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.sql_text import literal
from hazeline.schemas import (
    CITY_DAY_SCHEMA,
    CLEAN_READING_SCHEMA,
    SENSOR_READING_SCHEMA,
    STATION_READING_SCHEMA,
    Columns,
)
from hazeline.session import register_cleanup, new_scratch_folder
from hazeline.sources import live
from hazeline.sources.catalog import scan_table
from hazeline.sources.csv_files import scan_csv
from hazeline.sources.csv_lines import parse_csv_lines, scan_csv_lines, valid_records
from hazeline.sources.journal import Journal, JournalSpec
from hazeline.sources.live import BY_DAY, BY_YEAR
from hazeline.sources.parquet import empty_frame, scan_parquet
from hazeline.sources.paths import SharedPath
from hazeline.sources.staging import Staging
from hazeline.sources.tables import PartitionValues, Table, TableSpec

log = logging.getLogger(__name__)

BRONZE_SENSORS = TableSpec(
    "raw",
    "sensor_readings",
    SENSOR_READING_SCHEMA,
    by_load=True,
    id_column="reading_id",
    audit_column="ingested_at",
)
BRONZE_STATIONS = TableSpec(
    "raw",
    "station_readings",
    STATION_READING_SCHEMA,
    by_load=True,
    id_column="raw_id",
    audit_column="ingested_at",
)
SILVER = TableSpec(
    "clean",
    "readings",
    CLEAN_READING_SCHEMA,
    BY_DAY,
    id_column="clean_id",
    audit_column="processed_at",
)
GOLD = TableSpec(
    "analytics",
    "city_daily",
    CITY_DAY_SCHEMA,
    BY_YEAR,
    id_column="daily_id",
    audit_column="created_at",
)

LAYERS = {
    "bronze_sensors": BRONZE_SENSORS,
    "bronze_stations": BRONZE_STATIONS,
    "silver": SILVER,
    "gold": GOLD,
}


@dataclass(frozen=True)
class Lake:
    """A data lake that stores all job output in job-defined directories under `root`.

    Tables are registered as `{prefix}raw.*`, `{prefix}clean.*` and `{prefix}analytics.*`, so lakes
    that share a catalog need different prefixes. Silver and Gold are read from wherever they were
    last written: their tables after a batch job, or their journals after a streaming micro-batch.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake. Scratch cleanup removes its files and namespaces."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"

        def drop_namespaces() -> None:
            for (namespace,) in spark.sql(
                f"SHOW NAMESPACES LIKE '{prefix}*'"
            ).collect():
                spark.sql(f"DROP NAMESPACE {namespace} CASCADE")

        lake = cls(spark, new_scratch_folder(spark), prefix)
        register_cleanup(spark, drop_namespaces)
        return lake

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def csv_path(self, spec: TableSpec) -> str:
        """Return the path of a layer's CSV export."""
        return self.path("csv", spec.namespace, spec.name)

    def table_path(self, spec: TableSpec) -> str:
        """Return the path of a table's data files."""
        return self.path(spec.namespace, spec.name)

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table's directory exists."""
        return SharedPath(self.spark, self.table_path(spec)).exists()

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating it and its namespace if they do not exist."""
        location_sql = literal(
            SharedPath(self.spark, self.path(spec.namespace)).absolute()
        )
        namespace = f"{self.prefix}{spec.namespace}"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location_sql}"
        )
        table = self._unregistered(spec)
        table.register()
        return table

    def journal(self, spec: JournalSpec) -> Journal:
        """Return the journal for `spec`. Its table is created by the first compaction."""
        table = self._unregistered(spec.table)
        register = partial(self.table, spec.table)
        return Journal(spec, table, register, self._folder("journals", spec.table))

    def serve_streamed(self, *layers: TableSpec) -> None:
        """Route reads of these layers to their journals until a batch job writes their tables."""
        for layer in layers:
            if not self.is_streamed(layer):
                (self._folder("notes", layer) / "streamed").write_note(True)

    def is_streamed(self, layer: TableSpec) -> bool:
        """Return whether the layer is read from its journals."""
        return bool((self._folder("notes", layer) / "streamed").read_note())

    def streamed_silver(
        self, days: PartitionValues | None = None, reused: bool = False
    ) -> DataFrame:
        """Read Silver from its journals, optionally filtered to `days`. Rows have no `clean_id`."""
        sensors, stations = (
            self.journal(spec)
            .read(days, reused=reused)
            .select(*live.PROCESSED_READING_SCHEMA)
            for spec in (live.LIVE_SENSOR_SILVER, live.LIVE_STATION_SILVER)
        )
        return sensors.union(stations)

    def read(
        self, layer: TableSpec, from_csv: bool = False, location: str | None = None
    ) -> DataFrame:
        """Read a layer from its table or CSV export. Return an empty DataFrame if it is missing.

        `location` overrides the source with an external path or catalog table name.
        """
        if from_csv:
            return self._read_csv(layer, location)
        if not location:
            if self.is_streamed(layer):
                return self.snapshot(layer)
            self._unregistered(layer).require_whole()
            if self.has(layer):
                return scan_table(self.spark, self.table(layer).name)
        elif SharedPath(self.spark, location).exists():
            return scan_parquet(self.spark, location, layer.stored_columns)
        elif "/" not in location and self.spark.catalog.tableExists(location):
            return scan_table(self.spark, location)
        log.warning(
            "%s does not exist and is read as empty", location or self.table_path(layer)
        )
        return empty_frame(self.spark, layer.stored_columns)

    def snapshot(self, spec: TableSpec, reused: bool = False) -> DataFrame:
        """Read a snapshot of a table, unaffected by later loads. The table must exist.

        For a streamed layer, `reused` materializes the journal merge so it runs only once.
        """
        if self.is_streamed(spec):
            read = (
                self.streamed_silver
                if spec == SILVER
                else self.journal(live.LIVE_GOLD).read
            )
            return read(reused=reused)
        if not self.has(spec):
            raise FileNotFoundError(f"no table at {self.table_path(spec)}")
        self._unregistered(spec).require_whole()
        return scan_parquet(self.spark, self.table_path(spec), spec.stored_columns)

    def _folder(self, subdir: str, spec: TableSpec) -> SharedPath:
        return SharedPath(self.spark, self.path(subdir, spec.namespace, spec.name))

    def _unregistered(self, spec: TableSpec) -> Table:
        name = f"{self.prefix}{spec.namespace}.{spec.name}"
        staging = Staging(self._folder("staging", spec))
        metadata_dir = self._folder("notes", spec)
        return Table(
            self.spark, spec, name, self.table_path(spec), staging, metadata_dir
        )

    def _read_csv(self, layer: TableSpec, location: str | None) -> DataFrame:
        if layer not in (BRONZE_SENSORS, BRONZE_STATIONS):
            return scan_csv(
                self.spark, location or self.csv_path(layer), csv_columns(layer)
            )
        if location:
            # External Bronze files come from data loggers and may contain malformed lines.
            return bronze_from_lines(scan_csv_lines(self.spark, location), layer)
        return scan_csv(
            self.spark, self.csv_path(layer), layer.columns, layer.id_column
        )


def csv_columns(layer: TableSpec) -> Columns:
    """Return a layer's CSV schema, without surrogate keys. Only Silver keeps its audit column."""
    return (
        {**layer.columns, "processed_at": "timestamp_ntz"}
        if layer == SILVER
        else layer.columns
    )


def bronze_from_lines(lines: DataFrame, layer: TableSpec) -> DataFrame:
    """Parse CSV lines into Bronze records, using `line_id` as the ID. Timestamps remain strings."""
    records = valid_records(parse_csv_lines(lines, layer.columns))
    return records.withColumnRenamed("line_id", layer.id_column)


def create_layers(lake: Lake) -> None:
    """Create any missing namespaces and recreate the four layer tables, deleting existing data."""
    for layer in LAYERS.values():
        if lake.has(layer):
            lake.spark.sql(f"DROP TABLE {lake.table(layer).name}")
            lake.table(layer).clear()
        else:
            lake.table(layer)
