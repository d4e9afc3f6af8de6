"""Shared output step for layer jobs: export the CSV, load the table and report row counts."""

import logging
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from hazeline.operators.cleaning import normalize_timestamps
from hazeline.session import materialize
from hazeline.sources.counting import Counts, Metrics
from hazeline.sources.csv_files import write_csv
from hazeline.sources.lake import Lake, csv_columns
from hazeline.sources.tables import TableSpec

log = logging.getLogger(__name__)

TableLoad = Literal["append", "replace"] | None


class Stored(NamedTuple):
    """The rows written by a job and their counts."""

    rows: DataFrame
    counts: Counts


def store_layer(
    lake: Lake,
    layer: TableSpec,
    df: DataFrame,
    metrics: Metrics = (),
    *,
    export_csv: bool,
    table_load: TableLoad,
    gathered: bool = False,
) -> Stored:
    """Write `df`, evaluating it only once, and collect its row count (`rows`) and any `metrics`.

    Set `gathered` if `df` is already partitioned by the layer's period, so that the table can be
    replaced without a shuffle.
    """
    if not export_csv and not table_load:
        raise ValueError("Choose a CSV export, a table load or both.")
    if export_csv and table_load:
        df = materialize(df)
    if export_csv:
        counts = write_csv(
            df.select(*csv_columns(layer)), lake.csv_path(layer), metrics
        )
        if table_load == "append" and not counts["rows"]:
            log.warning(
                "No rows for %s.%s; skipping the table load",
                layer.namespace,
                layer.name,
            )
            return Stored(df, counts)
    if table_load:
        table = lake.table(layer)
        replace = partial(table.replace, gathered=gathered)
        load = {"append": table.append, "replace": replace}[table_load]
        counts = load(normalize_timestamps(df), metrics)
    return Stored(df, counts)


def log_counts(job_name: str, **counts: int) -> Counts:
    """Log and return a job's counts."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={count}" for name, count in counts.items()),
    )
    return counts
