"""Helpers for starting `foreachBatch` queries on a lake and reading its Bronze as a stream."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from hazeline.session import scratch_scope
from hazeline.sources.lake import Lake
from hazeline.sources.parquet import stream_parquet
from hazeline.sources.paths import SharedPath
from hazeline.sources.tables import COMPACTED, BatchKey, TableSpec

log = logging.getLogger(__name__)

# Default trigger intervals, in seconds.
INGEST_SECONDS = 10
REFRESH_SECONDS = 30

BatchHandler = Callable[[DataFrame, BatchKey], object]

# Source metadata column that lets `start_foreach_batch` skip already processed Bronze rows.
_ORIGIN_COLUMN = "_origin"


def read_bronze_stream(lake: Lake, spec: TableSpec) -> DataFrame:
    """Stream a Bronze table, tagging rows so each is processed once even after compaction."""
    stream_df = stream_parquet(
        lake.spark, lake.table(spec).location, spec.stored_columns
    )
    origin = struct(
        lit(spec.name).alias("layer"),
        col(spec.id_column).alias("id"),
        col("_metadata.file_path")
        .contains(f"/segment={COMPACTED}/")
        .alias("compacted"),
    )
    return stream_df.withColumn(_ORIGIN_COLUMN, origin)


def select_batch_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns`, preserving the origin column from `read_bronze_stream` if present."""
    return df.select(*columns, *{_ORIGIN_COLUMN} & set(df.columns))


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union several streams so they share each micro-batch and its commit. See `select_feed`."""
    nested_dfs = (
        select_batch_columns(df, struct(*df.drop(_ORIGIN_COLUMN).columns).alias(name))
        for name, df in feeds.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        nested_dfs,
    )


def select_feed(batch_df: DataFrame, feed: str) -> DataFrame:
    """Extract one feed's rows from a micro-batch of `union_feeds` output."""
    return batch_df.filter(isnotnull(feed)).select(f"{feed}.*")


def start_foreach_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    handler: BatchHandler,
    every_seconds: float | None,
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, batch_key)` on each batch's new or updated rows.

    A batch replayed after a restart has the same rows and the same key. With
    `every_seconds=None`, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = BatchKey(
            lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        with scratch_scope():
            if _ORIGIN_COLUMN in batch_df.columns:
                _process_new_rows(lake, batch_df, batch_key, handler)
            else:
                handler(batch_df, batch_key)
        log.info("Stream %s: batch %d is stored", name, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(every_seconds * 1000)} milliseconds"
        )
    return writer.start(checkpointLocation=lake.path("checkpoints", name))


def _process_new_rows(
    lake: Lake, batch_df: DataFrame, batch_key: BatchKey, handler: BatchHandler
) -> None:
    """Call `handler`, using id high-water marks to skip old rows that compaction rewrote."""
    state_dir = SharedPath(
        lake.spark, lake.path("notes", "followers", batch_key.stream)
    )
    # Alternate between two state files so a replayed batch still reads the previous batch's state.
    high_water_marks = (state_dir / str(batch_key.number % 2)).read_note() or {}
    origin = col(_ORIGIN_COLUMN)
    unprocessed_df = batch_df
    for layer, last_id in high_water_marks.items():
        unprocessed_df = unprocessed_df.filter(
            ~origin.compacted | (origin.layer != layer) | (origin.id > last_id)
        )
    handler(unprocessed_df.drop(_ORIGIN_COLUMN), batch_key)
    for layer, last_id in (
        batch_df.groupBy(origin.layer).agg(F.max(origin.id)).collect()
    ):
        high_water_marks[layer] = max(last_id, high_water_marks.get(layer, last_id))
    (state_dir / str(1 - batch_key.number % 2)).write_note(high_water_marks)
