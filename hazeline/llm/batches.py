"""Apply vectorised functions to a DataFrame in Arrow batches of a few megabytes."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hazeline.functions.sql_text import identifier
from hazeline.llm.arrays import lengths_to_offsets
from hazeline.session import new_scratch_folder
from hazeline.sources.paths import SharedPath

# Vectorised operations need tens of bytes of memory per byte of text.
SLICE_BYTES = 3 << 20

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if (
        package_dir.is_dir()
    ):  # Otherwise it was already submitted with the job as an archive.
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = (
            SharedPath(spark, new_scratch_folder(spark, lasting=True))
            / f"{package_dir.name}.zip"
        )
        path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(path.absolute())
    _shipped_contexts.add(spark.sparkContext)


def with_arrow_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep: Sequence[Column | str] | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Add the columns declared in `output_ddl` by applying `compute` to `input_column`.

    `compute` receives an Arrow array of at most `most_rows` values and returns an array or list of
    the same length for each new column. `keep` lists the passthrough columns, and defaults to all
    columns of `df` whose names do not collide with the new ones.
    """
    ship_library(df.sparkSession)
    added_schema = StructType.fromDDL(output_ddl)
    if keep is None:
        keep = [
            identifier(name)
            for name in df.columns
            if name.lower() not in added_schema.names
        ]
    temp_names = [f"_{i}" for i in range(len(keep))]
    input_df = df.select(*keep, input_column).toDF(*temp_names, "_source")
    names = temp_names + added_schema.names
    types = [to_arrow_type(field.dataType) for field in added_schema]
    min_row_bytes = SLICE_BYTES // most_rows if most_rows else 0

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, min_row_bytes):
                *passthrough, values = batch_slice.columns
                new_columns = map(_as_array, compute(values), types)
                yield pa.record_batch([*passthrough, *new_columns], names=names)

    schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)
    return input_df.mapInArrow(append_columns, schema).toDF(
        *df.select(*keep).columns, *added_schema.names
    )


def _as_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _slice_batch(batch: pa.RecordBatch, min_row_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose last column holds at most SLICE_BYTES plus one row."""
    offsets = lengths_to_offsets(_bytes_per_row(batch.columns[-1]).clip(min_row_bytes))[
        :-1
    ]
    _, start_rows, row_counts = np.unique(
        offsets // SLICE_BYTES, return_index=True, return_counts=True
    )
    return map(batch.slice, start_rows, row_counts)


def _bytes_per_row(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        row_offsets = lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        return np.diff(
            lengths_to_offsets(_bytes_per_row(values.flatten()))[row_offsets]
        )
    if pa.types.is_struct(values.type):
        return sum(map(_bytes_per_row, values.flatten()))
    if pa.types.is_primitive(values.type):
        return np.full(len(values), values.type.bit_width // 8)
    return pc.binary_length(values).fill_null(0).to_numpy()
