"""Generate row numbers and surrogate ids without a single-partition global window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from hazeline.session import materialize

# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number in the given order.

    Rows are sorted across partitions and materialized with their position in each partition. Only
    the partition sizes are collected to the driver, to compute each partition's starting offset.
    """
    indexed = materialize(_with_partition_position(df.orderBy(*order_by), name))
    return _apply_partition_offsets(indexed, name, start=1)


def with_surrogate_id(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Assign consecutive ids from `start`, following the row order of `df`.

    An extra pass counts the rows per partition, so cache `df` if it is expensive or sorted. If a
    partition grows between the two passes, an error is raised to prevent duplicate ids.
    """
    return _apply_partition_offsets(_with_partition_position(df, name), name, start)


def with_sparse_id(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Fill missing ids with unique, non-consecutive values from `start`, without a counting pass.

    Each partition reserves 2**33 ids, so this suits bulk loads but not streams. Call it immediately
    before a write, so that a task retry only renumbers rows from the discarded attempt.
    """
    new_id = monotonically_increasing_id() + start
    return df.withColumn(name, coalesce(name, new_id) if name in df.columns else new_id)


def _with_partition_position(df: DataFrame, name: str) -> DataFrame:
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return df.withColumns({"_part": spark_partition_id(), name: position})


def _apply_partition_offsets(df: DataFrame, name: str, start: int) -> DataFrame:
    sizes = dict(df.groupBy("_part").count().collect())
    ordered_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)
    )
    offsets = from_json(
        lit(str(list(accumulate(ordered_sizes, initial=start)))), "array<bigint>"
    )
    row_id = get(offsets, col("_part")) + col(name)
    bounded_id = when(row_id < get(offsets, col("_part") + 1), row_id)
    validated_id = bounded_id.otherwise(
        raise_error("The rows changed while they were numbered.")
    )
    return df.withColumn(name, validated_id).drop("_part")
