"""Collect row counts and metrics during a write, so job reports need no second pass."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

Counts = dict[str, int]
Metrics = Sequence[Column]


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], object], metrics: Metrics = ()
) -> Counts:
    """Call `write` on `df` and return the row count (as `rows`) and the aggregate `metrics`.

    `write` must not shuffle: Spark only avoids double-counting retried tasks in the final stage.
    """
    observation = Observation()
    write(df.observe(observation, count("*").alias("rows"), *metrics))
    return observation.get
