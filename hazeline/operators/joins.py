"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.functions.sql_text import identifier


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality, allowing Spark's skew join optimization to apply.

    There is no broadcast hint: Spark broadcasts `lookup` when its size is under the session's
    threshold, and otherwise shuffles both sides and splits the skewed partitions of `df`.

    Spark only splits skewed partitions if no other operator reuses the join's shuffles. A plain
    equi-join before or after an aggregation on the same key shares a shuffle with it, leaving the
    hot key in one task. Null-safe keys hash differently from plain keys, which prevents that reuse.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(a)} <=> {identifier(b)}" for a, b in aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())
