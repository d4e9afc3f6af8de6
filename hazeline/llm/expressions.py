"""Column expression helpers for operators written with Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, make_valid_utf8, transform

from hazeline.functions.sql_text import identifier


def text_or_empty(column: str) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(identifier(column)), lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside array functions, and would otherwise
    re-evaluate the expression for every element.
    """
    return transform(array(value), func)[0]
