"""Predefined query plans over a data directory. Each plan takes `(spark, data_dir)`.

The directory holds the tables in `schemas.INPUT_SCHEMAS` as NAME.parquet and is treated as
read-only. Plans that write or stream data use a scratch data lake and return the persisted result.
"""

import re
from importlib.resources import files


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference query used to cross-check the named plan in tests.

    Queries are stored in `sql/`, where `{{other}}` expands to the contents of `other.sql`. Those in
    `sql/exact/` compute the exact baselines used to validate estimates and models.
    """
    template = (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: load_reference_sql(match[1]), template
    )
