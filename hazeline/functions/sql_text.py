"""Identifier quoting and literal escaping for generated SQL."""

from datetime import UTC, date, datetime

Constant = str | int | float | date | datetime | None

# Also escape dollar signs to prevent Spark from substituting variables such as ${name}.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def identifier(name: str) -> str:
    """Quote a column or table name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format a value as a SQL literal. Floats are doubles; naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case float():
            return f"DOUBLE('{value!r}')"
        case datetime():
            utc = value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
            return f"TIMESTAMP_NTZ '{utc.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case _:
            return str(int(value))
