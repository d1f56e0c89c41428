"""Spark SQL expression builders shared by the reports.

Expressions are SQL strings, which ``where``, ``selectExpr`` and ``F.expr`` accept. A string takes one JVM call,
whereas a ``Column`` tree takes several per node. Caller-supplied values and column names must be
escaped with ``literal`` or ``identifier``.
"""

from collections.abc import Mapping
from datetime import date, datetime
from numbers import Integral

# A Spark SQL expression string, which may be a plain column name.
Sql = str

Value = bool | int | float | str | date | datetime | None

# Escape dollar signs as octal to prevent Spark's ${...} variable substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def literal(value: Value) -> Sql:
    """Render a SQL literal. Datetimes stay timezone-naive, whereas ``F.lit`` would apply the system time zone."""
    match value:
        case None:
            return "NULL"
        case bool():
            return "TRUE" if value else "FALSE"
        case Integral():
            return str(int(value))
        case float():
            return f"double('{value}')"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"{value!r} cannot be written as a SQL constant")


def identifier(name: str) -> Sql:
    """Quote a column name so that it is never parsed as an expression."""
    return "`" + name.replace("`", "``") + "`"


def map_values(column: Sql, mapping: Mapping[int, Value], default: Sql) -> Sql:
    """Build a CASE expression that looks up the column's value in ``mapping``, falling back to ``default``."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {column} {when_clauses} ELSE {default} END"
