"""Filter predicates built from report parameters.

All follow the same convention: a ``None`` parameter disables the filter, an empty include list
matches nothing, and an empty exclude list excludes nothing. Null values never pass an active
filter, including a negated one.
"""

from collections.abc import Collection

from carrel.functions import Sql, Value, literal
from carrel.periods import Period

ALWAYS, NEVER = "TRUE", "FALSE"


def equal_to(column: Sql, value: Value) -> Sql:
    """Match rows where the column equals ``value``."""
    return ALWAYS if value is None else f"{column} = {literal(value)}"


def is_in(column: Sql, codes: Collection[int] | Collection[str] | None) -> Sql:
    """Match rows where the column is in ``codes``."""
    if codes is None:
        return ALWAYS
    if isinstance(codes, str):
        raise TypeError(
            f"give the codes of {column} as a list, not as the text {codes!r}"
        )
    return f"{column} IN ({', '.join(map(literal, codes))})" if codes else NEVER


def not_in(column: Sql, codes: Collection[int] | None) -> Sql:
    """Match rows where the column is not in ``codes``."""
    return f"NOT {is_in(column, codes)}" if codes else ALWAYS


def in_period(timestamp: Sql, period: Period | None) -> Sql:
    """Match rows where the timestamp is within ``period`` (start inclusive, end exclusive)."""
    if period is None:
        return ALWAYS
    return f"({timestamp} >= {literal(period.start)} AND {timestamp} < {literal(period.end)})"


def all_of(*conditions: Sql) -> Sql:
    """Combine conditions with AND. The result is true if none are given."""
    return _combine_conditions(conditions, "AND", neutral=ALWAYS)


def any_of(*conditions: Sql) -> Sql:
    """Combine conditions with OR. The result is false if none are given."""
    return _combine_conditions(conditions, "OR", neutral=NEVER)


def _combine_conditions(
    conditions: Collection[Sql], operator: str, neutral: Sql
) -> Sql:
    combined = f" {operator} ".join(
        f"({condition})" for condition in conditions if condition != neutral
    )
    return f"({combined})" if combined else neutral
