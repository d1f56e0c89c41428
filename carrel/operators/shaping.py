"""Helpers to aggregate, union, label and sort report rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions import Sql, identifier, literal
from carrel.functions.filters import any_of


def alias_expressions(expressions: Mapping[str, Sql]) -> list[Sql]:
    """Return ``expression AS name`` for each entry."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def aggregate(rows: DataFrame, /, *keys: Sql, **aggregates: Sql) -> DataFrame:
    """Group by the keys and compute the named aggregates. Null keys form their own group.

    Spark performs partial aggregation within each task before the shuffle, so frequent keys do not
    cause skew.
    """
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def with_subtotals(rows: DataFrame, /, **aggregates: Sql) -> DataFrame:
    """Roll up the aggregates per ``branch_id`` and ``event_month``, per branch, and overall.

    ``grouped_by`` is ``month``, ``branch`` or ``all``, and distinguishes subtotals from a null branch or month.
    """
    grouping_level = (
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'branch' ELSE 'all' END"
    )
    rollup_df = rows.rollup("branch_id", "event_month").agg(
        *map(F.expr, alias_expressions({"grouped_by": grouping_level} | aggregates))
    )
    return rollup_df.selectExpr("grouped_by", "branch_id", "event_month", *aggregates)


def find_duplicate_keys(
    rows: DataFrame, *keys: Sql, name: str, min_count: int = 2
) -> DataFrame:
    """Return the keys that occur at least ``min_count`` times, with the count in column ``name``."""
    return aggregate(rows, *keys, **{name: "count(*)"}).where(
        f"{identifier(name)} >= {literal(min_count)}"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_selections(rows: DataFrame, selections: Mapping[str, Sql]) -> DataFrame:
    """Return each row once per named condition it matches, with the name in column ``selection``.

    All selections are evaluated in a single pass over the table.
    """
    if not selections:
        raise ValueError("name at least one selection")
    label_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in selections.items()
    )
    matched_df = rows.where(any_of(*selections.values()))
    return matched_df.selectExpr(
        "*", f"explode(array({label_exprs})) AS selection"
    ).where("selection IS NOT NULL")


def sort_with_tiebreaker(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort globally by the keys, breaking ties by input partition id.

    Spark sends rows with equal sort keys to one task, and reports sort by low-cardinality columns such as
    the branch name. The tiebreaker spreads even identical rows across tasks. A recomputed partition has
    the same id and rows, so task retries are deterministic.
    """
    return rows.orderBy(*keys, F.spark_partition_id())


def top_n(rows: DataFrame, n: int, *keys: Column | str) -> DataFrame:
    """Return the first ``n`` rows in key order. Use an id as the last key to break ties deterministically."""
    if n < 0:
        raise ValueError(f"a list cannot have {n} entries")
    return rows.orderBy(*keys).limit(n)
