"""Fixed-size aggregates that preserve the values of small groups without collecting them into an array.

``collect_list`` grows with the group size and disables code generation for the aggregation. A tally is
five numbers regardless of group size: the row count, non-null count, minimum, maximum and bitwise XOR.
Up to three values can be recovered from it, including nulls and duplicates, because XORing out the
minimum and maximum leaves the middle value. For larger groups, only the overflow can be detected.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carrel.functions import Sql
from carrel.operators.shaping import alias_expressions

TALLY_CAPACITY = 3


@dataclass(frozen=True)
class Tally:
    """A fixed-size summary of ``value`` over the rows matching ``condition``, in columns prefixed with ``prefix``."""

    prefix: str
    condition: Sql
    value: Sql

    def aggregates(self) -> dict[str, Sql]:
        """Return a mapping from the tally's column names to their aggregate expressions."""
        filtered_value = f"if({self.condition}, {self.value}, NULL)"
        agg_exprs = {
            f"{self.prefix}_{function}": f"{function}({filtered_value})"
            for function in ("count", "min", "max", "bit_xor")
        }
        return {self.rows: self.count_rows()} | agg_exprs

    def count_rows(self) -> Sql:
        """Return the aggregate expression for the ``rows`` column.

        ``count_if`` is avoided because Spark would alias every aggregate in a separate projection. Planning
        time for a filter on those aggregates then grows exponentially with their number.
        """
        return f"count(if({self.condition}, 1, NULL))"

    @property
    def rows(self) -> Sql:
        """The name of the row count column."""
        return f"{self.prefix}_rows"

    def filled(self, distinct: bool) -> Sql:
        """Return an expression for the number of non-null entries."""
        count, (min_value, max_value, mid_value) = (
            f"{self.prefix}_count",
            self._values(),
        )
        if not distinct:
            return count
        return f"""
            CASE WHEN {count} < 2 THEN {count} WHEN {min_value} = {max_value} THEN 1
                 WHEN {count} = 2 OR {mid_value} = {min_value} OR {mid_value} = {max_value} THEN 2 ELSE 3 END
        """

    def size(self, distinct: bool) -> Sql:
        """Return an expression for the number of entries. An empty tally has a single null entry."""
        entry_count = (
            f"{self.filled(distinct)} + int({self.rows} > {self.prefix}_count)"
            if distinct
            else self.rows
        )
        return f"least({TALLY_CAPACITY}, greatest(1, {entry_count}))"

    def entry(self, index: Sql, non_null_count: Sql) -> Sql:
        """Return an expression for the entry at a zero-based index, with nulls last."""
        min_value, max_value, mid_value = self._values()
        value = f"CASE {index} WHEN 0 THEN {min_value} WHEN 1 THEN {max_value} ELSE {mid_value} END"
        return f"if({index} < {non_null_count}, {value}, NULL)"

    def _values(self) -> tuple[Sql, Sql, Sql]:
        min_value = f"{self.prefix}_min"
        max_value = f"{self.prefix}_max"
        return (
            min_value,
            max_value,
            f"({self.prefix}_bit_xor ^ {min_value} ^ {max_value})",
        )


def max_tally_count(tallies: Iterable[Tally]) -> Sql:
    """Return an aggregate expression for the maximum row count across the tallies.

    It also references the least of each tally's other aggregates, which cannot exceed the row count. This stops
    Spark from pruning any of them, so all downstream steps that use the result reuse one shuffle.
    """
    exprs_per_tally = (tally.aggregates().values() for tally in tallies)
    return "greatest({})".format(
        ", ".join(
            f"{row_count}, least({', '.join(other_exprs)})"
            for row_count, *other_exprs in exprs_per_tally
        )
    )


def explode_tallies(
    df: DataFrame, tallies: Mapping[str, Tally], *, distinct: bool = False
) -> DataFrame:
    """Explode each row into the Cartesian product of its tallies' entries, adding one named column per tally.

    With ``distinct``, each tally's values are deduplicated. Each combination's index is decoded as a
    mixed-radix number with one digit per tally. This needs only a single ``explode``, whereas one per
    tally would make the generated code too large for the JVM to compile.
    """
    count_exprs = {}
    entry_exprs = {}
    num_combinations = "1"
    for index, (column, tally) in enumerate(tallies.items()):
        size_col = f"_size_{index}"
        non_null_count_col = f"_filled_{index}"
        count_exprs |= {
            size_col: tally.size(distinct),
            non_null_count_col: tally.filled(distinct),
        }
        entry_exprs[column] = tally.entry(
            f"(_combination div ({num_combinations}) % {size_col})", non_null_count_col
        )
        num_combinations += f" * {size_col}"
    return (
        df.selectExpr("*", *alias_expressions(count_exprs))
        .selectExpr(
            "*",
            f"posexplode(array_repeat(0, int({num_combinations}))) AS (_combination, _zero)",
        )
        .selectExpr(*df.columns, *alias_expressions(entry_exprs))
    )
