"""Skew handling and pre-filtering for joins between large tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions import Sql, literal
from carrel.functions.filters import any_of
from carrel.operators.shaping import aggregate, alias_expressions

# The maximum number of ids to broadcast, and the maximum density within their ranges at which that is worthwhile.
MAX_BROADCAST_IDS = 2_000_000
_SPARSE_DENSITY_THRESHOLD = 0.25

# The smallest gap between two id ranges that could contain a whole row group.
_MIN_SKIPPABLE_GAP = 10_000


class _IdRange(NamedTuple):
    low: int
    high: int
    ids: int


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join key may be heavily skewed, to ``lookup_df``.

    A single magazine can make up a large share of all copies, a single account of all loans, and a single
    bulk change of the whole log. Adaptive query execution splits a skewed key across tasks, but only if no
    adjacent join or aggregation reuses the partitioning of the join's two shuffles. The join therefore
    uses a copy of the key, which no other step can be partitioned by.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only an inner join also handles skewed
    keys in ``lookup_df``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # The optimizer would resolve a plain alias back to the original key.
    key_copies = {f"_join_{key}": f"greatest({key}, {key})" for key in join_keys}
    left_df = rows.selectExpr("*", *alias_expressions(key_copies))
    right_df = lookup_df.selectExpr(
        f"* EXCEPT ({', '.join(join_keys)})", *alias_expressions(key_copies)
    )
    return left_df.join(right_df, list(key_copies), how).drop(*key_copies)


@dataclass(frozen=True)
class IdRangeFilter:
    """A cheap, callable pre-filter for a set of ids. It keeps every matching row and may keep others too."""

    key: str
    in_spans: Sql
    few_ids: DataFrame | None

    def __call__(self, rows: DataFrame) -> DataFrame:
        in_range_df = rows.where(self.in_spans)
        return (
            in_range_df
            if self.few_ids is None
            else in_range_df.join(F.broadcast(self.few_ids), self.key, "left_semi")
        )


def near(df: DataFrame, key: str) -> IdRangeFilter:
    """Build a pre-filter for tables that will be joined to ``df`` on ``key``.

    Runs one small job to compute the id ranges. Logs are written in id order, so these ranges let Parquet
    skip the files and row groups of all other periods. The same job counts the ids, and if they are few
    and sparse the filter also applies a broadcast semi join.
    """
    ids = df.select(key).where(f"{key} IS NOT NULL")
    id_ranges = _compute_id_ranges(ids, key)
    range_condition = any_of(
        *(
            f"{key} >= {literal(id_range.low)} AND {key} <= {literal(id_range.high)}"
            for id_range in id_ranges
        )
    )
    total_width = sum(id_range.high - id_range.low + 1 for id_range in id_ranges)
    should_broadcast = (
        0
        < sum(id_range.ids for id_range in id_ranges)
        <= min(MAX_BROADCAST_IDS, total_width * _SPARSE_DENSITY_THRESHOLD)
    )
    return IdRangeFilter(key, range_condition, ids if should_broadcast else None)


def _compute_id_ranges(ids: DataFrame, key: str) -> list[_IdRange]:
    """Compute at most one id range per power of two, so that one very old id does not extend a range over all later ids."""
    log2_buckets_df = aggregate(
        ids, f"int(log2({key}))", low=f"min({key})", high=f"max({key})", ids="count(*)"
    )
    id_ranges = []
    for id_range in sorted(
        _IdRange(row.low, row.high, row.ids) for row in log2_buckets_df.collect()
    ):
        if id_ranges and id_range.low - id_ranges[-1].high < _MIN_SKIPPABLE_GAP:
            id_ranges[-1] = _IdRange(
                id_ranges[-1].low, id_range.high, id_ranges[-1].ids + id_range.ids
            )
        else:
            id_ranges.append(id_range)
    return id_ranges
