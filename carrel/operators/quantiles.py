"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from carrel.functions import Sql
from carrel.functions.filters import any_of
from carrel.operators.shaping import aggregate
from carrel.sources.folders import materialize

MEDIAN, P90 = Fraction(1, 2), Fraction(9, 10)

# Each bucket covers 2 ** 16 consecutive values.
_BUCKET_BITS = 16


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    /,
    **aggregates: Sql,
) -> DataFrame:
    """Compute the named aggregates and exact quantiles of ``value_col`` per key. Keys with no values get null quantiles."""
    keyed_df = materialize(df).selectExpr("*", f"struct({', '.join(keys)}) AS _keys")
    quantiles_df = exact_quantiles(keyed_df, "_keys", value_col, quantiles)
    summary_df = aggregate(keyed_df, "_keys", **aggregates).join(
        quantiles_df, "_keys", "left"
    )
    return summary_df.selectExpr("_keys.*", *aggregates, *quantiles)


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return, per group, the integer ``value_col`` at rank ``ceil(q * n)`` among its n non-null values.

    Rows are counted per value, and the counts are summed per bucket. Cumulative bucket counts identify the
    bucket containing each target rank, and only those buckets are ranked. A task therefore sorts either the
    buckets of one group or the distinct values of one bucket, regardless of the row count.
    """
    value_counts_df = aggregate(
        df.where(f"{value_col} IS NOT NULL"),
        # Wrapping the group in a struct makes the join null-safe.
        f"struct({group_col}) AS owner",
        f"shiftright({value_col}, {_BUCKET_BITS}) AS bucket",
        f"{value_col} AS value",
        copies="count(*)",
    )
    buckets_df = aggregate(
        value_counts_df, "owner", "bucket", in_bucket="sum(copies)"
    ).selectExpr(
        "*",
        "sum(in_bucket) OVER (PARTITION BY owner ORDER BY bucket) - in_bucket AS before",
        "sum(in_bucket) OVER (PARTITION BY owner) AS total",
    )
    target_ranks = {
        name: f"greatest(1, (total * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator})"
        for name, quantile in quantiles.items()
    }
    target_buckets_df = buckets_df.where(
        any_of(
            *(
                f"{rank} BETWEEN before + 1 AND before + in_bucket"
                for rank in target_ranks.values()
            )
        )
    )
    ranked_df = value_counts_df.join(target_buckets_df, ["owner", "bucket"]).selectExpr(
        "*",
        "before + sum(copies) OVER (PARTITION BY owner, bucket ORDER BY value) AS reached",
    )
    quantile_exprs = {
        name: f"min(if(reached >= {rank}, value, NULL))"
        for name, rank in target_ranks.items()
    }
    return aggregate(ranked_df, f"owner.{group_col} AS {group_col}", **quantile_exprs)
