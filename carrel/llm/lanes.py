"""Salted join of rows to their group's aggregates, for skewed data where one group may dominate the corpus.

Each row gets one of 64 salt values (``lane``). Each aggregate row holds a bitmask of its group's salts (``lanes``)
and is replicated only for those, so a large group is spread across partitions while a singleton still costs one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.functions import Sql
from carrel.operators.joins import skew_join

SALT: Sql = "int(pmod(xxhash64(doc_id), 64))"
SALT_BITMASK: Sql = "bit_or(shiftleft(1L, lane))"


def salted_left_join(
    df: DataFrame, aggregates_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``df``, which has a ``lane`` salt column, to ``aggregates_df``, which has a ``lanes`` bitmask.

    Adaptive query execution further splits any partition that is still skewed.
    """
    explode_salts_expr = (
        "explode(filter(sequence(0, 63), lane -> bit_get(lanes, lane) = 1)) AS lane"
    )
    return skew_join(
        df,
        aggregates_df.selectExpr("* EXCEPT (lanes)", explode_salts_expr),
        [*join_keys, "lane"],
        "left",
    )
