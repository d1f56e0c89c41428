"""Exact document deduplication in pure Spark SQL.

Texts are grouped by a 128-bit hash and then by their bytes, so a hash collision never merges different
texts. Map-side partial aggregation reduces each task's duplicates to one row before the shuffle.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame

from carrel.functions import Sql
from carrel.llm.columns import TEXT_OR_EMPTY, restore_columns, stash_columns
from carrel.llm.lanes import SALT, SALT_BITMASK, salted_left_join
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate, find_duplicate_keys, union_by_name
from carrel.sources.folders import materialize

KeepStrategy = Literal["smallest", "largest"]
TextFunction = Callable[[Sql], Sql]


def unchanged(text: Sql) -> Sql:
    """Return the text without normalising it, so only identical texts are duplicates."""
    return text


def md5_bytes(text: Sql) -> Sql:
    """Return the 128-bit MD5 digest of a text's UTF-8 bytes."""
    return f"unhex(md5({text}))"


def mark_exact_copies(
    docs: DataFrame,
    *,
    normalise: TextFunction = unchanged,
    keep: KeepStrategy = "smallest",
    digest: TextFunction = md5_bytes,
) -> DataFrame:
    """Add ``keep_id`` (the id retained from the row's duplicate group), ``group_size`` and ``kept``.

    Null and empty texts form one group, and texts are compared in full regardless of length. A null id is
    retained only if its group has no other id. Repeated rows each count towards the size, and all rows with
    the retained id are marked as kept. Input columns pass through unless a result column overwrites them.

    Texts are shuffled once for comparison. Rows are then joined to their group on the hash alone, and the
    text is added to the join key only where the hash has a collision.
    """
    hashed_df = _with_digest(docs, normalise, digest)
    groups = materialize(_aggregate_duplicate_groups(hashed_df, keep).drop("content"))
    collisions = materialize(find_duplicate_keys(groups, "digest", name="texts"))
    join_keys = ["digest"]
    if not collisions.isEmpty():
        collision_groups = _aggregate_duplicate_groups(
            skew_join(hashed_df, collisions, "digest", "left_semi"), keep
        )
        groups = union_by_name(
            [
                skew_join(groups, collisions, "digest", "left_anti").selectExpr(
                    "*", "'' AS content"
                ),
                collision_groups,
            ]
        )
        hashed_df = skew_join(hashed_df, collisions, "digest", "left").selectExpr(
            "* EXCEPT (content)", "if(texts IS NULL, '', content) AS content"
        )
        join_keys = ["digest", "content"]
    return restore_columns(
        salted_left_join(hashed_df, groups.where("group_size > 1"), join_keys),
        docs,
        keep_id="coalesce(keep_id, doc_id)",
        group_size="coalesce(group_size, 1L)",
        kept="doc_id <=> coalesce(keep_id, doc_id)",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: TextFunction = unchanged,
    keep: KeepStrategy = "smallest",
    digest: TextFunction = md5_bytes,
) -> DataFrame:
    """Deduplicate by text, returning exactly one row per duplicate group in one scan and one shuffle.

    The retained row is the one that ``mark_exact_copies`` keeps. Ties on id are broken arbitrarily.
    """
    direction = "ASC" if _keeps_smallest(keep) else "DESC"
    row_number_expr = f"row_number() OVER (PARTITION BY digest, content ORDER BY doc_id {direction} NULLS LAST) AS place"
    return restore_columns(
        _with_digest(docs, normalise, digest)
        .selectExpr("*", row_number_expr)
        .where("place = 1"),
        docs,
    )


def _with_digest(
    docs: DataFrame, normalise: TextFunction, digest: TextFunction
) -> DataFrame:
    df = stash_columns(
        docs, doc_id="doc_id", lane=SALT, content=normalise(TEXT_OR_EMPTY)
    )
    return df.selectExpr("*", f"{digest('content')} AS digest")


def _aggregate_duplicate_groups(df: DataFrame, keep: KeepStrategy) -> DataFrame:
    keep_id = "min(doc_id)" if _keeps_smallest(keep) else "max(doc_id)"
    return aggregate(
        df,
        "digest",
        "content",
        keep_id=keep_id,
        group_size="count(*)",
        lanes=SALT_BITMASK,
    )


def _keeps_smallest(keep: KeepStrategy) -> bool:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return keep == "smallest"
