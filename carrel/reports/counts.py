"""The four record counts for monthly statistical reporting. Each is a snapshot of the current tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.codes import ItemStatus
from carrel.functions.dates import timestamp_literal
from carrel.functions.filters import all_of, not_in
from carrel.operators.labels import BRANCH_NAME, CodeLookup, decode
from carrel.operators.records import IS_FINAL, in_stock, get_items, get_patrons
from carrel.operators.shaping import aggregate, sort_with_tiebreaker
from carrel.periods import DateLike, shift_datetime
from carrel.registry import report
from carrel.sources.tables import Tables


@report
def bib_counts(tables: Tables) -> DataFrame:
    """Count final bibs per branch. A bib counts once at every branch that has one of its items, in any status."""
    bib_branches = get_items(tables).selectExpr("bib_id", "branch_id").distinct()
    final_bibs = bib_branches.join(tables["bibs"].where(IS_FINAL), "bib_id")
    counts = decode(
        tables, aggregate(final_bibs, "branch_id", total="count(*)"), BRANCH_NAME
    )
    return sort_with_tiebreaker(
        counts.selectExpr("branch_id", "branch_name", "total"), "branch_id"
    )


@report
def item_counts(
    tables: Tables,
    *,
    exclude_statuses: Sequence[int] = ItemStatus.GONE,
    scoped: bool = True,
) -> DataFrame:
    """Count in-stock items per branch name and statistical code.

    The code's label is looked up at the item's own branch. With ``scoped=False``, an item counts once under
    each distinct label that any branch defines for its code.
    """
    items = get_items(tables).where(in_stock(exclude_statuses))
    code_lookup = CodeLookup(
        "statistical_code", scope="branch_id", any_scope=not scoped
    )
    decoded = decode(tables, items, BRANCH_NAME, code_lookup).selectExpr(
        "item_id", "branch_name", "statistical_code"
    )
    return _count_by_branch_and_label(
        decoded if scoped else decoded.distinct(), "statistical_code"
    )


@report
def patron_counts(tables: Tables, *, as_of: DateLike, years: int = 3) -> DataFrame:
    """Count final patrons per branch name and patron code, excluding cards expired over ``years`` before ``as_of``."""
    cutoff_date = shift_datetime(as_of, years=-years).date()
    patrons = get_patrons(tables).where(
        all_of(IS_FINAL, f"expiration_date >= {timestamp_literal(cutoff_date)}")
    )
    return _count_by_branch_and_label(
        decode(tables, patrons, BRANCH_NAME, CodeLookup("patron_code")), "patron_code"
    )


@report
def shelf_location_counts(
    tables: Tables, *, exclude_branches: Sequence[int] = ()
) -> DataFrame:
    """Count consortium-owned final items of any status per branch name and shelf location (null if unknown)."""
    items = get_items(tables).where(
        all_of(in_stock(exclude_statuses=()), not_in("branch_id", exclude_branches))
    )
    decoded = decode(
        tables,
        items,
        BRANCH_NAME,
        CodeLookup("shelf_location", scope="branch_id", required=False),
    )
    return _count_by_branch_and_label(decoded, "shelf_location")


def _count_by_branch_and_label(df: DataFrame, label_col: str) -> DataFrame:
    return sort_with_tiebreaker(
        aggregate(df, "branch_name", label_col, total="count(*)"),
        "branch_name",
        label_col,
    )
