"""Views of bibs, items and patrons with the standard column names used by reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from carrel.codes import ItemStatus, RecordStatus
from carrel.functions import Sql
from carrel.functions.filters import all_of, equal_to, not_in
from carrel.operators.shaping import aggregate
from carrel.sources.tables import Tables

# The bib, item or patron record is final rather than provisional.
IS_FINAL = equal_to("record_status_id", RecordStatus.FINAL)

# The item has an open loan, regardless of its status.
ON_LOAN = "loan_patron_id IS NOT NULL"


def in_stock(exclude_statuses: Collection[int] = ItemStatus.GONE) -> Sql:
    """Return a condition for final items, excluding interlibrary loans and, by default, lost or withdrawn items."""
    return all_of(IS_FINAL, "NOT ill_flag", not_in("item_status_id", exclude_statuses))


def get_items(tables: Tables, branch: int | None = None) -> DataFrame:
    """Return items, optionally filtered to one branch, with the assigned branch as ``branch_id``."""
    items_df = tables["item_records"].withColumnRenamed(
        "assigned_branch_id", "branch_id"
    )
    return items_df.where(equal_to("branch_id", branch))


def get_patrons(tables: Tables, branch: int | None = None) -> DataFrame:
    """Return patrons, optionally filtered to one branch, with the home branch as ``branch_id``."""
    patrons_df = tables["patrons"].withColumnRenamed("organization_id", "branch_id")
    return patrons_df.where(equal_to("branch_id", branch))


def get_bibs(tables: Tables) -> DataFrame:
    """Return all bibs, with the browse columns also aliased as ``title`` and ``author``."""
    return tables["bibs"].selectExpr(
        "*", "browse_title AS title", "browse_author AS author"
    )


def get_bib_titles(tables: Tables) -> DataFrame:
    """Return one row (bib_id, title, author) per bib."""
    return tables["bibs"].selectExpr(
        "bib_id", "browse_title AS title", "browse_author AS author"
    )


def with_item_count(tables: Tables, bibs_df: DataFrame) -> DataFrame:
    """Add ``item_count``, the number of items of any status per bib, or 0 if it has none."""
    counts_df = aggregate(tables["item_records"], "bib_id", item_count="count(*)")
    return bibs_df.join(counts_df, "bib_id", "left").fillna(0, subset=["item_count"])


def filter_single_item_bibs(tables: Tables, bibs_df: DataFrame) -> DataFrame:
    """Return the bibs that have exactly one item across the consortium, with an ``item_count`` column."""
    return with_item_count(tables, bibs_df).where("item_count = 1")


def explode_isbns(bibs_df: DataFrame) -> DataFrame:
    """Return one row (bib_id, isbn) per non-null entry of the ISBN index, including duplicates."""
    return bibs_df.selectExpr("bib_id", "explode(isbns) AS isbn").where(
        "isbn IS NOT NULL"
    )


def get_setting_entries(
    tables: Tables, setting: str, organization_id: int | None = None
) -> DataFrame:
    """Explode an array-valued setting to one row per entry, with its organization as ``branch_id`` and ``branch_name``."""
    organizations_df = tables["organizations"].where(
        equal_to("organization_id", organization_id)
    )
    return organizations_df.selectExpr(
        "organization_id AS branch_id", "name AS branch_name", f"inline({setting})"
    )
