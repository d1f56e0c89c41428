"""Demand reports that compare stock with checkouts to guide weeding, branch transfers and purchasing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.codes import SUBJECT_TAG, Attribute, ItemStatus
from carrel.functions import Sql, literal
from carrel.functions.filters import all_of, equal_to
from carrel.functions.text import normalize_text, has_text
from carrel.operators.joins import skew_join
from carrel.operators.marc import MarcPredicate, filter_marc_fields
from carrel.operators.records import get_bib_titles, in_stock, get_items
from carrel.operators.shaping import aggregate, sort_with_tiebreaker
from carrel.periods import Period
from carrel.registry import report
from carrel.reports.circulation import get_checkout_events
from carrel.sources.folders import materialize
from carrel.sources.tables import Tables


@report
def popular_titles(
    tables: Tables, *, min_share: float = 0.001, period: Period | None = None
) -> DataFrame:
    """Return titles that account for at least ``min_share`` of all checkouts of existing items.

    Checkouts are pre-aggregated per item before the join to the item table, which makes exact counts cheaper
    than feeding every checkout to a frequency sketch.
    """
    items = (
        tables["item_records"]
        .selectExpr("item_id", "bib_id")
        .where("bib_id IS NOT NULL")
    )
    item_counts = _count_checkouts_per_item(tables, period).join(items, "item_id")
    title_counts = materialize(aggregate(item_counts, "bib_id", uses="sum(uses)"))
    with_total = title_counts.withColumn(
        "total_uses", aggregate(title_counts, total="sum(uses)").scalar()
    )
    return with_total.where(f"uses / total_uses >= {literal(min_share)}")


@report
def collection_turnover(tables: Tables, *, period: Period) -> DataFrame:
    """Return size, turnover, and idle item count and value per branch and collection, for weeding.

    An item is idle if it was created before the period and had no checkouts during it.
    """
    is_idle = f"uses IS NULL AND {_created_before_period(period)}"
    return aggregate(
        _get_stock_with_checkout_counts(tables, period),
        "branch_id",
        "collection_id",
        item_count="count(*)",
        checkouts="coalesce(sum(uses), 0)",
        turnover="coalesce(sum(uses), 0) / count(*)",
        idle_items=f"count_if({is_idle})",
        idle_value=f"coalesce(sum(if({is_idle}, price, NULL)), 0)",
    )


@report
def subject_turnover(
    tables: Tables, *, period: Period, tag: int = SUBJECT_TAG, subfield: str = "a"
) -> DataFrame:
    """Count in-stock titles, items and checkouts per subject, sorted by checkouts per item descending.

    Headings are compared ignoring case and trailing spaces. A title counts once under each of its headings.
    """
    fields = filter_marc_fields(tables["bib_tags"], MarcPredicate(tag, subfield)).where(
        has_text("data")
    )
    subjects = fields.selectExpr(
        "bib_id", f"{normalize_text('data')} AS subject"
    ).distinct()
    title_stats = aggregate(
        _get_stock_with_checkout_counts(tables, period),
        "bib_id",
        copies="count(*)",
        uses="coalesce(sum(uses), 0)",
    )
    totals = aggregate(
        skew_join(subjects, title_stats, "bib_id"),
        "subject",
        titles="count(*)",
        item_count="sum(copies)",
        checkouts="sum(uses)",
        turnover="sum(uses) / sum(copies)",
    )
    return sort_with_tiebreaker(totals, F.desc("turnover"), "subject")


@report
def stock_transfers(
    tables: Tables, *, period: Period, min_checkouts: int = 2
) -> DataFrame:
    """Recommend transfers of idle items to branches that lend the title but do not stock it.

    There is at most one transfer per title: the idle on-shelf item with the lowest ID goes to the branch with
    the most checkouts, which must be at least ``min_checkouts``. Ties are broken by lowest branch ID.
    """
    checkouts = get_checkout_events(tables, period).with_attribute(
        "item_id", Attribute.ITEM
    )
    checkout_counts = materialize(
        aggregate(
            checkouts, "item_id", "branch_id", uses="count(DISTINCT transaction_id)"
        )
    )
    stock = get_items(tables).where(all_of(in_stock(), "branch_id IS NOT NULL"))

    counts_with_bib = skew_join(
        checkout_counts.where("branch_id IS NOT NULL"),
        tables["item_records"].select("item_id", "bib_id"),
        "item_id",
    )
    demand = aggregate(counts_with_bib, "bib_id", "branch_id", uses="sum(uses)").where(
        f"uses >= {literal(min_checkouts)}"
    )
    unmet_demand = demand.join(
        stock.select("bib_id", "branch_id").distinct(),
        ["bib_id", "branch_id"],
        "left_anti",
    )
    top_branch_expr = "min_by(branch_id, struct(-uses, branch_id))"
    destinations = aggregate(
        unmet_demand, "bib_id", to_branch_id=top_branch_expr, checkouts="max(uses)"
    )

    on_shelf_items = stock.where(
        all_of(
            equal_to("item_status_id", ItemStatus.ON_SHELF),
            _created_before_period(period),
        )
    )
    idle_items = on_shelf_items.join(checkout_counts, "item_id", "left_anti")
    candidates = aggregate(
        idle_items,
        "bib_id",
        item_id="min(item_id)",
        from_branch_id="min_by(branch_id, item_id)",
    )
    transfers = candidates.join(destinations, "bib_id").join(
        get_bib_titles(tables), "bib_id"
    )
    result = transfers.selectExpr(
        "from_branch_id", "to_branch_id", "item_id", "bib_id", "title", "checkouts"
    )
    return sort_with_tiebreaker(result, "from_branch_id", "item_id")


def _count_checkouts_per_item(tables: Tables, period: Period | None) -> DataFrame:
    checkouts = get_checkout_events(tables, period).with_attribute(
        "item_id", Attribute.ITEM
    )
    return aggregate(checkouts, "item_id", uses="count(DISTINCT transaction_id)")


def _get_stock_with_checkout_counts(tables: Tables, period: Period) -> DataFrame:
    """Return in-stock items with their checkout count in ``uses``, which is null if there were no checkouts."""
    return (
        get_items(tables)
        .where(in_stock())
        .join(_count_checkouts_per_item(tables, period), "item_id", "left")
    )


def _created_before_period(period: Period) -> Sql:
    return f"creation_date < {literal(period.start)}"
