"""Circulation statistics by patron, title, item and stock source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.codes import NETWORK_CHECKOUT_TYPES, Attribute, EventType, ItemStatus
from carrel.functions import Sql
from carrel.functions.dates import half_year_label, month_label
from carrel.functions.filters import all_of, equal_to, not_in
from carrel.operators.events import get_event_headers
from carrel.operators.joins import skew_join
from carrel.operators.labels import BRANCH_NAME, Branch, CodeLookup, decode
from carrel.operators.records import get_bib_titles, get_items
from carrel.operators.shaping import (
    aggregate,
    sort_with_tiebreaker,
    top_n,
    with_subtotals,
)
from carrel.periods import Period
from carrel.registry import report
from carrel.reports.circulation import get_checkout_events
from carrel.sources.tables import Tables

_PERIOD_LABELS = {"month": month_label, "half_year": half_year_label}

# Conditions that classify a checkout by the source of its item. They are mutually exclusive and exhaustive.
_STOCK_SOURCES = {
    "network": "is_network",
    "own_stock": "NOT is_network AND patron_branch_id = item_branch_id",
    "shared_stock": "NOT is_network AND patron_branch_id != item_branch_id",
    "unclassified": "NOT is_network AND (patron_branch_id IS NULL OR item_branch_id IS NULL)",
}


@report
def distinct_patrons_by_stat_code(
    tables: Tables,
    *,
    period: Period,
    codes: Sequence[int],
    branches: Sequence[int] | None = None,
) -> DataFrame:
    """Count distinct patrons who borrowed items with the given statistical codes, per branch name."""
    return _count_distinct_patrons(
        tables, period, Attribute.STATISTICAL_CODE, codes, branches
    )


@report
def distinct_patrons_by_shelf(
    tables: Tables,
    *,
    period: Period,
    shelves: Sequence[int],
    branches: Sequence[int] | None = None,
) -> DataFrame:
    """Count distinct patrons who borrowed items from the given shelf locations, per branch name."""
    return _count_distinct_patrons(
        tables, period, Attribute.SHELF_LOCATION, shelves, branches
    )


@report
def top_titles(
    tables: Tables,
    *,
    period: Period,
    n: int = 40,
    exclude_shelves: Sequence[int] = (),
    scoped: bool = True,
) -> DataFrame:
    """Return the most borrowed titles, with checkouts counted per logged material type and shelf location.

    Checkouts without a shelf location are excluded. The shelf name is looked up at the item's current branch;
    ``scoped=False`` instead counts the checkout under every branch's name for that shelf id.
    """
    attributes = {
        "material_type_id": Attribute.MATERIAL_TYPE,
        "shelf_location_id": Attribute.SHELF_LOCATION,
        "item_id": Attribute.ITEM,
    }
    checkouts = get_checkout_events(tables, period).keeping().widen(attributes)
    filtered_checkouts = checkouts.where(
        all_of(
            "shelf_location_id IS NOT NULL",
            not_in("shelf_location_id", exclude_shelves),
        )
    )
    item_counts = aggregate(filtered_checkouts, *attributes, checkouts="count(*)")
    labelled_counts = decode(
        tables,
        skew_join(
            item_counts,
            get_items(tables).selectExpr("item_id", "bib_id", "branch_id"),
            "item_id",
        ),
        CodeLookup("material_type"),
        CodeLookup(
            "shelf_location", scope="branch_id", any_scope=not scoped, required=False
        ),
    )
    group_cols = ["bib_id", "material_type_id", "shelf_location_id", "shelf_location"]
    title_counts = aggregate(
        labelled_counts, *group_cols, "material_type", checkouts="sum(checkouts)"
    )
    result = skew_join(title_counts, get_bib_titles(tables), "bib_id").selectExpr(
        "bib_id",
        "title",
        "author",
        "material_type_id",
        "material_type",
        "shelf_location_id",
        "shelf_location",
        "checkouts",
    )
    return top_n(result, n, F.desc("checkouts"), *group_cols)


@report
def circulation_by_item(
    tables: Tables, *, period: Period, owning_branch: int | None = None
) -> DataFrame:
    """Count checkouts per item, highest first. Items with identical display columns are grouped into one row.

    Details are joined only for borrowed items, and checkouts are grouped by a hash of the display columns
    rather than their full text.
    """
    display_cols = [
        "owning_branch_id",
        "title",
        "author",
        "barcode",
        "call_number",
        "material_type",
        "shelf_location_id",
        "collection",
    ]
    checkouts = (
        get_checkout_events(tables, period)
        .keeping()
        .with_attribute("item_id", Attribute.ITEM)
        .where("item_id IS NOT NULL")
    )
    owned_items = tables["item_records"].where(
        equal_to("owning_branch_id", owning_branch)
    )
    borrowed_items = owned_items.join(checkouts.select("item_id").distinct(), "item_id")
    item_details = decode(
        tables,
        skew_join(borrowed_items, get_bib_titles(tables), "bib_id"),
        CodeLookup("material_type"),
        CodeLookup("collection"),
    )
    hashed_items = item_details.selectExpr(
        "item_id",
        *display_cols,
        f"unhex(sha2(to_json(struct({', '.join(display_cols)})), 256)) AS entry",
    )
    checkouts_with_hash = skew_join(
        checkouts, hashed_items.select("item_id", "entry"), "item_id"
    )
    counts = aggregate(
        checkouts_with_hash, "entry", checkouts="count(DISTINCT transaction_id)"
    )
    result = (
        hashed_items.drop("item_id")
        .dropDuplicates(["entry"])
        .join(counts, "entry")
        .drop("entry")
    )
    return sort_with_tiebreaker(result, F.desc("checkouts"), "barcode")


@report
def nonlocal_checkouts(tables: Tables) -> DataFrame:
    """Count each branch's items currently checked out through another branch, per record status."""
    nonlocal_items = get_items(tables).where(
        f"item_status_id = {ItemStatus.OUT} AND branch_id != loaning_org_id"
    )
    counts = aggregate(
        nonlocal_items,
        "branch_id",
        "item_status_id",
        "record_status_id",
        item_count="count(*)",
    )
    result = decode(tables, counts, BRANCH_NAME, CodeLookup("item_status")).selectExpr(
        "branch_id",
        "branch_name",
        "item_status_id",
        "item_status",
        "record_status_id",
        "item_count",
    )
    return sort_with_tiebreaker(result, "branch_name", "branch_id", "record_status_id")


@report
def recoded_checkouts(tables: Tables, *, period: Period) -> DataFrame:
    """Count checkouts per branch whose item has since been deleted, moved, reshelved or recoded.

    These explain discrepancies between reports based on current item records and those based on the log. A
    checkout is counted once per item it references, and counts as changed only if the logged value is not null.
    """
    checkouts = get_checkout_events(tables, period).with_each(
        "item_id",
        Attribute.ITEM,
        {
            "logged_branch": Attribute.ITEM_BRANCH,
            "logged_shelf": Attribute.SHELF_LOCATION,
            "logged_code": Attribute.STATISTICAL_CODE,
        },
    )
    items = tables["item_records"].selectExpr("*", "TRUE AS found")

    def count_changed(logged_col: str, current_col: str) -> Sql:
        return f"count_if(found AND {logged_col} IS NOT NULL AND {logged_col} IS DISTINCT FROM {current_col})"

    return aggregate(
        skew_join(checkouts, items, "item_id", "left"),
        "branch_id",
        checkouts="count(*)",
        deleted="count_if(found IS NULL)",
        moved=count_changed("logged_branch", "assigned_branch_id"),
        reshelved=count_changed("logged_shelf", "shelf_location_id"),
        recoded=count_changed("logged_code", "statistical_code_id"),
    )


@report
def checkouts_by_period(
    tables: Tables, *, grain: str = "month", period: Period | None = None
) -> DataFrame:
    """Count checkouts per branch and ``month`` or ``half_year``, using the same labels as the periodic exports."""
    if grain not in _PERIOD_LABELS:
        raise ValueError(
            f"the grain is one of {', '.join(_PERIOD_LABELS)}, not {grain!r}"
        )
    events = get_event_headers(tables, [EventType.CHECKOUT], period)
    counts = aggregate(
        events,
        f"{_PERIOD_LABELS[grain]('event_time')} AS period",
        "branch_id",
        checkouts="count(*)",
    )
    return sort_with_tiebreaker(counts, "period", "branch_id")


@report
def annual_circulation_summary(
    tables: Tables,
    *,
    period: Period,
    network_types: Sequence[int] = NETWORK_CHECKOUT_TYPES,
) -> DataFrame:
    """Count checkouts by stock source, and distinct patrons, per month, per branch and overall.

    A non-network checkout is ``own_stock`` if the item belongs to the patron's branch, ``shared_stock``
    if it belongs to another branch, and ``unclassified`` if either branch is missing from the log.
    """
    count_exprs = {"checkouts": "count(*)"} | {
        name: f"count_if({condition})" for name, condition in _STOCK_SOURCES.items()
    }
    checkouts = _get_deduplicated_checkouts(
        tables, period, network_types, patron_id=Attribute.PATRON
    )
    patron_counts = aggregate(
        checkouts,
        "branch_id",
        f"{month_label('event_time')} AS event_month",
        "patron_id",
        **count_exprs,
    )
    return with_subtotals(
        patron_counts,
        **{name: f"sum({name})" for name in count_exprs},
        patrons="count(DISTINCT patron_id)",
    )


@report
def interbranch_lending_balance(
    tables: Tables,
    *,
    period: Period,
    network_types: Sequence[int] = NETWORK_CHECKOUT_TYPES,
) -> DataFrame:
    """Count checkouts of each branch's items by another branch's patrons, with the reverse count and net balance."""
    shared_checkouts = _get_deduplicated_checkouts(tables, period, network_types).where(
        _STOCK_SOURCES["shared_stock"]
    )
    pair_counts = aggregate(
        shared_checkouts,
        "item_branch_id AS lender_id",
        "patron_branch_id AS borrower_id",
        lent="count(*)",
    )
    pair_total_expr = "sum(lent) OVER (PARTITION BY least(lender_id, borrower_id), greatest(lender_id, borrower_id))"
    result = decode(
        tables,
        pair_counts,
        Branch("lender_id", "lender"),
        Branch("borrower_id", "borrower"),
    ).selectExpr(
        "lender_id",
        "lender",
        "borrower_id",
        "borrower",
        "lent",
        f"{pair_total_expr} - lent AS borrowed",
    )
    return result.selectExpr("*", "lent - borrowed AS balance")


def _count_distinct_patrons(
    tables: Tables,
    period: Period,
    attribute: int,
    codes: Sequence[int],
    branches: Sequence[int] | None,
) -> DataFrame:
    events = get_checkout_events(tables, period, branches).with_values(attribute, codes)
    checkouts = events.keeping("branch_id").widen(
        {"code": attribute, "patron_id": Attribute.PATRON}, distinct=True
    )
    counts = aggregate(
        decode(tables, checkouts, BRANCH_NAME),
        "branch_name",
        patrons="count(DISTINCT patron_id)",
    )
    return sort_with_tiebreaker(counts, "branch_name")


def _get_deduplicated_checkouts(
    tables: Tables,
    period: Period,
    network_types: Sequence[int],
    **extra_attributes: int,
) -> DataFrame:
    """Return one row per checkout, with ``is_network`` and the minimum logged branch ids and ``extra_attributes``."""
    attributes = {
        "network_type": Attribute.CHECKOUT_TYPE,
        "patron_branch_id": Attribute.PATRON_BRANCH,
        "item_branch_id": Attribute.ITEM_BRANCH,
    }
    events = get_checkout_events(tables, period).with_values(
        Attribute.CHECKOUT_TYPE, network_types
    )
    return events.with_lowest(attributes | extra_attributes).selectExpr(
        "*", "network_type IS NOT NULL AS is_network"
    )
