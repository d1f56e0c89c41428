"""Checkout-level extracts for half-yearly and annual statistical reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.codes import NETWORK_CHECKOUT_TYPES, Attribute, EventType
from carrel.functions.filters import any_of, not_in
from carrel.operators.branches import BranchList, select_branches, parse_branches
from carrel.operators.events import Events, select_events
from carrel.operators.joins import skew_join
from carrel.operators.labels import BRANCH_NAME, STAFF_NAME, Branch, CodeLookup, decode
from carrel.operators.shaping import sort_with_tiebreaker
from carrel.periods import Period
from carrel.registry import report
from carrel.sources.tables import Tables

_BRANCH_AND_ITEM_ATTRIBUTES = {
    "patron_branch_id": Attribute.PATRON_BRANCH,
    "item_branch_id": Attribute.ITEM_BRANCH,
    "item_id": Attribute.ITEM,
}
_BRANCH_LOOKUPS = (
    BRANCH_NAME,
    Branch("patron_branch_id", "patron_branch"),
    Branch("item_branch_id", "item_branch"),
)
_FACT_HEADER_COLUMNS = ("branch_id", "event_time", "transaction_type_id")
_DESK_HEADER_COLUMNS = ("branch_id", "event_time", "user_id", "workstation_id")
_FACT_COLUMNS = (
    "branch_id",
    "branch_name",
    "event_time",
    "transaction_type_id",
    "transaction_id",
    "patron_code_id",
    "patron_code",
    "patron_branch_id",
    "patron_branch",
    "item_branch_id",
    "item_branch",
    "item_id",
)


def get_checkout_events(
    tables: Tables, period: Period | None, branches: Sequence[int] | None = None
) -> Events:
    """Return checkout events, optionally filtered by period and branch."""
    return select_events(tables, [EventType.CHECKOUT], period, branches)


def get_checkout_and_return_events(
    tables: Tables, period: Period | None = None, **attributes: int
) -> DataFrame:
    """Return one row per timestamped checkout or return and ``item_id``, with the minimum of each extra attribute."""
    events = select_events(
        tables, [EventType.CHECKOUT, EventType.RETURN], period
    ).where("event_time IS NOT NULL")
    return events.with_each("item_id", Attribute.ITEM, attributes)


@report
def checkout_facts(tables: Tables, *, period: Period) -> DataFrame:
    """Return checkouts with the patron code, branches, item and statistical code logged at checkout time.

    The patron code and all three branches must exist in the lookup tables; the item may have been deleted.
    Duplicate attribute rows produce duplicate output rows.
    """
    code_attributes = {
        "patron_code_id": Attribute.PATRON_CODE,
        "statistical_code_id": Attribute.STATISTICAL_CODE,
    }
    checkouts = (
        get_checkout_events(tables, period)
        .keeping(*_FACT_HEADER_COLUMNS)
        .widen(_BRANCH_AND_ITEM_ATTRIBUTES | code_attributes)
    )
    facts = decode(tables, checkouts, *_BRANCH_LOOKUPS, CodeLookup("patron_code"))
    return _sort_by_branch_and_patron_code(
        facts.selectExpr(*_FACT_COLUMNS, "statistical_code_id")
    )


@report
def checkout_facts_current_item(tables: Tables, *, period: Period) -> DataFrame:
    """Return deduplicated checkouts with each item's current shelf location and statistical code.

    Changing an item's codes reclassifies its past checkouts, and deleting the item drops them from the report.
    """
    attributes = _BRANCH_AND_ITEM_ATTRIBUTES | {"patron_code_id": Attribute.PATRON_CODE}
    checkouts = (
        get_checkout_events(tables, period)
        .keeping(*_FACT_HEADER_COLUMNS)
        .widen(attributes, distinct=True)
    )
    items = tables["item_records"].selectExpr(
        "item_id", "shelf_location_id", "statistical_code_id"
    )
    facts = decode(
        tables,
        skew_join(checkouts, items, "item_id"),
        *_BRANCH_LOOKUPS,
        CodeLookup("patron_code")
    )
    return _sort_by_branch_and_patron_code(
        facts.selectExpr(*_FACT_COLUMNS, "shelf_location_id", "statistical_code_id")
    )


@report
def patron_circulation(
    tables: Tables, *, period: Period, branches: BranchList = None
) -> DataFrame:
    """Return one row per checkout at the selected branches and distinct known patron code logged for it.

    ``branches`` is a list of organization IDs. Omit it or pass only 0 to select all branches.
    """
    selected_branches = select_branches(tables, branches)
    events = get_checkout_events(tables, period, parse_branches(branches))
    checkouts = events.with_attribute(
        "patron_code_id", Attribute.PATRON_CODE, distinct=True
    )
    result = decode(
        tables,
        checkouts.join(selected_branches, "branch_id"),
        CodeLookup("patron_code"),
    ).selectExpr(
        "branch_id",
        "branch_name",
        "event_time",
        "transaction_type_id",
        "transaction_id",
        "patron_code_id",
        "patron_code",
    )
    return _sort_by_branch_and_patron_code(result)


@report
def local_checkouts(
    tables: Tables,
    *,
    period: Period,
    network_types: Sequence[int] = NETWORK_CHECKOUT_TYPES
) -> DataFrame:
    """Return checkouts not made through the external lending network, with patron, item, staff user and workstation.

    Checkouts with a null checkout type are treated as local.
    """
    events = get_checkout_events(tables, period).keeping(*_DESK_HEADER_COLUMNS)
    attributes = _BRANCH_AND_ITEM_ATTRIBUTES | {
        "patron_id": Attribute.PATRON,
        "patron_code_id": Attribute.PATRON_CODE,
    }
    checkouts = events.widen(
        attributes, {"checkout_type": Attribute.CHECKOUT_TYPE}, distinct=True
    )
    local = checkouts.where(
        any_of("checkout_type IS NULL", not_in("checkout_type", network_types))
    )
    result = decode(
        tables,
        local,
        *_BRANCH_LOOKUPS,
        CodeLookup("patron_code"),
        STAFF_NAME,
        CodeLookup("workstation")
    ).selectExpr(
        "event_time",
        "branch_id",
        "branch_name",
        "transaction_id",
        "checkout_type",
        "patron_branch_id",
        "patron_branch",
        "patron_id",
        "patron_code_id",
        "patron_code",
        "item_branch_id",
        "item_branch",
        "item_id",
        "user_id",
        "user_name",
        "workstation_id",
        "workstation",
    )
    return sort_with_tiebreaker(result, "event_time", "transaction_id")


@report
def network_checkouts(
    tables: Tables,
    *,
    period: Period,
    network_types: Sequence[int] = NETWORK_CHECKOUT_TYPES
) -> DataFrame:
    """Return checkouts made for the external lending network, with patron, item, staff user and workstation."""
    events = (
        get_checkout_events(tables, period)
        .keeping(*_DESK_HEADER_COLUMNS)
        .with_values(Attribute.CHECKOUT_TYPE, network_types)
    )
    attributes = {
        "checkout_type": Attribute.CHECKOUT_TYPE,
        "patron_id": Attribute.PATRON,
    } | _BRANCH_AND_ITEM_ATTRIBUTES
    checkouts = events.widen(attributes, distinct=True)
    result = decode(
        tables, checkouts, *_BRANCH_LOOKUPS, STAFF_NAME, CodeLookup("workstation")
    ).selectExpr(
        "event_time",
        "branch_id",
        "branch_name",
        "transaction_id",
        "checkout_type",
        "patron_branch_id",
        "patron_branch",
        "patron_id",
        "item_branch_id",
        "item_branch",
        "item_id",
        "user_id",
        "user_name",
        "workstation_id",
        "workstation",
    )
    return sort_with_tiebreaker(result, "event_time", "transaction_id")


def _sort_by_branch_and_patron_code(df: DataFrame) -> DataFrame:
    return sort_with_tiebreaker(df, "branch_name", "patron_code", "transaction_id")
