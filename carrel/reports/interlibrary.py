"""Interlibrary loan (ILL) reports, covering titles borrowed from libraries outside the consortium."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.codes import Attribute, EventType
from carrel.operators.events import resolve_string, select_events
from carrel.operators.joins import skew_join
from carrel.operators.labels import BRANCH_NAME, STAFF_NAME, Branch, CodeLookup, decode
from carrel.operators.sequences import compute_milestones
from carrel.operators.shaping import aggregate, sort_with_tiebreaker
from carrel.periods import DateLike, Period
from carrel.registry import report
from carrel.reports.audit import transaction_data
from carrel.sources.folders import materialize
from carrel.sources.tables import Tables

_BRANCH_ATTRIBUTES = {
    "patron_branch_id": Attribute.ILL_PATRON_BRANCH,
    "pickup_branch_id": Attribute.ILL_PICKUP_BRANCH,
}


@report
def ill_transactions(tables: Tables, *, period: Period | None = None) -> DataFrame:
    """Return ILL events with the staff user, title, patron and the branches logged on each event."""
    result = decode(tables, _get_ill_events(tables, period), STAFF_NAME).selectExpr(
        "event_time",
        "user_name",
        "request_id",
        "ill_action",
        "title",
        "patron_barcode",
        "patron_name",
        "patron_branch",
        "pickup_branch",
    )
    return sort_with_tiebreaker(result, "event_time", "request_id")


@report
def ill_holds_last_month(tables: Tables, *, as_of: DateLike) -> DataFrame:
    """Return last month's ILL events with the request's format and staff notes and the patron's current branch."""
    requests = _get_ill_requests(tables).selectExpr(
        "request_id", "format_id", "staff_notes"
    )
    events = skew_join(
        _get_ill_events(tables, Period.previous_month(as_of)), requests, "request_id"
    )
    result = decode(
        tables, events, CodeLookup("format", label="format_name")
    ).selectExpr(
        "event_time",
        "request_id",
        "ill_action",
        "title",
        "format_name",
        "staff_notes",
        "home_branch_id AS patron_branch_id",
        "patron_name",
    )
    return sort_with_tiebreaker(result, "event_time", "request_id")


@report
def ill_incoming_last_month(tables: Tables, *, as_of: DateLike) -> DataFrame:
    """Return last month's ILL events with the supplied item, its branch and its collection, if it still exists."""
    requests = _get_ill_requests(tables).selectExpr(
        "request_id", "item_id AS supplied_id"
    )
    items = tables["item_records"].selectExpr(
        "item_id AS supplied_id",
        "item_id",
        "collection_id",
        "assigned_branch_id AS item_branch_id",
    )
    events = skew_join(
        _get_ill_events(tables, Period.previous_month(as_of)), requests, "request_id"
    )
    events = skew_join(events, items, "supplied_id", "left")
    result = decode(
        tables, events, STAFF_NAME, CodeLookup("collection", required=False)
    ).selectExpr(
        "event_time",
        "request_id",
        "ill_action",
        "transaction_id",
        "user_id",
        "user_name",
        "title",
        "item_branch_id",
        "collection_id",
        "collection",
        "item_id",
        "home_branch_id AS patron_branch_id",
        "patron_code_id",
    )
    return sort_with_tiebreaker(result, "event_time", "request_id")


@report
def ill_request_facts(tables: Tables, *, period: Period) -> DataFrame:
    """Return each ILL request with its workstation, patron code, and transaction, patron and pickup branches."""
    events = select_events(tables, [EventType.ILL_REQUESTED], period)
    header_columns = [
        "transaction_type_id",
        "event_time",
        "workstation_id",
        "branch_id",
    ]
    return decode(
        tables,
        events.keeping(*header_columns).widen(
            _BRANCH_ATTRIBUTES | {"patron_code_id": Attribute.PATRON_CODE}
        ),
        CodeLookup("workstation", label="computer_name", field="short_name"),
        CodeLookup("patron_code"),
        BRANCH_NAME,
        Branch("patron_branch_id", "patron_branch"),
        Branch("pickup_branch_id", "pickup_branch"),
    ).selectExpr(
        "transaction_type_id",
        "event_time",
        "workstation_id",
        "computer_name",
        "patron_code_id",
        "patron_code",
        "patron_branch_id",
        "patron_branch",
        "branch_name",
        "pickup_branch_id",
        "pickup_branch",
    )


@report
def ill_incoming_counts(
    tables: Tables, *, period: Period, branches: Sequence[int] | None = None
) -> DataFrame:
    """Count ILL arrivals per branch for patrons of a known organization."""
    events = select_events(tables, [EventType.ILL_ARRIVED], period, branches)
    arrivals = events.with_attribute("patron_branch_id", Attribute.ILL_PATRON_BRANCH)
    matched_arrivals = decode(tables, arrivals, Branch("patron_branch_id"))
    totals = aggregate(
        matched_arrivals, "branch_id", total="count(DISTINCT transaction_id)"
    )
    result = decode(tables, totals, BRANCH_NAME).selectExpr(
        "branch_id", "branch_name", "total"
    )
    return sort_with_tiebreaker(result, "branch_name", "branch_id")


@report
def ill_transaction_data(
    tables: Tables,
    *,
    period: Period,
    event_type: int = EventType.ILL_REQUESTED,
    subtype: int = Attribute.ILL_REQUEST
) -> DataFrame:
    """Return the raw log rows for one event type and attribute, joined to their header and organization."""
    log_rows = transaction_data(
        tables, types=[event_type], subtypes=[subtype], period=period
    )
    organization_columns = [
        "organization_code_id",
        "name",
        "display_name",
        "abbreviation",
    ]
    organizations = tables.for_lookup("organizations").selectExpr(
        "organization_id", *organization_columns
    )
    return log_rows.join(organizations, "organization_id").selectExpr(
        *log_rows.columns, *organization_columns
    )


@report
def ill_turnaround(tables: Tables) -> DataFrame:
    """Return each ILL request's requested, arrived and returned times, and the calendar days between them."""
    events = select_events(tables, EventType.ALL_ILL).with_attribute(
        "request_id", Attribute.ILL_REQUEST
    )
    milestones = compute_milestones(
        materialize(
            events.selectExpr("request_id", "transaction_type_id", "event_time")
        ),
        "request_id",
        {
            "requested_at": EventType.ILL_REQUESTED,
            "arrived_at": EventType.ILL_ARRIVED,
            "returned_at": EventType.ILL_RETURNED,
        },
    )
    requests_with_milestones = _get_ill_requests(tables).join(
        milestones, "request_id", "left"
    )
    return requests_with_milestones.selectExpr(
        "request_id",
        "status_id",
        "format_id",
        "requested_at",
        "arrived_at",
        "returned_at",
        "datediff(arrived_at, requested_at) AS days_to_arrive",
        "datediff(returned_at, arrived_at) AS days_kept",
    )


def _get_ill_requests(tables: Tables) -> DataFrame:
    return tables["requests"].where("request_kind = 'ill'")


def _get_ill_events(tables: Tables, period: Period | None) -> DataFrame:
    """Return ILL events with type, title, patron and both logged branches resolved, dropping unmatched events."""
    events = select_events(tables, EventType.ALL_ILL, period).keeping(
        "transaction_type_id", "event_time", "user_id"
    )
    request_attributes = {
        "request_id": Attribute.ILL_REQUEST,
        "patron_id": Attribute.PATRON,
        "title_id": Attribute.TITLE_STRING,
    }
    patrons = tables["patrons"].selectExpr(
        "patron_id",
        "patron_code_id",
        "barcode AS patron_barcode",
        "patron_full_name AS patron_name",
        "organization_id AS home_branch_id",
    )
    events_with_patron = skew_join(
        events.widen(request_attributes | _BRANCH_ATTRIBUTES), patrons, "patron_id"
    )
    return decode(
        tables,
        resolve_string(tables, events_with_patron, "title_id", "title"),
        CodeLookup("transaction_type", label="ill_action"),
        Branch("patron_branch_id", "patron_branch", field="display_name"),
        Branch("pickup_branch_id", "pickup_branch", field="display_name"),
    )
