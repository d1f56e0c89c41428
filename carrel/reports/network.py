"""Reports on lending through the external resource-sharing network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.codes import ItemStatus, RequestStatus
from carrel.functions.dates import timestamp_literal
from carrel.functions.filters import all_of, is_in, in_period, equal_to, not_in
from carrel.functions.patterns import matches_pattern
from carrel.functions.text import agency_label, code_label
from carrel.operators.joins import skew_join
from carrel.operators.labels import Branch, CodeLookup, decode
from carrel.operators.records import ON_LOAN, get_bib_titles, get_items
from carrel.operators.shaping import explode_selections, sort_with_tiebreaker
from carrel.periods import DateLike, Period, shift_datetime
from carrel.registry import report
from carrel.sources.schemas import conform_to_schema
from carrel.sources.tables import Tables

_ITEMS_OUT_SCHEMA = """
    item_id bigint, owning_library string, call_number string, item_barcode string, title string,
    home_library string, due_date date
"""


@report
def network_items_out(tables: Tables) -> DataFrame:
    """Return items currently on loan to network patrons, one row per request, with home library and due date."""
    requests = (
        tables["requests"]
        .where(
            f"request_kind = 'hold' AND status_id = {RequestStatus.HOLD_OUT_TO_PATRON}"
        )
        .where("is_network AND NOT is_local")
        .selectExpr(
            "item_id",
            f"{agency_label('patron_agency_code', 'patron_home_library')} AS home_library",
        )
    )
    loans = (
        get_items(tables)
        .where(ON_LOAN)
        .selectExpr("*", "barcode AS item_barcode", "loan_due_date AS due_date")
    )
    network_loans = skew_join(
        skew_join(requests, loans, "item_id"), get_bib_titles(tables), "bib_id"
    )
    result = conform_to_schema(
        decode(tables, network_loans, Branch("branch_id", "owning_library")),
        _ITEMS_OUT_SCHEMA,
    )
    return sort_with_tiebreaker(
        result, "owning_library", "home_library", "due_date", "item_id"
    )


@report
def network_holds_past_date(
    tables: Tables, *, as_of: DateLike, status: int = RequestStatus.ILL_ARRIVED
) -> DataFrame:
    """Return network ILL requests that are still awaiting pickup after their hold-until date."""
    pending_requests = tables["requests"].where(
        all_of("request_kind = 'ill' AND is_network", equal_to("status_id", status))
    )
    return pending_requests.where(
        f"hold_till_date < {timestamp_literal(as_of)}"
    ).select("request_id")


@report
def items_in_transit(
    tables: Tables,
    *,
    period: Period,
    statuses: Sequence[int] = (ItemStatus.TRANSFERRED, ItemStatus.IN_TRANSIT),
) -> DataFrame:
    """Return items sent during the period and still in transit, with their owning, borrowing and sending branches."""
    is_in_transit = all_of(
        is_in("item_status_id", statuses), in_period("item_status_date", period)
    )
    return decode(
        tables,
        tables["item_records"].where(is_in_transit),
        CodeLookup("item_status", field="short_name"),
        Branch("assigned_branch_id", "assigned_branch"),
        Branch("loaning_org_id", "borrowing_branch"),
        Branch("in_transit_sent_branch_id", "sending_branch"),
    ).selectExpr(
        "item_id",
        "item_status_date",
        f"{code_label('item_status_id', 'item_status')} AS status_label",
        "assigned_branch_id",
        "assigned_branch",
        "loaning_org_id",
        "borrowing_branch",
        "in_transit_sent_branch_id",
        "sending_branch",
    )


@report
def network_contribution_review(
    tables: Tables,
    *,
    as_of: DateLike,
    min_age_days: int = 90,
    exclude_material_types: Sequence[int] = (),
    created: Period | None = None,
    material_types: Sequence[int] | None = None,
    embargo_created_by: DateLike | None = None,
    statuses: Sequence[int] = ItemStatus.CIRCULATING,
) -> DataFrame:
    """Return three selections of items withheld from the network, each sorted oldest first.

    ``candidate`` items are at least ``min_age_days`` old and not of an excluded material type.
    ``not_contributed`` items were created in the ``created`` period and have one of the ``material_types``
    that should have been contributed. ``embargoed`` items are marked Embargo and were created on or before
    ``embargo_created_by``, which defaults to ``as_of``. The last two selections are filtered by ``statuses``.
    """
    is_withheld = "NOT loanable_outside_system"
    is_circulating = is_in("item_status_id", statuses)
    selections = {
        "candidate": all_of(
            is_withheld,
            not_in("material_type_id", exclude_material_types),
            f"creation_date <= {timestamp_literal(shift_datetime(as_of, days=-min_age_days))}",
        ),
        "not_contributed": all_of(
            is_withheld,
            is_circulating,
            is_in("material_type_id", material_types),
            in_period("creation_date", created),
        ),
        "embargoed": all_of(
            is_circulating,
            f"creation_date <= {timestamp_literal(embargo_created_by or as_of)}",
            matches_pattern("name_of_piece", "Embargo"),
        ),
    }
    selected_items = explode_selections(tables["item_records"], selections)
    result = selected_items.selectExpr(
        "selection", "item_id", "material_type_id", "creation_date"
    )
    return sort_with_tiebreaker(result, "selection", "creation_date", "item_id")
