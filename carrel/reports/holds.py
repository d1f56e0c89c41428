"""Hold reports: staff actions, patron activity, backlog and wait times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.codes import Attribute, EventType
from carrel.functions import literal
from carrel.functions.dates import timestamp_literal, seconds_between
from carrel.functions.filters import all_of, is_in, any_of, in_period, equal_to
from carrel.operators.events import select_events
from carrel.operators.joins import skew_join
from carrel.operators.labels import BRANCH_NAME, STAFF_NAME, Branch, CodeLookup, decode
from carrel.operators.quantiles import MEDIAN, P90, aggregate_with_quantiles
from carrel.operators.records import get_bib_titles, in_stock
from carrel.operators.sequences import get_latest_events, compute_milestones
from carrel.operators.shaping import aggregate, sort_with_tiebreaker
from carrel.periods import DateLike, Period, shift_datetime
from carrel.registry import report
from carrel.sources.folders import materialize
from carrel.sources.tables import Tables

_STAFF_ACTIONS = (
    EventType.HOLD_PLACED,
    EventType.HOLD_DENIED,
    EventType.HOLD_CANCELLED,
    EventType.HOLD_TRANSFERRED,
)
_HOLD_ACTION = CodeLookup("transaction_type", label="hold_action")

# Maps each open hold state to the event types that put a hold in that state.
_OPEN_STATES = {
    "waiting": (
        EventType.HOLD_PLACED,
        EventType.HOLD_PENDING,
        EventType.HOLD_TRANSFERRED,
    ),
    "in_transit": (EventType.HOLD_SHIPPED,),
    "on_shelf": (EventType.HOLD_READY,),
}


@report
def hold_actions(
    tables: Tables,
    *,
    period: Period,
    types: Sequence[int] = _STAFF_ACTIONS,
    bib: int | None = None,
) -> DataFrame:
    """Return hold placements, denials, cancellations and transfers with the staff user, newest first.

    A hold often has no item assigned yet, so the item and pickup branch may be null or unmatched.
    """
    events = select_events(tables, types, period).keeping(
        "event_time", "transaction_type_id", "user_id"
    )
    if bib is not None:
        events = events.with_values(Attribute.BIB, [bib])
    actions = events.widen(
        {
            "hold_id": Attribute.HOLD,
            "patron_id": Attribute.PATRON,
            "bib_id": Attribute.BIB,
            "item_id": Attribute.ITEM,
            "pickup_branch_id": Attribute.PICKUP_BRANCH,
        }
    )
    items = tables["item_records"].selectExpr("item_id", "barcode AS item_barcode")
    patrons = tables["patrons"].selectExpr(
        "patron_id",
        "patron_full_name AS patron_name",
        "barcode AS patron_barcode",
        "organization_id AS home_branch_id",
    )
    actions = skew_join(actions, items, "item_id", "left")
    actions = skew_join(actions, patrons, "patron_id")
    actions = skew_join(actions, get_bib_titles(tables), "bib_id")
    branch_lookups = Branch("home_branch_id", "patron_branch"), Branch(
        "pickup_branch_id", "pickup_branch", required=False
    )
    result = decode(
        tables, actions, _HOLD_ACTION, STAFF_NAME, *branch_lookups
    ).selectExpr(
        "event_time",
        "hold_id",
        "hold_action",
        "user_id",
        "user_name",
        "bib_id",
        "title",
        "item_id",
        "item_barcode",
        "pickup_branch",
        "patron_id",
        "patron_name",
        "patron_branch",
        "patron_barcode",
    )
    return sort_with_tiebreaker(result, F.desc("event_time"), "hold_id")


@report
def hold_activity(
    tables: Tables,
    *,
    period: Period,
    types: Sequence[int] = (EventType.HOLD_READY,),
    branch: int | None = None,
    item_branch: int | None = None,
    item_branch_attribute: int | None = Attribute.ITEM_BRANCH,
) -> DataFrame:
    """Return the titles held for each patron at a branch, with the item's owning branch.

    Repeated combinations are deduplicated. The title is null for deleted bibs. If the log has no fixed subtype
    for the item's branch, pass ``item_branch_attribute=None`` to match any attribute whose numeric value is a
    branch id.
    """
    events = select_events(tables, types, period, None if branch is None else [branch])
    if item_branch_attribute is None:
        events = events.with_all_values_as(Attribute.ITEM_BRANCH)
        item_branch_attribute = Attribute.ITEM_BRANCH
    if item_branch is not None:
        events = events.with_values(item_branch_attribute, [item_branch])
    attributes = {
        "patron_id": Attribute.PATRON,
        "bib_id": Attribute.BIB,
        "item_branch_id": item_branch_attribute,
    }
    hold_events = events.keeping("branch_id", "transaction_type_id").widen(
        attributes, distinct=True
    )
    patrons = tables["patrons"].selectExpr(
        "patron_id", "patron_full_name AS patron_name"
    )
    holds = skew_join(
        hold_events.drop("transaction_id").distinct(), patrons, "patron_id"
    )
    holds = skew_join(holds, get_bib_titles(tables), "bib_id", "left")
    result = decode(
        tables,
        holds,
        _HOLD_ACTION,
        BRANCH_NAME,
        Branch("item_branch_id", "item_branch"),
    ).selectExpr(
        "branch_id",
        "branch_name",
        "item_branch_id",
        "item_branch",
        "patron_id",
        "patron_name",
        "bib_id",
        "title",
        "hold_action",
    )
    return sort_with_tiebreaker(result, "patron_name", "patron_id", "bib_id")


def get_hold_events(
    tables: Tables, types: Sequence[int], **attributes: int
) -> DataFrame:
    """Return one row per timestamped event and ``hold_id``, with the minimum value of each extra attribute."""
    events = select_events(tables, types).where("event_time IS NOT NULL")
    headers = events.keeping("transaction_type_id", "event_time", "branch_id")
    return headers.with_each("hold_id", Attribute.HOLD, attributes)


def get_hold_history(tables: Tables, **attributes: int) -> DataFrame:
    """Return each hold's placed, ready and unclaimed events, with extra attributes where logged."""
    return get_hold_events(
        tables,
        [EventType.HOLD_PLACED, EventType.HOLD_READY, EventType.HOLD_UNCLAIMED],
        **attributes,
    )


@report
def hold_fulfilment_times(tables: Tables) -> DataFrame:
    """Count placed, filled and unclaimed holds per pickup branch, with exact median and p90 wait times.

    Wait time runs from a hold's first placed event to its first subsequent ready event. Holds with no placed
    event in the log are excluded.
    """
    milestones = compute_milestones(
        get_hold_history(tables, pickup=Attribute.PICKUP_BRANCH),
        "hold_id",
        {"placed_at": EventType.HOLD_PLACED, "filled_at": EventType.HOLD_READY},
        pickup_branch_id=f"min(if(transaction_type_id = {EventType.HOLD_PLACED}, pickup, NULL))",
        unclaimed=f"bool_or(transaction_type_id = {EventType.HOLD_UNCLAIMED})",
    )
    return aggregate_with_quantiles(
        milestones.selectExpr(
            "pickup_branch_id",
            "unclaimed",
            f"{seconds_between('placed_at', 'filled_at')} AS wait",
        ),
        ["pickup_branch_id"],
        "wait",
        {"median_wait_seconds": MEDIAN, "p90_wait_seconds": P90},
        placed="count(*)",
        filled="count(wait)",
        unclaimed="count_if(unclaimed)",
    )


@report
def daily_hold_backlog(tables: Tables, *, period: Period) -> DataFrame:
    """Count the holds waiting, in transit or on the shelf at the end of each day, per pickup branch.

    A hold's state and branch come from its latest event as of that day, with no lookback limit. ``oldest_days``
    is the age of the oldest such event. Only days that end within the period are included. Holds with the same
    open interval are pre-aggregated before the intervals are exploded into days.
    """
    first_day = literal(period.start.date())
    end_day = literal(period.end.date())
    events = get_hold_events(
        tables, EventType.ALL_HOLD, pickup_branch_id=Attribute.PICKUP_BRANCH
    )
    latest_per_day = aggregate(
        events.where(f"date(event_time) < {end_day}"),
        "hold_id",
        f"greatest(date(event_time), {first_day}) AS since",
        deciding="max(struct(event_time, transaction_id, transaction_type_id, pickup_branch_id))",
    )
    until_expr = (
        f"lead(since, 1, {end_day}) OVER (PARTITION BY hold_id ORDER BY since) AS until"
    )
    state_conditions = {
        state: is_in("transaction_type_id", types)
        for state, types in _OPEN_STATES.items()
    }
    open_intervals = aggregate(
        latest_per_day.selectExpr("deciding.*", "since", until_expr).where(
            all_of("since < until", any_of(*state_conditions.values()))
        ),
        "pickup_branch_id",
        "since",
        "until",
        **{
            state: f"count_if({condition})"
            for state, condition in state_conditions.items()
        },
        oldest="date(min(event_time))",
    )
    backlog = aggregate(
        open_intervals.selectExpr(
            "*", "explode(sequence(since, until - 1)) AS backlog_day"
        ),
        "backlog_day",
        "pickup_branch_id",
        **{state: f"sum({state})" for state in state_conditions},
        oldest_days="max(datediff(backlog_day, oldest))",
    )
    return sort_with_tiebreaker(backlog, "backlog_day", "pickup_branch_id")


@report
def courier_times(tables: Tables, *, period: Period | None = None) -> DataFrame:
    """Count shipped and arrived holds per branch-to-branch route, with transit times in whole hours.

    A trip starts at a hold's first shipped event, which must fall within the period, and ends at the first
    subsequent ready event. The destination is the pickup branch logged on that shipped event.
    """
    events = get_hold_events(
        tables,
        [EventType.HOLD_SHIPPED, EventType.HOLD_READY],
        pickup=Attribute.PICKUP_BRANCH,
    )
    shipment_struct = "struct(event_time, transaction_id, branch_id, pickup)"
    milestones = compute_milestones(
        materialize(events),
        "hold_id",
        {"shipped_at": EventType.HOLD_SHIPPED, "ready_at": EventType.HOLD_READY},
        shipment=f"min(if(transaction_type_id = {EventType.HOLD_SHIPPED}, {shipment_struct}, NULL))",
    )
    trips = milestones.where(in_period("shipped_at", period)).selectExpr(
        "shipment.branch_id AS from_branch_id",
        "shipment.pickup AS to_branch_id",
        f"{seconds_between('shipped_at', 'ready_at')} div 3600 AS hours",
    )
    route_keys = ["from_branch_id", "to_branch_id"]
    quantiles = {"median_hours": MEDIAN, "p90_hours": P90}
    return aggregate_with_quantiles(
        trips,
        route_keys,
        "hours",
        quantiles,
        shipped="count(*)",
        arrived="count(hours)",
    )


@report
def hold_shelf_clearance(
    tables: Tables, *, as_of: DateLike, days: int = 7, branch: int | None = None
) -> DataFrame:
    """Return the items to remove from each branch's hold shelf, oldest first.

    A hold is included if its latest event up to ``as_of`` is a ready event more than ``days`` days old, even if
    its item or patron has since been deleted.
    """
    events = get_hold_events(
        tables, EventType.ALL_HOLD, patron_id=Attribute.PATRON, item_id=Attribute.ITEM
    )
    events_as_of = events.where(f"event_time <= {timestamp_literal(as_of)}")
    holds = get_latest_events(
        events_as_of,
        "hold_id",
        "transaction_type_id",
        "branch_id",
        "patron_id",
        "item_id",
    )
    is_expired = all_of(
        equal_to("transaction_type_id", EventType.HOLD_READY),
        f"event_time < {timestamp_literal(shift_datetime(as_of, days=-days))}",
        equal_to("branch_id", branch),
    )
    patrons = tables["patrons"].selectExpr(
        "patron_id", "patron_full_name AS patron_name"
    )
    items = tables["item_records"].selectExpr(
        "item_id", "bib_id", "barcode AS item_barcode"
    )
    expired_holds = skew_join(holds.where(is_expired), patrons, "patron_id", "left")
    expired_holds = skew_join(expired_holds, items, "item_id", "left")
    result = skew_join(
        expired_holds, get_bib_titles(tables), "bib_id", "left"
    ).selectExpr(
        "branch_id",
        "hold_id",
        "event_time AS ready_at",
        "patron_id",
        "patron_name",
        "item_id",
        "item_barcode",
        "title",
    )
    return sort_with_tiebreaker(result, "branch_id", "ready_at", "hold_id")


@report
def purchase_alerts(tables: Tables, *, holds_per_copy: int = 2) -> DataFrame:
    """Return titles with at least ``holds_per_copy`` waiting holds per holdable, in-stock copy.

    A hold is waiting if its latest event is a placed or pending event. Sorted by queue length, descending.
    """
    events = get_hold_events(tables, EventType.ALL_HOLD, bib_id=Attribute.BIB)
    latest_type_expr = "max_by(transaction_type_id, struct(event_time, transaction_id))"
    holds = aggregate(events, "hold_id", bib_id="min(bib_id)", status=latest_type_expr)
    waiting_holds = holds.where(
        is_in("status", [EventType.HOLD_PLACED, EventType.HOLD_PENDING])
    )
    holdable_items = tables["item_records"].where(all_of(in_stock(), "holdable"))
    queues = (
        aggregate(waiting_holds, "bib_id", waiting_holds="count(*)")
        .join(aggregate(holdable_items, "bib_id", copies="count(*)"), "bib_id", "left")
        .fillna(0, subset=["copies"])
        .where(f"waiting_holds >= {literal(holds_per_copy)} * copies")
    )
    result = queues.join(get_bib_titles(tables), "bib_id").selectExpr(
        "bib_id", "title", "author", "waiting_holds", "copies"
    )
    return sort_with_tiebreaker(result, F.desc("waiting_holds"), "bib_id")
