"""Patron behaviour reports: visit frequency, loan duration and cohort retention."""

from pyspark.sql import DataFrame

from carrel.codes import Attribute, EventType
from carrel.functions import literal
from carrel.functions.dates import epoch_hour, month_label, month_index, seconds_between
from carrel.functions.filters import all_of, in_period, equal_to
from carrel.operators.joins import skew_join
from carrel.operators.quantiles import MEDIAN, P90, aggregate_with_quantiles
from carrel.operators.sequences import with_next_value
from carrel.operators.shaping import aggregate, sort_with_tiebreaker
from carrel.periods import Period, month_start
from carrel.registry import report
from carrel.reports.circulation import (
    get_checkout_events,
    get_checkout_and_return_events,
)
from carrel.sources.tables import Tables


@report
def patron_visits(
    tables: Tables, *, period: Period, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize checkouts into visits, and count visits, distinct visitors and checkouts per branch and month.

    A visit is a sequence of one patron's checkouts at one branch, each less than ``gap_minutes`` after the
    previous one. It is attributed to the month of its last checkout.
    """
    if gap_minutes < 1:
        raise ValueError("the gap between visits is at least a minute")
    gap_seconds = literal(60 * gap_minutes)
    checkouts = (
        get_checkout_events(tables, period)
        .keeping("branch_id", "event_time")
        .with_lowest({"patron_id": Attribute.PATRON})
    )
    # Checkouts in one gap-sized time bucket share a visit, so pre-aggregate to keep even hot patrons' window sorts small.
    time_buckets = aggregate(
        checkouts.where("patron_id IS NOT NULL"),
        "patron_id",
        "branch_id",
        f"{month_label('event_time')} AS event_month",
        f"{seconds_between(literal(period.start), 'event_time')} div {gap_seconds} AS slot",
        first_time="min(event_time)",
        last_time="max(event_time)",
        checkouts="count(*)",
    )
    next_time_expr = (
        "lead(first_time) OVER (PARTITION BY patron_id, branch_id ORDER BY first_time)"
    )
    totals = aggregate(
        time_buckets.selectExpr(
            "*", f"{seconds_between('last_time', next_time_expr)} AS pause"
        ),
        "branch_id",
        "event_month",
        visits=f"count_if(pause IS NULL OR pause >= {gap_seconds})",
        visitors="count(DISTINCT patron_id)",
        checkouts="sum(checkouts)",
    )
    return sort_with_tiebreaker(totals, "branch_id", "event_month")


@report
def loan_lengths(tables: Tables, *, period: Period) -> DataFrame:
    """Summarize the period's checkouts, their returns and loan duration in calendar days per logged material type.

    A checkout counts as returned if the item's next event is a return rather than another checkout.
    """
    events_with_return = with_next_value(
        get_checkout_and_return_events(
            tables, Period.since(period.start), material_type_id=Attribute.MATERIAL_TYPE
        ),
        keys=["item_id"],
        order=["event_time", "transaction_id"],
        block=epoch_hour("event_time"),
        value=f"if(transaction_type_id = {EventType.RETURN}, event_time, NULL)",
        name="returned_at",
    )
    checkouts = events_with_return.where(
        all_of(
            equal_to("transaction_type_id", EventType.CHECKOUT),
            in_period("event_time", period),
        )
    )
    loans = checkouts.selectExpr(
        "material_type_id", "datediff(returned_at, event_time) AS days"
    )
    quantiles = {"median_days": MEDIAN, "p90_days": P90}
    return aggregate_with_quantiles(
        loans,
        ["material_type_id"],
        "days",
        quantiles,
        checkouts="count(*)",
        returned="count(days)",
    )


@report
def patron_retention(tables: Tables, *, registered: Period) -> DataFrame:
    """Count active borrowers per monthly registration cohort, for the registration month and each later month.

    Months in which a cohort has no checkouts are omitted.
    """
    new_patrons = (
        tables["patrons"]
        .where(in_period("registration_date", registered))
        .selectExpr(
            "patron_id",
            f"{month_label('registration_date')} AS registered_month",
            f"{month_index('registration_date')} AS first_month",
        )
    )
    checkouts = get_checkout_events(
        tables, Period.since(month_start(registered.start))
    ).with_attribute("patron_id", Attribute.PATRON)
    active_months = checkouts.selectExpr(
        "patron_id", f"{month_index('event_time')} AS month"
    ).distinct()
    active_counts = aggregate(
        skew_join(active_months, new_patrons, "patron_id").where(
            "month >= first_month"
        ),
        "registered_month",
        "month - first_month AS months_later",
        active_patrons="count(*)",
    )
    result = active_counts.join(
        aggregate(new_patrons, "registered_month", new_patrons="count(*)"),
        "registered_month",
    ).selectExpr(
        "registered_month",
        "months_later",
        "new_patrons",
        "active_patrons",
        "active_patrons / new_patrons AS share",
    )
    return sort_with_tiebreaker(result, "registered_month", "months_later")
