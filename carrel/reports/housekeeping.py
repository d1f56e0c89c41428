"""Data quality reports: records to correct, relabel or delete, and workstations with clock problems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.codes import Attribute, EventType, ItemStatus
from carrel.functions import Sql, literal
from carrel.functions.dates import timestamp_literal, seconds_between
from carrel.functions.filters import is_in, in_period
from carrel.functions.text import normalize_text, has_text
from carrel.operators.events import get_event_headers, select_events
from carrel.operators.joins import skew_join
from carrel.operators.labels import CodeLookup, decode
from carrel.operators.records import ON_LOAN, explode_isbns, get_items, get_patrons
from carrel.operators.sequences import get_latest_events
from carrel.operators.shaping import aggregate, explode_selections
from carrel.periods import DateLike, Period
from carrel.registry import report
from carrel.reports.circulation import get_checkout_and_return_events
from carrel.sources.tables import Tables

_MINUTE, _DAY, _YEAR = 60, 86_400, 365 * 86_400

# Checksum weights: the weighted digit sum is a multiple of 11 for a valid ISBN-10 and of 10 for a valid ISBN-13.
_ISBN10_WEIGHTS = (10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
_ISBN13_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)

# Skips an optional "ISBN" prefix, then captures 13 or 10 digits with any spaces or hyphens between them.
# Falls back to the digits before the first space.
_ISBN_PATTERN = (
    r"(?i)^ *(?:ISBN(?:-?1[03][: ])?[: ]*)?"
    r"((?:97[89](?:[ -]*[0-9]){10}|[0-9](?:[ -]*[0-9]){8}[ -]*[0-9X])(?!-*[0-9X])|[0-9][0-9-]*X?)"
)


@report
def patrons_clear_to_delete(
    tables: Tables, *, expired_by: DateLike, quiet_during: Period
) -> DataFrame:
    """Return patrons whose card expired by ``expired_by``, with no open loans and no activity in ``quiet_during``.

    Checkouts, holds and interlibrary loans count as activity; staff edits to the registration do not.
    """
    activity = select_events(
        tables,
        [EventType.CHECKOUT, *EventType.ALL_HOLD, *EventType.ALL_ILL],
        quiet_during,
    )
    active_patrons = activity.with_attribute("patron_id", Attribute.PATRON).select(
        "patron_id"
    )
    borrowers = (
        tables["item_records"].where(ON_LOAN).selectExpr("loan_patron_id AS patron_id")
    )
    expired_patrons = get_patrons(tables).where(
        f"expiration_date <= {timestamp_literal(expired_by)}"
    )
    deletable_patrons = expired_patrons.join(
        active_patrons.unionByName(borrowers).distinct(), "patron_id", "left_anti"
    )
    return deletable_patrons.selectExpr(
        "patron_id", "branch_id", "barcode", "expiration_date"
    )


@report
def loan_conflicts(tables: Tables, *, branch: int | None = None) -> DataFrame:
    """Return items whose status, open loan and event history are inconsistent, one row per conflict type.

    ``out_without_loan`` and ``loan_while_not_out`` are detected from the item record alone. ``already_returned``
    and ``lent_to_another`` compare the open loan with the item's latest checkout or return event.
    """
    circulation_events = get_checkout_and_return_events(
        tables, patron_id=Attribute.PATRON
    )
    latest_events = get_latest_events(
        circulation_events, "item_id", "transaction_type_id", "patron_id"
    )
    is_out = is_in("item_status_id", [ItemStatus.OUT, ItemStatus.OUT_ON_ILL])
    conflict_conditions = {
        "out_without_loan": f"{is_out} AND NOT {ON_LOAN}",
        "loan_while_not_out": f"{ON_LOAN} AND NOT {is_out}",
        "already_returned": f"{ON_LOAN} AND transaction_type_id = {EventType.RETURN}",
        "lent_to_another": f"transaction_type_id = {EventType.CHECKOUT} AND patron_id != loan_patron_id",
    }
    return explode_selections(
        get_items(tables, branch).join(latest_events, "item_id", "left"),
        conflict_conditions,
    ).selectExpr(
        "selection",
        "item_id",
        "branch_id",
        "item_status_id",
        "loan_patron_id",
        "event_time AS last_moved_at",
    )


@report
def shared_barcodes(tables: Tables) -> DataFrame:
    """Return items with a duplicate normalized barcode, along with the number of items that share it."""
    barcoded_items = (
        get_items(tables)
        .where(has_text("barcode"))
        .selectExpr("*", f"{normalize_text('barcode')} AS scanned")
    )
    duplicates = aggregate(barcoded_items, "scanned", copies="count(*)").where(
        "copies > 1"
    )
    return skew_join(barcoded_items, duplicates, "scanned").selectExpr(
        "item_id", "branch_id", "barcode", "copies"
    )


@report
def malformed_isbns(tables: Tables) -> DataFrame:
    """Return ISBN index entries that an exact-match search would miss, with the reason and the normalized ISBN.

    The first matching reason is reported: ``filler`` (no non-zero digit), ``wrong_length`` (neither ISBN-10 nor
    ISBN-13), ``bad_check_digit`` (invalid checksum) or ``untidy`` (contains hyphens, spaces, a prefix or a note).
    """
    entries = explode_isbns(tables["bibs"]).selectExpr(
        "*",
        f"translate(regexp_extract(isbn, {literal(_ISBN_PATTERN)}), 'x- ', 'X') AS bare_isbn",
    )
    problem_expr = f"""
        CASE WHEN isbn NOT RLIKE '[1-9]' THEN 'filler'
             WHEN bare_isbn NOT RLIKE '^([0-9]{{9}}[0-9X]|[0-9]{{13}})$' THEN 'wrong_length'
             WHEN NOT {_has_valid_check_digit("bare_isbn")} THEN 'bad_check_digit'
             WHEN isbn != bare_isbn THEN 'untidy' END
    """
    # The explode blocks predicate pushdown, so the CASE expression is evaluated once instead of twice.
    return entries.selectExpr("*", f"explode(array({problem_expr})) AS problem").where(
        "problem IS NOT NULL"
    )


@report
def workstation_clock_audit(
    tables: Tables, *, period: Period | None = None
) -> DataFrame:
    """Count events per workstation whose event time differs from the time they were stored.

    Reports use the workstation's event time, so these events fall in the wrong period or arrive after their
    period has closed. ``ahead`` means the clock is over a minute fast, ``late`` that the upload was delayed by
    over a day, and ``reset`` that the clock is over a year behind. ``period`` filters on the stored time.
    """
    events = get_event_headers(tables, None).where(
        in_period("transaction_date", period)
    )
    delays = events.selectExpr(
        "workstation_id",
        f"{seconds_between('event_time', 'transaction_date')} AS delay",
    )
    count_exprs = {
        "events": "count(*)",
        "untimed": "count_if(delay IS NULL)",
        "ahead": f"count_if(delay < -{_MINUTE})",
        "late": f"count_if(delay > {_DAY} AND delay <= {_YEAR})",
        "reset": f"count_if(delay > {_YEAR})",
    }
    result = decode(
        tables,
        aggregate(delays, "workstation_id", **count_exprs),
        CodeLookup("workstation", required=False),
    )
    return result.selectExpr("workstation_id", "workstation", *count_exprs)


def _has_valid_check_digit(isbn: Sql) -> Sql:
    def weighted_sum(weights: Sequence[int]) -> Sql:
        digits = (
            f"instr('123456789X', substring({isbn}, {index + 1}, 1))"
            for index in range(len(weights))
        )
        return " + ".join(
            f"{weight} * {digit}" for weight, digit in zip(weights, digits)
        )

    return f"if(length({isbn}) = 10, ({weighted_sum(_ISBN10_WEIGHTS)}) % 11, ({weighted_sum(_ISBN13_WEIGHTS)}) % 10) = 0"
