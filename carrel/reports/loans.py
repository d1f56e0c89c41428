"""Reports on open loans and their notices, formatted as call lists for circulation desks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.codes import OVERDUE_NOTICE_TYPES
from carrel.functions import literal
from carrel.functions.dates import timestamp_literal, iso_day_text
from carrel.functions.filters import all_of, is_in, in_period, equal_to
from carrel.functions.text import truncate_text
from carrel.operators.joins import skew_join
from carrel.operators.labels import Branch, CodeLookup, decode
from carrel.operators.records import ON_LOAN, get_items, get_setting_entries
from carrel.operators.shaping import aggregate, sort_with_tiebreaker
from carrel.periods import DateLike, Period, month_start, shift_datetime
from carrel.registry import report
from carrel.sources.tables import Tables

# Maximum widths of the printed fields.
_BARCODE_WIDTH = 20
_TEXT_WIDTH = 255

_HOME_BRANCH = Branch("patron_branch_id", "branch_name")
_ITEM_STATUS = CodeLookup("item_status", field="short_name")
_LOAN_AND_CONTACT_COLUMNS = (
    "item_barcode",
    "item_status",
    "title",
    "author",
    "due_date",
    "patron_name",
    "phone1",
    "phone2",
    "email",
    "patron_barcode",
)


@report
def overdue_notices(
    tables: Tables,
    *,
    as_of: DateLike,
    reporting_branch: int | None = None,
    types: Sequence[int] = OVERDUE_NOTICE_TYPES,
) -> DataFrame:
    """Return overdue notices from the last 24 hours whose item is still on loan to the same patron.

    The branch and delivery method come from the patron record, not from the notice.
    """
    notice_filter = all_of(
        is_in("notification_type_id", types),
        f"creation_date > {timestamp_literal(shift_datetime(as_of, days=-1))}",
        equal_to("reporting_org_id", reporting_branch),
    )
    notices = tables["notices"].where(notice_filter).drop("delivery_option_id")
    overdue_loans = _join_borrower_and_title(
        tables, skew_join(notices, _get_open_loans(tables), ["item_id", "patron_id"])
    )
    result = decode(
        tables,
        overdue_loans,
        _HOME_BRANCH,
        CodeLookup("delivery_option", label="notice_method"),
    ).selectExpr(
        "reporting_org_id",
        "patron_id",
        "item_barcode",
        "title",
        "due_date",
        "item_id",
        "renewals",
        "bib_id",
        "renewal_limit",
        "notification_type_id",
        "notice_method",
        "branch_name",
        "patron_barcode",
        "patron_name",
        "phone1",
        "phone2",
    )
    return sort_with_tiebreaker(result, "patron_id", "item_id")


@report
def queued_notices(tables: Tables, *, delivery_option: int = 1) -> DataFrame:
    """Return the notices queued for one delivery method, sorted by reporting branch."""
    notices = tables["notices"].where(equal_to("delivery_option_id", delivery_option))
    result = decode(
        tables,
        notices,
        Branch("reporting_org_id", "abbreviation", field="abbreviation"),
    ).selectExpr(
        "reporting_org_id", "abbreviation", "delivery_option_id", "creation_date"
    )
    return sort_with_tiebreaker(result, "reporting_org_id", "creation_date")


@report
def loans_due(
    tables: Tables,
    *,
    as_of: DateLike,
    patron_branch: int | None = None,
    scoped: bool = True,
) -> DataFrame:
    """Return loans to a branch's patrons due no earlier than two days before the month starts, in shelf order.

    The shelf location name is looked up for the item's own branch. With ``scoped=False``, a loan is repeated
    for every branch that defines its shelf location id.
    """
    due_loans = _get_open_loans(tables).where(
        f"loan_due_date >= {timestamp_literal(shift_datetime(month_start(as_of), days=-2))}"
    )
    loans = decode(
        tables,
        _join_borrower_and_title(tables, due_loans).where(
            equal_to("patron_branch_id", patron_branch)
        ),
        Branch("branch_id", "owning_library"),
        _ITEM_STATUS,
        CodeLookup("collection"),
        CodeLookup("shelf_location", scope="branch_id", any_scope=not scoped),
    )
    return sort_with_tiebreaker(
        loans, "collection_id", "call_number", "item_id"
    ).selectExpr(
        "patron_branch_id",
        "owning_library",
        "collection",
        "shelf_location",
        f"{truncate_text('call_number', _TEXT_WIDTH)} AS call_number",
        *_LOAN_AND_CONTACT_COLUMNS,
    )


@report
def recently_due_loans(
    tables: Tables, *, as_of: DateLike, months: int = 2
) -> DataFrame:
    """Return open loans due in the ``months`` months up to ``as_of``, for patrons with a valid delivery option."""
    due_loans = _get_open_loans(tables).where(
        in_period("loan_due_date", Period.trailing(as_of, months))
    )
    loans = decode(
        tables,
        _join_borrower_and_title(tables, due_loans),
        _HOME_BRANCH,
        _ITEM_STATUS,
        CodeLookup("delivery_option"),
    )
    return sort_with_tiebreaker(
        loans.selectExpr("branch_name", *_LOAN_AND_CONTACT_COLUMNS),
        "patron_name",
        "item_barcode",
    )


@report
def overdue_ageing(
    tables: Tables, *, as_of: DateLike, bands: Sequence[int] = (1, 8, 31, 91, 366)
) -> DataFrame:
    """Count overdue loans and distinct borrowers per branch and ageing band, with the total replacement cost.

    ``bands`` gives each band's lower bound in calendar days overdue; the ``days_overdue`` column holds that bound.
    """
    if not bands:
        raise ValueError("give at least one band")
    days_late_expr = f"datediff({timestamp_literal(as_of)}, loan_due_date)"
    when_clauses = " ".join(
        f"WHEN {days_late_expr} >= {literal(days)} THEN {literal(days)}"
        for days in sorted(bands, reverse=True)
    )
    banded_loans = (
        get_items(tables)
        .where(ON_LOAN)
        .selectExpr("*", f"CASE {when_clauses} END AS days_overdue")
    )
    totals = aggregate(
        banded_loans.where("days_overdue IS NOT NULL"),
        "branch_id",
        "days_overdue",
        loans="count(*)",
        patrons="count(DISTINCT loan_patron_id)",
        total_price="coalesce(sum(price), 0)",
    )
    return sort_with_tiebreaker(totals, "branch_id", "days_overdue")


@report
def loan_limit_breaches(tables: Tables) -> DataFrame:
    """Return patrons whose open loans of a material type exceed the lending branch's lowest applicable limit."""
    policy_keys = ["branch_id", "patron_code_id", "material_type_id"]
    limits = aggregate(
        get_setting_entries(tables, "loan_limits"),
        *policy_keys,
        max_items="min(max_items)",
    )
    loan_counts = aggregate(
        tables["item_records"].where(ON_LOAN),
        "loan_patron_id AS patron_id",
        "loaning_org_id AS branch_id",
        "material_type_id",
        open_loans="count(*)",
    )
    counts_with_patron_code = skew_join(
        loan_counts,
        tables["patrons"].selectExpr("patron_id", "patron_code_id"),
        "patron_id",
    )
    breaches = skew_join(counts_with_patron_code, limits, policy_keys).where(
        "open_loans > max_items"
    )
    return breaches.select(
        "patron_id",
        "branch_id",
        "material_type_id",
        "patron_code_id",
        "open_loans",
        "max_items",
    )


def _get_open_loans(tables: Tables) -> DataFrame:
    return (
        get_items(tables)
        .where(ON_LOAN)
        .selectExpr(
            "item_id",
            "bib_id",
            "branch_id",
            "collection_id",
            "shelf_location_id",
            "item_status_id",
            "call_number",
            "renewal_limit",
            "loan_due_date",
            "loan_patron_id AS patron_id",
            "loan_renewals AS renewals",
            f"{truncate_text('barcode', _BARCODE_WIDTH)} AS item_barcode",
            f"{iso_day_text('loan_due_date')} AS due_date",
        )
    )


def _join_borrower_and_title(tables: Tables, loans: DataFrame) -> DataFrame:
    borrowers = tables["patrons"].selectExpr(
        "patron_id",
        "delivery_option_id",
        "organization_id AS patron_branch_id",
        "patron_first_last_name AS patron_name",
        f"{truncate_text('barcode', _BARCODE_WIDTH)} AS patron_barcode",
        "phone_voice1 AS phone1",
        "phone_voice2 AS phone2",
        "email_address AS email",
    )
    titles = tables["bibs"].selectExpr(
        "bib_id",
        f"{truncate_text('browse_title', _TEXT_WIDTH)} AS title",
        f"{truncate_text('browse_author', _TEXT_WIDTH)} AS author",
    )
    return skew_join(skew_join(loans, borrowers, "patron_id"), titles, "bib_id")
