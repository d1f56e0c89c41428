"""Patron search and listing reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions import Sql, literal
from carrel.functions.dates import timestamp_literal, iso_second_text, us_day_text
from carrel.functions.filters import all_of, in_period, not_in
from carrel.operators.labels import BRANCH_NAME, CodeLookup, decode
from carrel.operators.records import get_patrons
from carrel.operators.shaping import explode_selections, sort_with_tiebreaker, top_n
from carrel.periods import DateLike, Period, month_start, shift_datetime
from carrel.registry import report
from carrel.sources.tables import Tables

# Sentinel address check date for patrons whose address is never checked.
_NEVER_CHECKED_DATE = "2099-12-31"

_CHECK_DATE_EXPR = f"{us_day_text('addr_check_date')} AS check_date"


@report
def patron_selections(
    tables: Tables,
    *,
    expired_by: DateLike | None = None,
    registered: Period | None = None,
    account_branch: int | None = None,
    updated: Period | None = None,
) -> DataFrame:
    """Return up to three selections of patrons, depending on which filters are provided.

    ``expired`` contains patrons whose cards expired on or before ``expired_by``, who are candidates for deletion.
    ``registered_with_account`` contains patrons with an account at ``account_branch`` who registered in the
    ``registered`` period. ``updated`` contains patrons whose registration changed in the ``updated`` period.
    """
    if registered is not None and account_branch is None:
        raise ValueError("a registration period needs an account_branch")
    selections = {}
    if expired_by is not None:
        selections["expired"] = f"expiration_date <= {timestamp_literal(expired_by)}"
    if account_branch is not None:
        has_account = f"array_contains(account_branch_ids, {literal(account_branch)})"
        selections["registered_with_account"] = all_of(
            in_period("registration_date", registered), has_account
        )
    if updated is not None:
        selections["updated"] = in_period("update_date", updated)
    return explode_selections(tables["patrons"], selections).selectExpr(
        "selection", "patron_id", _CHECK_DATE_EXPR
    )


@report
def address_check_dates(
    tables: Tables, *, never: DateLike = _NEVER_CHECKED_DATE
) -> DataFrame:
    """Return patrons with an address check date other than the ``never`` sentinel, earliest first."""
    check_dates = (
        tables["patrons"]
        .where(f"addr_check_date != {timestamp_literal(never)}")
        .selectExpr("patron_id", "addr_check_date")
    )
    return sort_with_tiebreaker(check_dates, "addr_check_date", "patron_id").selectExpr(
        "patron_id", _CHECK_DATE_EXPR
    )


@report
def patrons_registered_last_month(
    tables: Tables, *, as_of: DateLike, exclude_codes: Sequence[int] = ()
) -> DataFrame:
    """Return patrons who registered in the previous calendar month, sorted by registration date."""
    is_new_patron = all_of(
        in_period("registration_date", Period.previous_month(as_of)),
        not_in("patron_code_id", exclude_codes),
    )
    patrons = _join_branch_and_patron_code(
        tables,
        get_patrons(tables).where(is_new_patron),
        us_day_text("registration_date"),
    )
    return sort_with_tiebreaker(patrons, "registration_date", "patron_id").selectExpr(
        "patron_id",
        "barcode",
        "patron_name",
        "registered",
        "branch_name",
        "patron_code",
    )


@report
def patron_password_resets(
    tables: Tables,
    *,
    as_of: DateLike | None = None,
    period: Period | None = None,
    branch: int | None = None,
) -> DataFrame:
    """Return recently updated patrons, with one row per password reset request, or a single row if they have none.

    The update date must fall within ``period`` and within the calendar year of the month before ``as_of``.
    Each filter applies only if its argument is provided.
    """
    year = None if as_of is None else Period.year(month_start(as_of, -1).year)
    updated_patrons = get_patrons(tables, branch).where(
        all_of(in_period("update_date", year), in_period("update_date", period))
    )
    patrons = _join_branch_and_patron_code(
        tables, updated_patrons, us_day_text("registration_date")
    )
    result = patrons.selectExpr(
        "*", "explode_outer(password_resets) AS request"
    ).selectExpr(
        "patron_id",
        "barcode",
        "patron_name",
        "registered",
        "update_date",
        "request.reset_request_guid",
        "request.expiration_date AS reset_expires",
        "request.entered_login",
        "branch_name",
        "patron_code",
    )
    return sort_with_tiebreaker(result, "update_date", "patron_id")


@report
def top_patrons(
    tables: Tables, *, as_of: DateLike, n: int = 100, min_age_days: int = 14
) -> DataFrame:
    """Return the top ``n`` patrons by lifetime checkouts among those registered at least ``min_age_days`` ago."""
    eligible_patrons = get_patrons(tables).where(
        f"registration_date <= {timestamp_literal(shift_datetime(as_of, days=-min_age_days))}"
    )
    patrons = _join_branch_and_patron_code(
        tables, eligible_patrons, iso_second_text("registration_date")
    )
    return top_n(
        patrons,
        n,
        F.desc("lifetime_circ_count"),
        "registration_date",
        "branch_name",
        "patron_id",
    ).selectExpr(
        "patron_id",
        "barcode",
        "patron_name",
        "registered",
        "branch_name",
        "patron_code",
        "lifetime_circ_count",
    )


def _join_branch_and_patron_code(
    tables: Tables, patrons: DataFrame, registered: Sql
) -> DataFrame:
    """Add home branch and patron code labels, dropping patrons for whom either lookup has no match."""
    labelled_patrons = decode(tables, patrons, BRANCH_NAME, CodeLookup("patron_code"))
    return labelled_patrons.selectExpr(
        "*", "patron_first_last_name AS patron_name", f"{registered} AS registered"
    )
