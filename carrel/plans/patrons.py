"""Patron reports and call lists for loan notices."""

from pyspark.sql import DataFrame, SparkSession

from carrel.periods import DateLike, Period, shift_datetime
from carrel.plans.site import AS_OF, load_snapshot
from carrel.reports import housekeeping, loans, lookups, patrons

# Patron codes for staff and institutions.
_NON_PUBLIC_CODES = range(8, 13)


def patron_selections(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """List patrons who are long expired, registered last year with an account at branch 21, or updated last year."""
    year = Period.previous_year(as_of)
    return patrons.patron_selections(
        load_snapshot(spark, folder),
        expired_by="2020-05-31",
        registered=year,
        account_branch=21,
        updated=year,
    )


def address_check_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return patrons who have an address check date."""
    return patrons.address_check_dates(load_snapshot(spark, folder))


def patrons_registered_last_month(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return patrons who registered last month, excluding staff and institutions."""
    return patrons.patrons_registered_last_month(
        load_snapshot(spark, folder), as_of=as_of, exclude_codes=_NON_PUBLIC_CODES
    )


def patron_password_resets(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return patrons updated in the year containing last month, with their password reset requests."""
    return patrons.patron_password_resets(load_snapshot(spark, folder), as_of=as_of)


def top_patrons(spark: SparkSession, folder: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Return the top 100 established patrons by checkout count."""
    return patrons.top_patrons(load_snapshot(spark, folder), as_of=as_of)


def patrons_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Look up patrons whose email bounced."""
    return lookups.patrons_by_email(load_snapshot(spark, folder))


def patrons_by_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Look up patrons with an unreachable phone number."""
    return lookups.patrons_by_phone(load_snapshot(spark, folder))


def overdue_notices(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Build the daily overdue call list for all branches."""
    return loans.overdue_notices(load_snapshot(spark, folder), as_of=as_of)


def queued_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return notices queued for delivery option 1."""
    return loans.queued_notices(load_snapshot(spark, folder))


def loans_due(spark: SparkSession, folder: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Return loans due from the month boundary onward, for all branches."""
    return loans.loans_due(load_snapshot(spark, folder), as_of=as_of)


def recently_due_loans(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return open loans with a due date in the last two months."""
    return loans.recently_due_loans(load_snapshot(spark, folder), as_of=as_of)


def loan_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find patrons who exceed a loan limit."""
    return loans.loan_limit_breaches(load_snapshot(spark, folder))


def patrons_clear_to_delete(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Find patrons whose registration expired at least three years ago and who have no activity in the past year."""
    return housekeeping.patrons_clear_to_delete(
        load_snapshot(spark, folder),
        expired_by=shift_datetime(as_of, years=-3),
        quiet_during=Period.since(shift_datetime(as_of, years=-1)),
    )


def overdue_ageing(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Bucket each branch's overdue items by age: up to a week, a month, a quarter, a year, or longer."""
    return loans.overdue_ageing(load_snapshot(spark, folder), as_of=as_of)
