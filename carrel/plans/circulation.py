"""Checkout extracts and statistics for the semiannual and annual reports."""

from pyspark.sql import DataFrame, SparkSession

from carrel.codes import Attribute, EventType
from carrel.periods import DateLike, Period
from carrel.plans.site import AS_OF, load_snapshot
from carrel.registry import run_report
from carrel.reports import audit, circulation, demand, habits, readership, usage


def checkout_facts(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return the previous half-year's checkouts with the logged patron code, branches, item and statistical code."""
    return circulation.checkout_facts(
        load_snapshot(spark, folder), period=Period.previous_half_year(as_of)
    )


def checkout_facts_current_item(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return the previous year's checkouts with each item's current shelf location and statistical code."""
    return circulation.checkout_facts_current_item(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def patron_circulation(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Report the previous year's checkouts by patron code for all branches, using report form parameters."""
    return run_report(
        "patron_circulation",
        load_snapshot(spark, folder),
        period=Period.previous_year(as_of),
        branches="0",
    )


def local_checkouts(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return the previous year's checkouts, excluding those made through the external network."""
    return circulation.local_checkouts(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def network_checkouts(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return the previous year's external network checkouts, both delivered and in person."""
    return circulation.network_checkouts(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def nonlocal_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each branch's items that are currently checked out through another branch."""
    return usage.nonlocal_checkouts(load_snapshot(spark, folder))


def widen_events(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot all checkout events to wide format with patron code, item and optional shelf location columns."""
    return audit.widen_events(
        load_snapshot(spark, folder),
        types=[EventType.CHECKOUT],
        required={"patron_code_id": Attribute.PATRON_CODE, "item_id": Attribute.ITEM},
        optional={"shelf_location_id": Attribute.SHELF_LOCATION},
    )


def distinct_patrons_by_stat_code(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count distinct borrowers of items with statistical code 10 per branch in the previous year."""
    return usage.distinct_patrons_by_stat_code(
        load_snapshot(spark, folder), period=Period.previous_year(as_of), codes=[10]
    )


def distinct_patrons_by_shelf(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count distinct borrowers from shelf locations 1 to 10 per branch in the previous year."""
    year = Period.previous_year(as_of)
    return usage.distinct_patrons_by_shelf(
        load_snapshot(spark, folder), period=year, shelves=range(1, 11)
    )


def top_titles(spark: SparkSession, folder: str, as_of: DateLike = AS_OF) -> DataFrame:
    """Return the 40 most borrowed titles of the previous year, excluding shelf location 151."""
    return usage.top_titles(
        load_snapshot(spark, folder),
        period=Period.previous_year(as_of),
        exclude_shelves=[151],
    )


def popular_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return titles that account for at least 0.1% of all usage in the log."""
    return demand.popular_titles(load_snapshot(spark, folder))


def circulation_by_item(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count the previous year's checkouts per item for all owning branches."""
    return usage.circulation_by_item(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def collection_turnover(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Compare each collection's size with its usage in the previous year."""
    return demand.collection_turnover(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def checkouts_by_half_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count checkouts by branch and half-year across the full log."""
    return usage.checkouts_by_period(load_snapshot(spark, folder), grain="half_year")


def annual_circulation_summary(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Aggregate checkouts by branch and month, with subtotals, for the annual report."""
    return usage.annual_circulation_summary(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def interbranch_lending_balance(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Summarize lending and borrowing between each pair of branches in the previous year."""
    return usage.interbranch_lending_balance(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def recoded_checkouts(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count the previous year's checkouts whose logged values differ from the current item record."""
    return usage.recoded_checkouts(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def subject_turnover(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Compare each subject's holdings with its usage in the previous year."""
    return demand.subject_turnover(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def stock_transfers(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Find items unused in the previous year whose title was in demand at another branch."""
    return demand.stock_transfers(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def patron_visits(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Summarize borrowing visits by branch and month for the previous year."""
    return habits.patron_visits(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def loan_lengths(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Summarize loan durations by material type for the previous year."""
    return habits.loan_lengths(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def patron_retention(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Compute monthly borrower retention for patrons who registered in the previous year."""
    return habits.patron_retention(
        load_snapshot(spark, folder), registered=Period.previous_year(as_of)
    )


def also_borrowed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten co-borrowed titles for each title, excluding staff and institutional patrons."""
    return readership.also_borrowed(
        load_snapshot(spark, folder), exclude_patron_codes=range(8, 13)
    )
