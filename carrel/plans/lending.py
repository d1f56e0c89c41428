"""Reports on holds, interlibrary loans and external network lending."""

from pyspark.sql import DataFrame, SparkSession

from carrel.periods import DateLike, Period
from carrel.plans.site import AS_OF, EXCLUDED_MATERIAL_TYPES, load_snapshot
from carrel.reports import holds, interlibrary, network


def hold_actions(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Report who placed, denied, cancelled or transferred each hold in the previous year."""
    return holds.hold_actions(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def hold_activity(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return the patrons and titles of holds that became ready in the previous year, for all branch pairs."""
    return holds.hold_activity(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def hold_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize holds and wait times per pickup branch across the full log."""
    return holds.hold_fulfilment_times(load_snapshot(spark, folder))


def ill_request_facts(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return interlibrary loan requests for the previous half-year."""
    return interlibrary.ill_request_facts(
        load_snapshot(spark, folder), period=Period.previous_half_year(as_of)
    )


def ill_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all interlibrary loan events in the log."""
    return interlibrary.ill_transactions(load_snapshot(spark, folder))


def ill_holds_last_month(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return last month's interlibrary loan events with the request's format and staff note."""
    return interlibrary.ill_holds_last_month(load_snapshot(spark, folder), as_of=as_of)


def ill_incoming_last_month(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return last month's interlibrary loan events with the supplied item."""
    return interlibrary.ill_incoming_last_month(
        load_snapshot(spark, folder), as_of=as_of
    )


def ill_incoming_counts(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count incoming interlibrary loans per branch in the previous year."""
    return interlibrary.ill_incoming_counts(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def ill_transaction_data(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return the raw log rows that reference the previous year's interlibrary loan requests."""
    return interlibrary.ill_transaction_data(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def ill_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Report each interlibrary loan's turnaround from request through arrival to return."""
    return interlibrary.ill_turnaround(load_snapshot(spark, folder))


def network_items_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return items currently checked out to network patrons."""
    return network.network_items_out(load_snapshot(spark, folder))


def network_holds_past_date(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return network requests that are overdue for pickup."""
    return network.network_holds_past_date(load_snapshot(spark, folder), as_of=as_of)


def items_in_transit(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return items shipped in the previous year that are still in transit."""
    return network.items_in_transit(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def network_contribution_review(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Find items withheld from the network that are eligible, were missed in early 2023, or are long embargoed."""
    return network.network_contribution_review(
        load_snapshot(spark, folder),
        as_of=as_of,
        exclude_material_types=EXCLUDED_MATERIAL_TYPES,
        created=Period("2023-01-01", "2023-08-01"),
        material_types=[1, 2, 3, 4, 8, 14, 18, 31],
        embargo_created_by=Period.previous_year(as_of).start,
    )


def purchase_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles with at least two pending holds per item."""
    return holds.purchase_alerts(load_snapshot(spark, folder))


def courier_times(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Summarize transit times per route for holds shipped in the previous year."""
    return holds.courier_times(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def hold_shelf_clearance(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Find holds awaiting pickup for more than a week, across all branches."""
    return holds.hold_shelf_clearance(load_snapshot(spark, folder), as_of=as_of)


def daily_hold_backlog(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count open holds per pickup branch at the end of each day of the previous year."""
    return holds.daily_hold_backlog(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )
