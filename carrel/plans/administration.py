"""Audit trails, data quality checks and consortium settings reports."""

from pyspark.sql import DataFrame, SparkSession

from carrel.periods import DateLike, Period
from carrel.plans.site import AS_OF, load_snapshot
from carrel.reports import audit, housekeeping, lookups, quality, settings


def reference_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a new snapshot against the declared schemas and count referential integrity violations."""
    return quality.reference_integrity_check(load_snapshot(spark, folder))


def log_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the full transaction log against its data quality rules."""
    return quality.log_rule_audit(load_snapshot(spark, folder))


def staff_logins(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return all staff login and logout events for the previous year."""
    return audit.staff_logins(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def staff_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all staff sessions in the log, including open sessions."""
    return audit.staff_sessions(load_snapshot(spark, folder))


def patron_modifications(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return patron registration changes for the previous year."""
    return audit.patron_modifications(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def item_create_delete_counts(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count items created and deleted per branch in the previous year."""
    return audit.event_type_counts(
        load_snapshot(spark, folder), period=Period.previous_year(as_of)
    )


def transaction_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return all log attribute rows joined to their transaction headers."""
    return audit.transaction_data(load_snapshot(spark, folder))


def transaction_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the attribute rows for a staff-supplied list of transactions."""
    return lookups.transaction_lookup(load_snapshot(spark, folder))


def transaction_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data dictionary for all event types."""
    return audit.transaction_dictionary(load_snapshot(spark, folder))


def report_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report subscriptions for shared desk accounts."""
    return settings.report_subscriptions(
        load_snapshot(spark, folder), name_pattern="%desk%"
    )


def code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return all code lists available to staff."""
    return settings.code_lists(load_snapshot(spark, folder))


def item_template_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item templates for all organizations."""
    return settings.item_template_settings(load_snapshot(spark, folder))


def loan_limit_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan and request limits for all branches."""
    return settings.loan_limit_policies(load_snapshot(spark, folder))


def fund_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funds for all organizations."""
    return settings.fund_list(load_snapshot(spark, folder))


def fund_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund with all its ancestors in the fund hierarchy."""
    return settings.fund_ancestors(load_snapshot(spark, folder))


def hold_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hold routes for all branches."""
    return settings.hold_routing(load_snapshot(spark, folder))


def hold_route_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return the branches reachable from each branch through its hold routes."""
    return settings.hold_route_reach(load_snapshot(spark, folder))


def workstation_clock_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report late uploads and clock errors per workstation across the full log."""
    return housekeeping.workstation_clock_audit(load_snapshot(spark, folder))
