"""Periodic statistical reports, and the batch and streaming jobs that maintain their tables.

Jobs that write output create a new folder under the session's shared folder and return what they wrote.
To keep a table up to date across runs, pass its job a dedicated folder on the command line.
"""

from pyspark.sql import DataFrame, SparkSession

from carrel.functions import literal
from carrel.jobs import exports
from carrel.jobs.active_patrons import ActivePatronSketches
from carrel.jobs.bounces import merge_bounced_patrons
from carrel.jobs.contribution import describe_records, export_network_catalogue
from carrel.jobs.log_load import EventLogStore
from carrel.jobs.purge import purge_loan_history, summarize_purge
from carrel.operators.shaping import union_by_name
from carrel.periods import DateLike, Period
from carrel.plans.site import AS_OF, EXCLUDED_MATERIAL_TYPES, load_snapshot
from carrel.reports import counts
from carrel.session import apply_default_config
from carrel.sources.folders import generate_run_path
from carrel.streaming import feeds

# Branches that do not report shelf location counts.
_SHELF_COUNT_EXCLUDED_BRANCHES = (24, 39)

# ID of the record set for patrons with bounced contacts.
_BOUNCED_RECORD_SET = 900

# Column headers required by the statistics office for the checkout and shelf count exports.
_CHECKOUT_COLUMN_HEADERS = {
    "branch_id": "TransactionBranch ID",
    "branch_name": "TransactionBranch",
    "event_time": "TransactionDate",
    "transaction_type_id": "TransactionTypeID",
    "transaction_id": "TransactionID",
    "patron_code_id": "PatronCode",
    "patron_code": "PatronCodeDesc",
    "patron_branch_id": "PatronBranchID",
    "patron_branch": "PatronBranch",
    "item_branch_id": "ItemBranchID",
    "item_branch": "ItemBranch",
    "item_id": "ItemRecord",
    "statistical_code_id": "ItemStatCode",
}
_SHELF_COLUMN_HEADERS = {
    "shelf_location": "Description",
    "shelf_location_id": "ShelfLocationID",
    "item_count": "CountofShelfLocations",
}


def bib_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count titles for the monthly report."""
    return counts.bib_counts(load_snapshot(spark, folder))


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count items by statistical code for the monthly report."""
    return counts.item_counts(load_snapshot(spark, folder))


def patron_counts(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count patrons by patron code for the monthly report."""
    return counts.patron_counts(load_snapshot(spark, folder), as_of=as_of)


def shelf_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count items by shelf location for the monthly report."""
    return counts.shelf_location_counts(
        load_snapshot(spark, folder), exclude_branches=_SHELF_COUNT_EXCLUDED_BRANCHES
    )


def monthly_export(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Export the four monthly count reports to CSV and return the exported rows."""
    output_path = generate_run_path(spark, "monthly-export")
    exported = exports.export_monthly(
        load_snapshot(spark, folder),
        output_path,
        as_of=as_of,
        exclude_branches=_SHELF_COUNT_EXCLUDED_BRANCHES,
    )
    return exports.read_monthly_counts(spark, exported)


def semiannual_export(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Export the previous half-year's two extracts to CSV and return their control totals."""
    output_path = generate_run_path(spark, "semiannual-export")
    return exports.compute_control_totals(
        spark,
        exports.export_semiannual(
            load_snapshot(spark, folder), output_path, as_of=as_of
        ),
    )


def report_export(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Export the previous half-year's checkouts and the shelf counts with display headers, and profile the columns."""
    tables = load_snapshot(spark, folder)
    output_path = generate_run_path(spark, "report-export")
    checkout_params = {"period": Period.previous_half_year(as_of)}
    checkout_layout = exports.ExportLayout(
        headings=_CHECKOUT_COLUMN_HEADERS,
        order=["branch_name", "patron_code", "transaction_id"],
    )
    shelf_layout = exports.ExportLayout(
        list(_SHELF_COLUMN_HEADERS),
        _SHELF_COLUMN_HEADERS,
        order=["item_count", "shelf_location_id"],
    )
    exported = {
        "checkouts": exports.export_by_name(
            tables, "checkout_facts", checkout_params, output_path, checkout_layout
        ),
        "shelves": exports.export_by_name(
            tables,
            "shelf_usage_counts",
            {"grouped_by": "name"},
            output_path,
            shelf_layout,
        ),
    }
    return union_by_name(
        exports.profile_columns(spark, export).selectExpr(
            f"{literal(name)} AS report", "*"
        )
        for name, export in exported.items()
    )


def network_catalogue_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the titles contributed to the network and return a summary of each exported record."""
    tables = load_snapshot(spark, folder)
    output_path = generate_run_path(spark, "contribution")
    return describe_records(
        export_network_catalogue(
            tables, output_path, exclude_material_types=EXCLUDED_MATERIAL_TYPES
        )
    )


def loan_history_purge(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Write the log details without patron IDs older than 90 days, and summarize what was retained and purged."""
    tables = load_snapshot(spark, folder)
    return summarize_purge(
        tables,
        purge_loan_history(tables, generate_run_path(spark, "purge"), as_of=as_of),
    )


def transaction_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the log, write it partitioned by month, and summarize the loaded and rejected rows."""
    log_store = EventLogStore(spark, generate_run_path(spark, "log-load"))
    log_store.load(load_snapshot(spark, folder))
    return log_store.summary()


def bounce_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merge patrons with bounced contacts into their record set and return its members."""
    output_path = generate_run_path(spark, "bounces")
    return merge_bounced_patrons(
        load_snapshot(spark, folder), output_path, record_set=_BOUNCED_RECORD_SET
    )


def active_patrons(spark: SparkSession, folder: str) -> DataFrame:
    """Store a cardinality sketch of borrowers per branch and month, and return the estimated distinct counts."""
    sketches = ActivePatronSketches(spark, generate_run_path(spark, "active-patrons"))
    sketches.update(load_snapshot(spark, folder))
    return sketches.estimates()


def stream_checkout_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into a table of checkouts enriched with item and title data."""
    return feeds.feed_checkout_items(
        apply_default_config(spark), folder, generate_run_path(spark, "feed")
    )


def stream_daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into a table of daily event counts."""
    return feeds.feed_daily_event_counts(
        apply_default_config(spark), folder, generate_run_path(spark, "feed")
    )


def stream_hold_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log into a table of the latest event for each hold."""
    return feeds.feed_hold_status(
        apply_default_config(spark), folder, generate_run_path(spark, "feed")
    )


def stream_overdue_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the notice queue into the overdue call list."""
    return feeds.feed_overdue_notices(
        apply_default_config(spark), folder, generate_run_path(spark, "feed")
    )
