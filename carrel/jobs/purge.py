"""Data retention job: write a copy of the log's details with expired patron ids removed."""

import logging

from pyspark.sql import DataFrame

from carrel.codes import Attribute, EventType
from carrel.functions.dates import timestamp_literal
from carrel.operators.events import select_events
from carrel.operators.joins import skew_join
from carrel.operators.records import ON_LOAN
from carrel.operators.shaping import aggregate, union_by_name
from carrel.periods import DateLike, shift_datetime
from carrel.sources.schemas import column_names
from carrel.sources.tables import Tables, read_table, overwrite_table, get_table_path

log = logging.getLogger(__name__)

_TABLE_NAME = "transaction_details"


def purge_loan_history(
    tables: Tables, folder: str, *, as_of: DateLike, keep_days: int = 90
) -> DataFrame:
    """Null out expired patron ids, write the details table to the snapshot ``folder``, and return it.

    A patron id is retained if its event was stored in the last ``keep_days``, or is a checkout of an item still on
    loan to that patron. All rows and all other values are preserved, so other statistics are unaffected. Only patron
    rows are shuffled, no intermediate data is materialised, and any existing output is overwritten.
    """
    if keep_days < 0:
        raise ValueError(f"cannot keep {keep_days} days")
    details = tables[_TABLE_NAME].select(*column_names(_TABLE_NAME))
    has_patron_id = (
        f"transaction_subtype_id <=> {Attribute.PATRON} AND num_value IS NOT NULL"
    )
    recent_headers = tables["transaction_headers"].where(
        f"transaction_date >= {timestamp_literal(shift_datetime(as_of, days=-keep_days))}"
    )
    patron_details = details.where(has_patron_id)
    patron_details = skew_join(
        patron_details,
        recent_headers.selectExpr("transaction_id", "TRUE AS is_recent"),
        "transaction_id",
        "left",
    )
    patron_details = skew_join(
        patron_details,
        _get_open_checkouts(tables),
        ["transaction_id", "num_value"],
        "left",
    )
    purged_df = patron_details.selectExpr(
        "* EXCEPT (num_value, is_recent, is_open)",
        "if(is_recent OR is_open, num_value, NULL) AS num_value",
    )
    overwrite_table(
        union_by_name([details.where(f"NOT ({has_patron_id})"), purged_df]),
        get_table_path(folder, _TABLE_NAME),
    )
    log.info("wrote the purged details to %s", folder)
    return read_table(tables.spark, folder, _TABLE_NAME)


def summarize_purge(tables: Tables, purged_df: DataFrame) -> DataFrame:
    """Count the rows, retained values and erased values of the purged table per event type and subtype."""
    retained_df = purged_df.selectExpr(
        "transaction_id", "transaction_subtype_id", "num_value", "1L AS detail_rows"
    )
    original_counts = aggregate(
        tables[_TABLE_NAME],
        "transaction_id",
        "transaction_subtype_id",
        former_values="count(num_value)",
    )
    event_types = tables["transaction_headers"].select(
        "transaction_id", "transaction_type_id"
    )
    return aggregate(
        skew_join(
            union_by_name([retained_df, original_counts]),
            event_types,
            "transaction_id",
            "left",
        ),
        "transaction_type_id",
        "transaction_subtype_id",
        detail_rows="count(detail_rows)",
        kept_values="count(num_value)",
        distinct_values="count(DISTINCT num_value)",
        erased="sum(former_values) - count(num_value)",
    )


def _get_open_checkouts(tables: Tables) -> DataFrame:
    """Return the distinct (checkout, patron) pairs where the patron currently has one of the checkout's items."""
    checkouts = (
        select_events(tables, [EventType.CHECKOUT])
        .keeping()
        .with_attribute("item_id", Attribute.ITEM)
    )
    active_loans = (
        tables["item_records"].where(ON_LOAN).select("item_id", "loan_patron_id")
    )
    open_checkouts = skew_join(checkouts, active_loans, "item_id")
    return open_checkouts.selectExpr(
        "transaction_id", "loan_patron_id AS num_value", "TRUE AS is_open"
    ).distinct()
