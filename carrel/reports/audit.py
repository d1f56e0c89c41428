"""Audit reports on the transaction log: staff activity and the log's data dictionary."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.codes import Attribute, EventType
from carrel.functions.dates import epoch_hour, seconds_between
from carrel.functions.filters import all_of, is_in, in_period, equal_to
from carrel.operators.events import get_event_headers, select_events
from carrel.operators.joins import skew_join
from carrel.operators.labels import (
    BRANCH_NAME,
    STAFF_NAME,
    CodeLookup,
    decode,
    get_code_list_entries,
)
from carrel.operators.sequences import with_next_value
from carrel.operators.shaping import aggregate, sort_with_tiebreaker
from carrel.periods import Period
from carrel.registry import report
from carrel.sources.schemas import column_names
from carrel.sources.tables import Tables

_EVENT_TYPE = CodeLookup("transaction_type", label="event_type")
_SESSION_EVENTS = (EventType.LOG_IN, EventType.LOG_OFF)


@report
def transaction_data(
    tables: Tables,
    *,
    types: Sequence[int] | None = None,
    subtypes: Sequence[int] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return the denormalized transaction log: each attribute row joined to its header."""
    events = select_events(tables, types, period)
    details = events.details.selectExpr(*column_names("transaction_details"))
    filtered_details = details.where(is_in("transaction_subtype_id", subtypes))
    return skew_join(filtered_details, events.headers, "transaction_id").selectExpr(
        "transaction_id",
        "transaction_type_id",
        "branch_id AS organization_id",
        "user_id",
        "workstation_id",
        "event_time AS tran_client_date",
        "transaction_date",
        "transaction_subtype_id",
        "num_value",
        "date_value",
    )


@report
def widen_events(
    tables: Tables,
    *,
    types: Sequence[int],
    required: Mapping[str, int],
    optional: Mapping[str, int] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Pivot event attributes into columns. ``required`` and ``optional`` map column names to subtypes.

    Each event produces one row per combination of its attribute rows. Events missing a required attribute are
    dropped; missing optional attributes are null.
    """
    return (
        select_events(tables, types, period)
        .keeping("event_time", "branch_id")
        .widen(required, optional)
    )


@report
def staff_logins(
    tables: Tables, *, period: Period, users: Sequence[int] | None = None
) -> DataFrame:
    """Return staff login and logoff events, using server timestamps because workstation clocks are unreliable."""
    predicate = all_of(in_period("transaction_date", period), is_in("user_id", users))
    result = decode(
        tables,
        get_event_headers(tables, _SESSION_EVENTS).where(predicate),
        STAFF_NAME,
        _EVENT_TYPE,
    ).selectExpr(
        "transaction_id",
        "user_id",
        "user_name",
        "transaction_date",
        "transaction_type_id",
        "event_type",
    )
    return sort_with_tiebreaker(result, "transaction_date", "transaction_id")


@report
def staff_sessions(tables: Tables) -> DataFrame:
    """Return each login with the logoff, if any, that directly follows it for the same user and workstation."""
    partition_cols = ["user_id", "workstation_id"]
    order_cols = ["transaction_date", "transaction_id"]
    events_with_logoff = with_next_value(
        get_event_headers(tables, _SESSION_EVENTS)
        .selectExpr(*partition_cols, *order_cols, "transaction_type_id")
        .dropna(),
        keys=partition_cols,
        order=order_cols,
        block=epoch_hour("transaction_date"),
        value=f"if(transaction_type_id = {EventType.LOG_OFF}, struct(transaction_id, transaction_date), NULL)",
        name="logoff",
    )
    return events_with_logoff.where(
        f"transaction_type_id = {EventType.LOG_IN}"
    ).selectExpr(
        "transaction_id AS login_id",
        *partition_cols,
        "transaction_date AS login_time",
        "logoff.transaction_id AS logoff_id",
        "logoff.transaction_date AS logoff_time",
        f"{seconds_between('transaction_date', 'logoff.transaction_date')} AS session_seconds",
    )


@report
def patron_modifications(
    tables: Tables, *, period: Period, patron: int | None = None
) -> DataFrame:
    """Return patron registration changes with their staff user, branch, workstation and timestamp."""
    events = select_events(tables, [EventType.REGISTRATION_CHANGED], period)
    if patron is not None:
        events = events.with_values(Attribute.PATRON, [patron])
    changes = events.keeping(
        "event_time", "branch_id", "user_id", "workstation_id"
    ).widen(
        {"patron_id": Attribute.PATRON}, {"via_web_client": Attribute.VIA_WEB_CLIENT}
    )
    enriched = skew_join(
        changes,
        tables["patrons"].selectExpr("patron_id", "patron_full_name AS patron_name"),
        "patron_id",
    )
    return decode(
        tables, enriched, BRANCH_NAME, STAFF_NAME, CodeLookup("workstation")
    ).selectExpr(
        "transaction_id",
        "event_time",
        "branch_name",
        "user_name",
        "workstation",
        "patron_id",
        "patron_name",
        "via_web_client",
    )


@report
def event_type_counts(
    tables: Tables,
    *,
    period: Period,
    types: Sequence[int] = (EventType.ITEM_CREATED, EventType.ITEM_DELETED),
    branch: int | None = None,
) -> DataFrame:
    """Count events per branch and type, most frequent first. Defaults to item creations and deletions."""
    events = get_event_headers(tables, types, period).where(
        equal_to("branch_id", branch)
    )
    counts = decode(
        tables,
        aggregate(events, "branch_id", "transaction_type_id", events="count(*)"),
        _EVENT_TYPE,
    )
    result = counts.selectExpr(
        "branch_id", "transaction_type_id", "event_type", "events"
    )
    return sort_with_tiebreaker(
        result, F.desc("events"), "branch_id", "transaction_type_id"
    )


def get_attribute_rules(tables: Tables) -> DataFrame:
    """One row (transaction_type_id, transaction_subtype_id) per attribute that a type is meant to log."""
    rules = get_code_list_entries(
        tables["code_tables"], "transaction_rule", scoped=True
    )
    return rules.selectExpr(
        "scope_id AS transaction_type_id", "code_id AS transaction_subtype_id"
    )


@report
def transaction_dictionary(
    tables: Tables, *, event_type: int | None = None
) -> DataFrame:
    """Return the log's data dictionary: each event type's attributes and their coded values, if any."""
    codes = tables.for_lookup("code_tables")
    types = get_code_list_entries(codes, "transaction_type").selectExpr(
        "code_id AS transaction_type_id",
        "description AS event_type",
        "short_name AS type_mnemonic",
    )
    subtypes = get_code_list_entries(codes, "transaction_subtype").selectExpr(
        "code_id AS transaction_subtype_id",
        "description AS subtype",
        "short_name AS subtype_mnemonic",
        "note AS data_type",
    )
    coded_values = get_code_list_entries(codes, "subtype_code", scoped=True).selectExpr(
        "scope_id AS transaction_subtype_id",
        "code_id AS value_code",
        "description AS value_description",
    )
    return (
        get_attribute_rules(tables)
        .where(equal_to("transaction_type_id", event_type))
        .join(types, "transaction_type_id")
        .join(subtypes, "transaction_subtype_id")
        .join(coded_values, "transaction_subtype_id", "left")
        .selectExpr(
            *types.columns, *subtypes.columns, "value_code", "value_description"
        )
    )
