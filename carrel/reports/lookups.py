"""Record lookups by user-supplied keys, passed as a table of any size or as a short list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.functions import identifier, literal
from carrel.operators.joins import skew_join, near
from carrel.operators.keys import (
    Keys,
    parse_record_ids,
    match_ids,
    match_text,
    get_key_list,
)
from carrel.operators.shaping import union_by_name
from carrel.registry import report
from carrel.sources.schemas import column_names
from carrel.sources.tables import Tables

_PHONE_FIELDS = ("phone_voice1", "phone_voice2", "phone_voice3")

# Maps each key kind to (table name, id column, key column, match function).
_RECORD_KEYS = {
    "bib_id": ("bibs", "bib_id", "bib_id", match_ids),
    "item_id": ("item_records", "item_id", "item_id", match_ids),
    "item_barcode": ("item_records", "item_id", "barcode", match_text),
    "patron_barcode": ("patrons", "patron_id", "barcode", match_text),
}


@report
def records_by_key(tables: Tables, *, kind: str, keys: Keys | None = None) -> DataFrame:
    """Return records matching keys of one kind: ``bib_id``, ``item_id``, ``item_barcode`` or ``patron_barcode``.

    ``keys`` defaults to the keys of that kind in the ``key_lists`` table.
    """
    if kind not in _RECORD_KEYS:
        raise ValueError(
            f"the kind of key is one of {', '.join(_RECORD_KEYS)}, not {kind!r}"
        )
    table_name, id_column, key_column, match_fn = _RECORD_KEYS[kind]
    matched = match_fn(
        tables[table_name], key_column, _resolve_keys(tables, keys, kind)
    )
    return matched.selectExpr(
        f"{literal(kind)} AS key_kind", f"{id_column} AS record_id"
    )


@report
def key_list_lookup(tables: Tables) -> DataFrame:
    """Return the bibs, items and patrons matching any record id or barcode in ``key_lists``."""
    return union_by_name(records_by_key(tables, kind=kind) for kind in _RECORD_KEYS)


@report
def patrons_by_email(tables: Tables, *, emails: Keys | None = None) -> DataFrame:
    """Return patrons matching any of ``emails``, which defaults to the bounced addresses in ``key_lists``."""
    return match_text(
        tables["patrons"], "email_address", _resolve_keys(tables, emails, "email")
    ).select("patron_id")


@report
def patrons_by_phone(
    tables: Tables, *, phones: Keys | None = None, fields: Sequence[str] = _PHONE_FIELDS
) -> DataFrame:
    """Return patrons with any phone field in ``phones``, which defaults to the bounced numbers in ``key_lists``."""
    phone_columns_sql = ", ".join(map(identifier, fields))
    phone_numbers = tables["patrons"].selectExpr(
        "patron_id", f"explode(array({phone_columns_sql})) AS phone"
    )
    return (
        match_text(phone_numbers, "phone", _resolve_keys(tables, phones, "phone"))
        .select("patron_id")
        .distinct()
    )


@report
def transaction_lookup(
    tables: Tables, *, transactions: Keys | None = None
) -> DataFrame:
    """Return the raw attribute rows for ``transactions``, which defaults to the transaction ids in ``key_lists``."""
    ids = parse_record_ids(
        tables.spark,
        _resolve_keys(tables, transactions, "transaction_id"),
        "transaction_id",
    )
    prefilter = near(ids, "transaction_id")
    headers = prefilter(tables["transaction_headers"]).join(
        ids.distinct(), "transaction_id", "left_semi"
    )
    details = prefilter(tables["transaction_details"]).selectExpr(
        *column_names("transaction_details")
    )
    return skew_join(details, headers, "transaction_id").selectExpr(
        "transaction_id",
        "transaction_type_id",
        "transaction_subtype_id",
        "num_value",
        "date_value",
    )


def _resolve_keys(tables: Tables, keys: Keys | None, kind: str) -> Keys:
    return get_key_list(tables, kind) if keys is None else keys
