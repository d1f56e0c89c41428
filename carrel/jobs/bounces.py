"""Collect patrons with bounced emails or phone calls into a record set for staff follow-up."""

import uuid

from pyspark.sql import DataFrame

from carrel.functions import literal
from carrel.operators.keys import Keys
from carrel.operators.shaping import union_by_name
from carrel.reports.lookups import patrons_by_email, patrons_by_phone
from carrel.sources.stored import UpsertTable
from carrel.sources.tables import Tables

_REASON_COLUMNS = ("by_email", "by_phone", "was_member")
_SCHEMA = "patron_id bigint, by_email boolean, by_phone boolean, was_member boolean"


def merge_bounced_patrons(
    tables: Tables,
    folder: str,
    *,
    record_set: int,
    emails: Keys | None = None,
    phones: Keys | None = None,
) -> DataFrame:
    """Upsert patrons with a bounced email address or phone number into the stored record set, and return it.

    The set is seeded with its existing members from the patrons table. Each member has one flag per
    inclusion reason. Flags are never cleared, so the merge is idempotent and safe to resume. ``emails``
    and ``phones`` default to the keys in ``key_lists``.
    """
    record_set_table = UpsertTable(
        tables.spark,
        f"{folder}/record_set_{record_set}",
        _SCHEMA,
        key=["patron_id"],
        combine={reason: f"bool_or({reason})" for reason in _REASON_COLUMNS},
    )
    members_df = tables["patrons"].where(
        f"array_contains(record_set_ids, {literal(record_set)})"
    )
    bounced_df = union_by_name(
        [
            _with_reason_flags(patrons_by_email(tables, emails=emails), "by_email"),
            _with_reason_flags(patrons_by_phone(tables, phones=phones), "by_phone"),
        ]
    )
    run_id = uuid.uuid4().hex
    record_set_table.add(
        f"members-{run_id}", _with_reason_flags(members_df, "was_member")
    )
    record_set_table.add(f"bounced-{run_id}", bounced_df)
    return record_set_table.read()


def _with_reason_flags(patrons_df: DataFrame, reason: str) -> DataFrame:
    return patrons_df.selectExpr(
        "patron_id",
        *(f"{literal(flag == reason)} AS {flag}" for flag in _REASON_COLUMNS),
    )
