"""Table-level data quality reports: referential integrity, log anomalies and catalogue record quality."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carrel.codes import CONTROL_FIELD_TAGS, DESCRIPTIVE_TAGS
from carrel.functions import literal
from carrel.functions.filters import is_in, any_of
from carrel.operators.attribute_counts import count_attributes
from carrel.operators.events import select_events
from carrel.operators.graphs import link_by_shared_value
from carrel.operators.labels import get_code_list_entries
from carrel.operators.marc import with_field_flags
from carrel.operators.records import explode_isbns, get_items
from carrel.operators.shaping import aggregate, alias_expressions, union_by_name
from carrel.registry import report
from carrel.reports.audit import get_attribute_rules
from carrel.sources.tables import Tables

# Maps each parent (table, primary key) to the child (table, foreign key) pairs that reference it.
_FOREIGN_KEYS = {
    ("bibs", "bib_id"): [("item_records", "bib_id"), ("bib_tags", "bib_id")],
    ("patrons", "patron_id"): [
        ("item_records", "loan_patron_id"),
        ("notices", "patron_id"),
    ],
    ("item_records", "item_id"): [("notices", "item_id"), ("requests", "item_id")],
    ("organizations", "organization_id"): [
        ("item_records", "assigned_branch_id"),
        ("patrons", "organization_id"),
        ("transaction_headers", "organization_id"),
    ],
    ("transaction_headers", "transaction_id"): [
        ("transaction_details", "transaction_id")
    ],
}

# Branch-scoped code lists: an item's code is looked up within its assigned branch.
_BRANCH_CODE_LISTS = ("shelf_location", "statistical_code")

_INTEGRITY_COUNT_CONDITIONS = {
    "total_rows": "TRUE",
    "null_rows": "key IS NULL",
    "dangling_rows": "key IS NOT NULL AND NOT found",
}

_CATALOGUE_QUALITY_CHECKS = {
    "no_control_fields": "NOT controlled",
    "minimal": "NOT described",
    "shared_isbn": "shares IS TRUE",
    "repeated_isbn": "repeats IS TRUE",
}


@report
def reference_integrity_check(tables: Tables) -> DataFrame:
    """Count the null and orphaned rows for each foreign key, which an inner join would silently drop."""

    def select_keys(table: str, column: str) -> DataFrame:
        return tables[table].selectExpr(f"{column} AS key")

    checks = [
        _check_foreign_keys(
            select_keys(*parent),
            {
                f"{table}.{column}": select_keys(table, column)
                for table, column in children
            },
        )
        for parent, children in _FOREIGN_KEYS.items()
    ]
    for code_list in _BRANCH_CODE_LISTS:
        defined_codes = get_code_list_entries(
            tables["code_tables"], code_list, scoped=True
        ).selectExpr("scope_id", "code_id AS key")
        used_codes = tables["item_records"].selectExpr(
            "assigned_branch_id AS scope_id", f"{code_list}_id AS key"
        )
        checks.append(
            _check_foreign_keys(
                defined_codes, {f"item_records.{code_list}_id": used_codes}
            )
        )
    return union_by_name(checks)


def _check_foreign_keys(
    parent_keys: DataFrame, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row of integrity counts for each named foreign key that references ``parent_keys``.

    Foreign and parent keys are unioned and aggregated by key. This takes one shuffle and no join, and
    avoids skew because a key costs the same regardless of how many rows contain it.
    """
    tagged_dfs = [
        df.selectExpr("*", f"{index} AS link")
        for index, df in enumerate(foreign_keys.values())
    ]
    count_exprs = {
        f"rows_{index}": f"count_if(link = {index})"
        for index in range(len(foreign_keys))
    }
    key_counts = aggregate(
        union_by_name([*tagged_dfs, parent_keys]),
        *parent_keys.columns,
        found="bool_or(link IS NULL)",
        **count_exprs,
    )
    summary_exprs = []
    for name, count_col in zip(foreign_keys, count_exprs):
        total_exprs = {
            metric: f"coalesce(sum(if({condition}, {count_col}, 0)), 0)"
            for metric, condition in _INTEGRITY_COUNT_CONDITIONS.items()
        }
        summary_exprs.append(
            f"struct({literal(name)} AS reference, {', '.join(alias_expressions(total_exprs))})"
        )
    return aggregate(key_counts, links=f"array({', '.join(summary_exprs)})").selectExpr(
        "inline(links)"
    )


@report
def log_rule_audit(tables: Tables) -> DataFrame:
    """Count events with missing, repeated or conflicting values, per event type and attribute.

    Covers every attribute that the rules define for an event type, plus any others found in the log.
    """
    key_cols = ["transaction_type_id", "transaction_subtype_id"]
    events = (
        select_events(tables, None)
        .where("transaction_type_id IS NOT NULL")
        .keeping("transaction_type_id")
    )
    observed_counts = aggregate(
        count_attributes(events),
        *key_cols,
        present="count(*)",
        repeated="count_if(entries > 1)",
        conflicting="count_if(conflicts)",
        detail_rows="sum(entries)",
    )
    audit_counts = (
        observed_counts.join(
            get_attribute_rules(tables).selectExpr("*", "TRUE AS defined"),
            key_cols,
            "full",
        )
        .fillna(
            {
                "defined": False,
                "present": 0,
                "repeated": 0,
                "conflicting": 0,
                "detail_rows": 0,
            }
        )
        .join(
            aggregate(events.headers, "transaction_type_id", events="count(*)"),
            "transaction_type_id",
        )
    )
    return audit_counts.selectExpr(
        *key_cols,
        "defined",
        "events",
        "events - present AS missing",
        "repeated",
        "conflicting",
        "detail_rows",
    )


@report
def catalogue_quality_scorecard(tables: Tables) -> DataFrame:
    """Count the titles per branch that fail each of four cataloguing checks, and those that pass all four.

    The checks flag bibs with no 006 or 007 field; no imprint, extent or subject; an ISBN shared with
    another bib; or a duplicate ISBN within the record.
    """
    isbns_expr = "array_compact(isbns)"
    bibs = with_field_flags(
        tables["bibs"].selectExpr(
            "bib_id",
            f"size({isbns_expr}) > size(array_distinct({isbns_expr})) AS repeats",
        ),
        tables["bib_tags"],
        {
            "controlled": is_in("tag_number", CONTROL_FIELD_TAGS),
            "described": is_in("tag_number", DESCRIPTIVE_TAGS),
        },
    )
    isbn_edges = link_by_shared_value(explode_isbns(tables["bibs"]), "bib_id", "isbn")
    shared_isbn_bibs = isbn_edges.selectExpr(
        "source AS bib_id", "TRUE AS shares"
    ).distinct()
    check_results = bibs.join(shared_isbn_bibs, "bib_id", "left").selectExpr(
        "bib_id", *alias_expressions(_CATALOGUE_QUALITY_CHECKS)
    )
    holdings = get_items(tables).selectExpr("bib_id", "branch_id").dropna().distinct()
    return aggregate(
        holdings.join(check_results, "bib_id"),
        "branch_id",
        bibs="count(*)",
        **{check: f"count_if({check})" for check in _CATALOGUE_QUALITY_CHECKS},
        clean=f"count_if(NOT {any_of(*_CATALOGUE_QUALITY_CHECKS)})",
    )
