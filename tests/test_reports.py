"""Tests for report behaviour the scheduled jobs do not cover: other parameter values and row ordering."""

import pytest
from pyspark.sql import functions as F

from carrel import REPORTS, Period
from carrel.operators.marc import MarcPredicate
from carrel.plans.site import AS_OF
from carrel.reports import (
    circulation,
    counts,
    demand,
    habits,
    holds,
    housekeeping,
    items,
    loans,
    patrons,
    stock,
    usage,
)
from carrel.reports.catalogue import BibFilter, bib_selections
from carrel.reports.items import ItemFilter
from tests.support import (
    YEAR,
    parse_ts,
    collect_multiset,
    branch,
    code,
    details,
    header,
    collect_tuples,
    build_log_tables,
    values,
)

IN_YEAR, NOW = {"period": YEAR}, {"as_of": AS_OF}


@pytest.mark.parametrize(
    ("name", "given", "narrower", "condition"),
    [
        ("bad_length_barcodes", {}, {"branch": 3}, "branch_id = 3"),
        ("bib_provenance", {}, {"bib": 7}, "bib_id = 7"),
        ("bibs_exclusive_to_branch", {}, {"branch": 3}, "branch_id = 3"),
        ("bibs_without_items", {}, {"record_status": 2}, "provisional"),
        ("branch_inventory", {}, {"branch": 3}, "branch_id = 3"),
        ("call_number_review", {}, {"branch": 3}, "branch_id = 3"),
        ("circulation_by_item", IN_YEAR, {"owning_branch": 3}, "owning_branch_id = 3"),
        (
            "code_lists",
            {},
            {"code_list": "shelf_location", "code": 8},
            "code_table = 'shelf_location' AND code_id = 8",
        ),
        (
            "distinct_patrons_by_shelf",
            IN_YEAR | {"shelves": [2]},
            {"branches": [5, 8]},
            "branch_name = 'Twin'",
        ),
        (
            "event_type_counts",
            IN_YEAR | {"types": [6001]},
            {"branch": 3},
            "branch_id = 3",
        ),
        ("fund_list", {}, {"organization": 8}, "organization_id = 8"),
        ("hold_activity", IN_YEAR | {"types": None}, {"branch": 5}, "branch_id = 5"),
        (
            "hold_activity",
            IN_YEAR | {"types": None},
            {"item_branch": 5},
            "item_branch_id = 5",
        ),
        ("ill_incoming_counts", IN_YEAR, {"branches": [3, 5]}, "branch_id IN (3, 5)"),
        ("ill_transactions", {}, IN_YEAR, "year(event_time) = 2024"),
        ("item_blocks", {"pattern": "%"}, {"branch": 3}, "branch_id = 3"),
        (
            "item_selections",
            {"selections": {"all": ItemFilter()}},
            {"branch": 3},
            "branch_id = 3",
        ),
        ("item_template_settings", {}, {"owner": 8}, "owner_label = '8--Twin'"),
        ("loan_conflicts", {}, {"branch": 3}, "branch_id = 3"),
        (
            "loan_limit_policies",
            {},
            {"branch": 8, "patron_code": 2},
            "branch_id = 8 AND patron_code_id = 2",
        ),
        ("loans_due", NOW, {"patron_branch": 3}, "patron_branch_id = 3"),
        (
            "minimal_cataloguing",
            {},
            {"branch": 3, "exclude_collections": [9]},
            "branch_id = 3 AND collection_id != 9",
        ),
        ("network_checkouts", IN_YEAR, {"network_types": [55]}, "checkout_type = 55"),
        ("overdue_notices", NOW, {"reporting_branch": 3}, "reporting_org_id = 3"),
        (
            "patron_password_resets",
            NOW,
            {"period": Period("2024-12-30", AS_OF)},
            "update_date >= '2024-12-30'",
        ),
        ("report_subscriptions", {}, {"owner": 4}, "owner_id = 4"),
        (
            "shelf_list",
            {},
            {"branch": 3, "record_status": 2},
            "branch_id = 3 AND record_status_id = 2",
        ),
        ("single_item_bibs_by_type", {}, {"branch": 3}, "branch_id = 3"),
        ("staff_logins", IN_YEAR, {"users": [44]}, "user_id = 44"),
        (
            "transaction_dictionary",
            {},
            {"event_type": 2003},
            "transaction_type_id = 2003",
        ),
        ("transaction_lookup", {}, {"transactions": [2, "x"]}, "transaction_id = 2"),
    ],
)
def test_optional_parameter_only_filters_rows(odd, name, given, narrower, condition):
    unfiltered = collect_multiset(
        REPORTS[name](odd, **given).withColumn("wanted", F.expr(condition))
    )
    expected = {row[:-1]: count for row, count in unfiltered.items() if row[-1]}
    assert 0 < len(expected) < len(unfiltered)
    assert collect_multiset(REPORTS[name](odd, **given, **narrower)) == expected


@pytest.mark.parametrize(
    ("name", "parameter"), [("hold_actions", "bib"), ("patron_modifications", "patron")]
)
def test_history_reports_filter_by_record_id(odd, name, parameter):
    unfiltered_df = REPORTS[name](odd, period=YEAR)
    record_id = values(unfiltered_df, f"{parameter}_id")[0]
    assert collect_multiset(
        REPORTS[name](odd, period=YEAR, **{parameter: record_id})
    ) == collect_multiset(unfiltered_df.where(f"{parameter}_id = {record_id}"))


@pytest.mark.parametrize(
    ("name", "given", "keys"),
    [
        ("checkout_facts", IN_YEAR, "branch_name patron_code"),
        ("circulation_by_item", IN_YEAR, "-checkouts"),
        ("collection_value", {}, "branch_name collection"),
        ("distinct_patrons_by_stat_code", IN_YEAR | {"codes": [10]}, "branch_name"),
        ("event_type_counts", IN_YEAR, "-events"),
        ("hold_actions", IN_YEAR, "-event_time"),
        ("hold_activity", IN_YEAR, "patron_name"),
        ("holdings_without_control_fields", {}, "format_name bib_id"),
        ("ill_holds_last_month", NOW, "event_time request_id"),
        ("ill_incoming_counts", IN_YEAR, "branch_name"),
        ("ill_incoming_last_month", NOW, "event_time request_id"),
        ("ill_transactions", {}, "event_time request_id"),
        ("item_counts", {}, "branch_name statistical_code"),
        ("loan_limit_policies", {}, "branch_name patron_code material_type"),
        ("local_checkouts", IN_YEAR, "event_time transaction_id"),
        ("material_by_collection", {}, "item_count"),
        ("network_checkouts", IN_YEAR, "event_time transaction_id"),
        ("network_contribution_review", NOW, "selection creation_date"),
        ("network_items_out", {}, "owning_library home_library due_date"),
        ("nonlocal_checkouts", {}, "branch_name"),
        ("overdue_notices", NOW, "patron_id"),
        ("patron_password_resets", NOW, "update_date"),
        ("queued_notices", {}, "reporting_org_id"),
        ("recently_due_loans", NOW, "patron_name"),
        ("record_set_items", {}, "record_set_name"),
        ("shelf_usage_counts", {"grouped_by": "name"}, "item_count"),
        ("staff_logins", IN_YEAR, "transaction_date"),
        ("top_patrons", NOW, "-lifetime_circ_count"),
        ("top_titles", IN_YEAR, "-checkouts"),
    ],
)
def test_report_sort_order(odd, name, given, keys):
    rows = collect_tuples(REPORTS[name](odd, **given), *keys.lstrip("-").split())
    null_safe_keys = [[(value is not None, value) for value in row] for row in rows]
    assert len(set(rows)) > 1
    assert null_safe_keys == sorted(null_safe_keys, reverse=keys.startswith("-"))


def test_address_check_dates_sort_chronologically_not_lexicographically(tables_of):
    dates = ["2025-01-02", "2024-12-31", "2099-12-31", "2099-12-31 00:00:01"]
    tables = tables_of(
        patrons=[
            {"patron_id": i, "addr_check_date": parse_ts(day)}
            for i, day in enumerate(dates)
        ]
    )
    assert collect_tuples(patrons.address_check_dates(tables)) == [
        (1, "12/31/2024"),
        (0, "01/02/2025"),
        (3, "12/31/2099"),
    ]


def test_new_patrons_sort_by_full_registration_timestamp(tables_of):
    timestamps = ["2024-12-02 15:00", "2024-12-02 09:00", "2024-12-01 23:00"]
    common_fields = {"organization_id": 3, "patron_code_id": 1}
    tables = tables_of(
        patrons=[
            common_fields | {"patron_id": i, "registration_date": parse_ts(ts)}
            for i, ts in enumerate(timestamps)
        ],
        organizations=[branch(3)],
        code_tables=[code("patron_code", 1)],
    )
    assert collect_tuples(
        patrons.patrons_registered_last_month(tables, as_of=AS_OF), "patron_id"
    ) == [(2,), (1,), (0,)]


def test_due_loans_sort_by_collection_id_and_call_number(tables_of):
    common_fields = dict.fromkeys(
        ["bib_id", "loan_patron_id", "item_status_id", "shelf_location_id"], 1
    )
    common_fields |= {"assigned_branch_id": 3, "loan_due_date": AS_OF}
    sort_keys = [(2, "A"), (1, "C"), (1, "B")]
    tables = tables_of(
        item_records=[
            common_fields
            | {"item_id": i, "collection_id": collection_id, "call_number": call_number}
            for i, (collection_id, call_number) in enumerate(sort_keys)
        ],
        bibs=[{"bib_id": 1}],
        patrons=[{"patron_id": 1}],
        organizations=[branch(3)],
        code_tables=[
            code("collection", 1, "Zines"),
            code("collection", 2, "Atlases"),
            code("item_status", 1),
            code("shelf_location", 1, scope_id=3),
        ],
    )
    assert collect_tuples(loans.loans_due(tables, as_of=AS_OF), "call_number") == [
        ("B",),
        ("C",),
        ("A",),
    ]


def test_branch_filter_excludes_districts_unless_listed_explicitly(odd):
    def get_branch_ids(branch_filter):
        return set(
            values(
                circulation.patron_circulation(
                    odd, period=YEAR, branches=branch_filter
                ),
                "branch_id",
            )
        )

    assert get_branch_ids("0") == {3, 5, 8, 15, 20, 21, 23, 24}
    assert get_branch_ids("2, 3, 9999") == {2, 3}


def test_patron_id_is_not_mistaken_for_network_checkout_type(tables_of):
    common_attributes = [(7, 1), (123, 3), (125, 3), (38, 9)]
    tables = tables_of(
        transaction_headers=[
            header(transaction_id, 6001, user_id=1, workstation_id=1)
            for transaction_id in (1, 2)
        ],
        transaction_details=details(1, (6, 53), *common_attributes)
        + details(2, (6, 8), (145, 53), *common_attributes),
        organizations=[branch(3)],
        code_tables=[
            code("patron_code", 1),
            code("staff_user", 1),
            code("workstation", 1),
        ],
    )
    assert values(
        circulation.local_checkouts(tables, period=YEAR), "transaction_id"
    ) == [1]
    assert values(
        circulation.network_checkouts(tables, period=YEAR), "transaction_id"
    ) == [2]


def test_null_item_branch_attribute_matches_any_attribute(tables_of):
    tables = tables_of(
        transaction_headers=[header(1, 6006)],
        transaction_details=details(1, (6, 70), (36, 80), (130, 4), (125, 3)),
        organizations=[branch(3), branch(4)],
        patrons=[{"patron_id": 70}],
        code_tables=[code("transaction_type", 6006)],
    )
    assert values(holds.hold_activity(tables, period=YEAR), "item_branch_id") == [3]
    assert values(
        holds.hold_activity(tables, period=YEAR, item_branch_attribute=None),
        "item_branch_id",
    ) == [3, 4]


@pytest.mark.parametrize(
    ("scoped", "names"), [(True, {"Own": 1}), (False, {"Own": 2, "Other": 1})]
)
def test_code_lookup_joins_on_item_branch_unless_unscoped(tables_of, scoped, names):
    id_prefixes = (
        "bib",
        "collection",
        "item_status",
        "record_status",
        "shelf_location",
        "statistical_code",
        "loan_patron",
    )
    item = {
        "item_id": 1,
        "assigned_branch_id": 3,
        "ill_flag": False,
        "loan_due_date": AS_OF,
    }
    tables = tables_of(
        item_records=[item | {f"{prefix}_id": 1 for prefix in id_prefixes}],
        bibs=[{"bib_id": 1}],
        patrons=[{"patron_id": 1}],
        organizations=[branch(3)],
        transaction_headers=[header(1, 6001)],
        transaction_details=details(1, (4, 1), (296, 1), (38, 1)),
        code_tables=[
            code(table, 1) for table in ("collection", "item_status", "material_type")
        ]
        + [
            code(table, 1, name, scope_id)
            for table in ("shelf_location", "statistical_code")
            for scope_id, name in {3: "Own", 4: "Own", 5: "Other"}.items()
        ],
    )
    by_name_df = stock.shelf_usage_counts(tables, scoped=scoped).where(
        "grouped_by = 'name'"
    )
    assert dict(collect_tuples(by_name_df, "shelf_location", "item_count")) == names
    assert (
        dict(
            collect_tuples(
                usage.top_titles(tables, period=YEAR, scoped=scoped),
                "shelf_location",
                "checkouts",
            )
        )
        == names
    )
    assert loans.loans_due(tables, as_of=AS_OF, scoped=scoped).count() == sum(
        names.values()
    )
    by_code_df = counts.item_counts(tables, scoped=scoped)
    assert dict(
        collect_tuples(by_code_df, "statistical_code", "total")
    ) == dict.fromkeys(names, 1)


def test_circulation_by_item_deduplicates_identical_items_per_checkout(tables_of):
    common_fields = {"bib_id": 1, "material_type_id": 1, "collection_id": 1}
    tables = tables_of(
        item_records=[
            common_fields | {"item_id": item_id, "barcode": barcode}
            for item_id, barcode in enumerate("aab")
        ],
        bibs=[{"bib_id": 1}],
        code_tables=[code("material_type", 1), code("collection", 1)],
        **build_log_tables(
            *(
                (6001, "2024-05-01", *((38, item_id) for item_id in item_ids))
                for item_ids in ([0, 1], [0, 2], [1, 1], [1])
            )
        ),
    )
    assert collect_tuples(
        usage.circulation_by_item(tables, period=YEAR), "barcode", "checkouts"
    ) == [("a", 4), ("b", 1)]


def test_visits_are_sessionized_by_gap_and_counted_in_end_month(tables_of):
    timestamps = [
        "2024-01-31 23:10",
        "2024-01-31 23:40",
        "2024-02-01 00:09:59.999999",
        "2024-02-01 00:35",
    ]
    tables = tables_of(
        **build_log_tables(
            *((6001, ts, (6, 70)) for ts in timestamps),
            (6001, timestamps[0], (6, None)),
        )
    )
    assert collect_tuples(habits.patron_visits(tables, period=YEAR)) == [
        (3, "202401", 1, 1, 2),
        (3, "202402", 1, 1, 2),
    ]
    assert values(
        habits.patron_visits(tables, period=YEAR, gap_minutes=31), "visits"
    ) == [0, 1]


def test_loan_closes_only_if_next_item_event_is_return(tables_of):
    events = [
        (6001, "2024-12-01"),
        (6001, "2024-12-20"),
        (6002, "2025-01-03"),
        (6002, "2025-01-09"),
    ]
    tables = tables_of(
        **build_log_tables(*((*event, (38, 9), (4, 1)) for event in events))
    )
    assert collect_tuples(habits.loan_lengths(tables, period=YEAR)) == [
        (1, 2, 1, 14, 14)
    ]


def test_hold_shelf_clearance_excludes_collected_and_recent_holds(tables_of):
    events = [
        (6006, "2024-12-01", 1),
        (6039, "2024-12-03", 1),
        (6006, "2025-01-08 12:00", 2),
        (6006, "2025-01-08", 3),
    ]
    tables = tables_of(
        **build_log_tables(
            *((event_type, ts, (233, hold_id)) for event_type, ts, hold_id in events)
        )
    )
    assert values(holds.hold_shelf_clearance(tables, as_of=AS_OF), "hold_id") == [3]
    assert values(
        holds.hold_shelf_clearance(tables, as_of=AS_OF, days=1), "hold_id"
    ) == [2, 3]


def test_overdue_ageing_buckets_by_calendar_days(tables_of):
    due_dates = ["2025-01-15", "2025-01-14 23:59", "2025-01-06", "2025-01-05 23:59"]
    tables = tables_of(
        item_records=[
            {"loan_patron_id": 1, "loan_due_date": parse_ts(ts)} for ts in due_dates
        ]
    )
    ageing_df = loans.overdue_ageing(tables, as_of=AS_OF, bands=[10, 1])
    assert collect_tuples(ageing_df, "days_overdue", "loans", "patrons") == [
        (1, 2, 1),
        (10, 1, 1),
    ]


def test_stock_transfers_breaks_ties_by_lowest_item_and_branch_id(odd):
    transfers_df = demand.stock_transfers(odd, period=YEAR).where("bib_id = 5000")
    assert collect_tuples(
        transfers_df, "from_branch_id", "to_branch_id", "item_id", "checkouts"
    ) == [(3, 5, 5001, 2)]


def test_malformed_isbns_classifies_validation_errors(tables_of):
    expected_problems = {
        "0804429571": "bad_check_digit",
        "9780306406158": "bad_check_digit",
        "0-8044-2957-x (pbk.)": "untidy",
        "978-0-306-40615-7": "untidy",
        "978030640615": "wrong_length",
        "0000000000": "filler",
    }
    tables = tables_of(
        bibs=[
            {
                "bib_id": 1,
                "isbns": ["080442957X", "9780306406157", None, *expected_problems],
            }
        ]
    )
    assert (
        dict(collect_tuples(housekeeping.malformed_isbns(tables), "isbn", "problem"))
        == expected_problems
    )


def test_item_filter_handles_empty_include_and_exclude_lists(tables_of):
    tables = tables_of(
        item_records=[{"item_id": 1, "collection_id": 6}, {"item_id": 2}]
    )
    selections = {
        "in": ItemFilter(include={"collection_id": []}),
        "out": ItemFilter(exclude={"collection_id": []}),
    }
    assert sorted(
        collect_tuples(items.item_selections(tables, selections=selections, columns=[]))
    ) == [("out", 1), ("out", 2)]


def test_marc_pattern_matches_long_field_without_truncation(tables_of):
    subfields = [
        {"subfield": "a", "data": "x" * 50_000 + "Needle"},
        {"subfield": "b", "data": "hay"},
    ]
    tables = tables_of(
        bibs=[{"bib_id": 1}],
        bib_tags=[{"bib_id": 1, "tag_number": 520, "subfields": subfields}],
    )
    selections = {
        subfield: BibFilter(marc=MarcPredicate(520, subfield, "%needle"))
        for subfield in "ab"
    }
    assert collect_tuples(bib_selections(tables, selections=selections)) == [("a", 1)]


@pytest.mark.parametrize(
    ("name", "given"),
    [
        ("checkouts_by_period", {"grain": "week"}),
        ("code_lists", {"code_list": "staff_user"}),
        ("patron_selections", {"registered": YEAR}),
        ("records_by_key", {"kind": "email"}),
        ("overdue_ageing", NOW | {"bands": []}),
        ("patron_visits", IN_YEAR | {"gap_minutes": 0}),
        ("checkout_forecast", {"training": YEAR, "days": 0}),
    ],
)
def test_rejects_invalid_parameters(odd, name, given):
    with pytest.raises(ValueError):
        REPORTS[name](odd, **given)
