"""Tests for report business rules, using hand-built inputs and expected results."""

import json
import random

import pytest

from carrel.jobs.contribution import describe_records, export_network_catalogue
from carrel.jobs.purge import purge_loan_history
from carrel.models.hold_risk import RiskModel
from carrel.periods import Period
from carrel.plans.patrons import patrons_clear_to_delete
from carrel.plans.site import AS_OF
from carrel.reports import demand, habits, holds, housekeeping, readership, usage
from tests.support import (
    YEAR,
    parse_ts,
    collect_multiset,
    details,
    create_df,
    header,
    collect_tuples,
    build_log_tables,
    values,
    write_snapshot,
)

HOLD_ATTRIBUTES = [(233, 1), (233, 2), (233, 3), (233, 3), (233, None)]
ITEM_ATTRIBUTES = [(38, 1), (38, 2), (38, 3), (38, 3), (38, None)]
IN_STOCK_FIELDS = {"record_status_id": 1, "ill_flag": False, "item_status_id": 1}


def make_three_hold_events(event_type, event_time, *attributes):
    return [
        (event_type, event_time, (233, hold_id), *attributes) for hold_id in (1, 2, 3)
    ]


def make_bulk_return_log():
    checkouts = [
        (6001, f"2024-03-0{item_id}", (38, item_id), (4, 9), (4, 12), (6, 70))
        for item_id in (1, 2, 3)
    ]
    return build_log_tables(*checkouts, (6002, "2024-03-11", *ITEM_ATTRIBUTES))


def test_bulk_cancellation_cancels_all_referenced_holds(tables_of):
    placed_events = make_three_hold_events(
        6005, "2024-03-01", (36, 8), (36, 9), (36, None)
    )
    bibs = [{"bib_id": 8}, {"bib_id": 9}]
    assert collect_tuples(
        holds.purchase_alerts(tables_of(bibs=bibs, **build_log_tables(*placed_events))),
        "bib_id",
        "waiting_holds",
    ) == [(8, 3)]
    assert holds.purchase_alerts(
        tables_of(
            bibs=bibs,
            **build_log_tables(*placed_events, (6013, "2024-03-02", *HOLD_ATTRIBUTES)),
        )
    ).isEmpty()


def test_hold_shelf_clearance_ignores_events_after_as_of(tables_of):
    tables = tables_of(
        **build_log_tables(
            *make_three_hold_events(6006, "2024-03-01"),
            (6008, "2024-03-20", *HOLD_ATTRIBUTES),
        )
    )
    assert values(
        holds.hold_shelf_clearance(tables, as_of="2024-03-19"), "hold_id"
    ) == [1, 2, 3]
    assert holds.hold_shelf_clearance(tables, as_of="2024-03-20").isEmpty()


def test_courier_times_counts_each_hold_in_shipment(tables_of):
    shipment = (6012, "2024-03-01", *HOLD_ATTRIBUTES, (130, 5), (130, 8), (130, None))
    tables = tables_of(
        **build_log_tables(shipment, (6006, "2024-03-02", (233, 2), (233, 3)))
    )
    assert collect_tuples(holds.courier_times(tables)) == [(3, 5, 3, 2, 24, 24)]


def test_bulk_return_closes_multiple_loans(tables_of):
    assert collect_tuples(
        habits.loan_lengths(tables_of(**make_bulk_return_log()), period=YEAR)
    ) == [(9, 3, 3, 9, 10)]


def test_loan_conflicts_flags_each_returned_item_with_open_loan(tables_of):
    checked_out_items = [
        {"item_id": item_id, "item_status_id": 2, "loan_patron_id": 70}
        for item_id in (1, 2, 3)
    ]
    conflicts_df = housekeeping.loan_conflicts(
        tables_of(item_records=checked_out_items, **make_bulk_return_log())
    )
    assert collect_multiset(conflicts_df, "selection") == {("already_returned",): 3}


def test_recoded_checkouts_compares_each_item_with_its_record(tables_of):
    tables = tables_of(
        item_records=[
            {
                "item_id": 1,
                "assigned_branch_id": 3,
                "shelf_location_id": 5,
                "statistical_code_id": 7,
            }
        ],
        **build_log_tables(
            (
                6001,
                "2024-03-01",
                (38, 1),
                (38, 1),
                (38, 2),
                (125, 3),
                (296, 4),
                (296, 5),
                (60, None),
            )
        ),
    )
    assert collect_tuples(usage.recoded_checkouts(tables, period=YEAR)) == [
        (3, 2, 1, 0, 1, 0)
    ]


def test_patron_retention_counts_distinct_patrons_per_month(tables_of):
    january_cohort = [
        {"patron_id": patron_id, "registration_date": parse_ts("2024-01-31")}
        for patron_id in (1, 2)
    ]
    log_tables = build_log_tables(
        (6001, "2023-12-01", (6, 2)),
        (6001, "2024-01-31", (6, 1), (6, 1), (6, None)),
        (6001, "2024-03-01", (6, 1), (6, 2), (6, 99)),
        (6001, "2024-03-02", (6, 1)),
        (6005, "2024-04-01", (6, 1)),
    )
    retention_df = habits.patron_retention(
        tables_of(patrons=january_cohort, **log_tables), registered=YEAR
    )
    assert collect_tuples(retention_df) == [
        ("202401", 0, 2, 1, 0.5),
        ("202401", 2, 2, 2, 1.0),
    ]


def test_subject_turnover_deduplicates_titles_by_normalized_heading(tables_of):
    headings = [(1, "Cats"), (1, "cats "), (2, "CATS"), (2, None), (3, "Dogs")]
    tables = tables_of(
        bib_tags=[
            {
                "tag_id": tag_id,
                "bib_id": bib_id,
                "tag_number": 650,
                "subfields": [{"subfield": "a", "data": heading}],
            }
            for tag_id, (bib_id, heading) in enumerate(headings)
        ],
        item_records=[
            IN_STOCK_FIELDS | {"item_id": item_id, "bib_id": bib_id}
            for item_id, bib_id in enumerate([1, 1, 1, 2])
        ],
        **build_log_tables(
            (6001, "2024-03-01", (38, 0), (38, 0), (38, 3), (38, None)),
            (6001, "2023-03-01", (38, 1)),
        ),
    )
    assert collect_tuples(demand.subject_turnover(tables, period=YEAR)) == [
        ("cats", 2, 4, 2, 0.5)
    ]


def test_patron_deletion_excludes_patrons_with_open_loans_or_recent_activity(
    spark, tmp_path
):
    snapshot_path = write_snapshot(
        tmp_path,
        patrons=[
            {"patron_id": i, "expiration_date": parse_ts("2020-01-01") if i else None}
            for i in range(7)
        ],
        item_records=[{"item_id": 1, "loan_patron_id": 1}],
        **build_log_tables(
            (6005, "2024-06-01", (6, 2), (6, 3), (6, None)),
            (6001, "2025-02-01", (6, 4)),
            (2003, "2024-06-01", (6, 5)),
            (6001, "2023-06-01", (6, 6)),
        ),
    )
    assert values(patrons_clear_to_delete(spark, snapshot_path), "patron_id") == [5, 6]


def test_shared_barcodes_ignores_case_and_trailing_spaces(tables_of):
    barcodes = ["a1", "A1 ", "a1", " a1", "", " ", None, None]
    tables = tables_of(
        item_records=[
            {"item_id": item_id, "barcode": barcode}
            for item_id, barcode in enumerate(barcodes)
        ]
    )
    assert sorted(
        collect_tuples(housekeeping.shared_barcodes(tables), "item_id", "copies")
    ) == [(0, 3), (1, 3), (2, 3)]


def test_clock_audit_thresholds_are_exclusive(tables_of):
    client_times = [
        "2024-06-02 00:01:00",
        "2024-06-02 00:01:01",
        "2024-06-01",
        "2024-05-31 23:59:59",
        "2001-01-01",
        None,
    ]
    common_fields = {"workstation_id": 4, "transaction_date": parse_ts("2024-06-02")}
    headers = [
        header(i, 6001, ts, **common_fields) for i, ts in enumerate(client_times)
    ]
    audit_df = housekeeping.workstation_clock_audit(
        tables_of(transaction_headers=headers)
    )
    assert collect_tuples(audit_df) == [(4, None, 6, 1, 1, 1, 1)]


def test_isbn_normalization_strips_spaces_prefixes_and_qualifiers(tables_of):
    expected = {
        "978 0 306 40615 7": ("9780306406157", "untidy"),
        "ISBN 9780306406157": ("9780306406157", "untidy"),
        "isbn-10: 0 8044 2957 x": ("080442957X", "untidy"),
        "0306406152 123 pages": ("0306406152", "untidy"),
        "978 0 306 40615 8": ("9780306406158", "bad_check_digit"),
        "12345 2nd printing": ("12345", "wrong_length"),
    }
    malformed_df = housekeeping.malformed_isbns(
        tables_of(bibs=[{"bib_id": 1, "isbns": [*expected, "9780306406157"]}])
    )
    assert {
        isbn: (normalized, problem)
        for _, isbn, normalized, problem in collect_tuples(malformed_df)
    } == expected


def test_risk_model_distinguishes_large_patron_codes_and_long_waits(spark):
    cases = [(10, 1, False), (10, 64, True), (16, 1, True)]
    training_df = create_df(
        spark, "wait_step int, patron_code_id bigint, unclaimed boolean", cases * 200
    )
    training_df = training_df.selectExpr("*", "1L AS delivery_option_id")
    scored_df = training_df.selectExpr(
        "unclaimed", f"{RiskModel.train(training_df).risk()} > 0.5 AS expected"
    )
    assert collect_multiset(scored_df) == {(False, False): 200, (True, True): 400}


def test_daily_hold_backlog_uses_latest_event_per_hold_and_day(tables_of):
    log_tables = build_log_tables(
        (6005, "2023-12-30", *HOLD_ATTRIBUTES, (130, 5)),
        (6012, "2024-01-02 09:00", (233, 1), (130, 5)),
        (6006, "2024-01-02 09:00", (233, 1)),
        (6013, "2024-01-03 00:00", (233, 2), (233, 3)),
    )
    backlog_df = holds.daily_hold_backlog(
        tables_of(**log_tables), period=Period("2024-01-01", "2024-01-04")
    )
    assert [(day.day, *rest) for day, *rest in collect_tuples(backlog_df)] == [
        (1, 5, 3, 0, 0, 2),
        (2, None, 0, 0, 1, 0),
        (2, 5, 2, 0, 0, 3),
        (3, None, 0, 0, 1, 1),
    ]


def test_also_borrowed_includes_high_volume_patrons(tables_of):
    items_by_patron = {
        1: range(3000),
        2: range(2000),
        3: [0, 1, 1],
        4: [0, 2500],
        5: [0, 2],
    }
    tables = tables_of(
        patrons=[
            {"patron_id": patron_id, "patron_code_id": patron_id}
            for patron_id in items_by_patron
        ],
        bibs=[{"bib_id": i} for i in range(3000)],
        item_records=[{"item_id": i, "bib_id": i} for i in range(3000)],
        **build_log_tables(
            *(
                (6001, None, (6, patron_id), *((38, item_id) for item_id in item_ids))
                for patron_id, item_ids in items_by_patron.items()
            )
        ),
    )
    suggestions_df = readership.also_borrowed(tables, exclude_patron_codes=[5])
    assert sorted(collect_tuples(suggestions_df)) == [
        (0, 1, 1, 3, 0.75),
        (1, 0, 1, 3, 0.75),
    ]


@pytest.mark.parametrize("min_shared", [1, 4, 70])
def test_also_borrowed_matches_brute_force_jaccard_similarity(tables_of, min_shared):
    rng = random.Random(min_shared)
    readers_by_bib = {
        bib_id: set(rng.sample(range(90), rng.choice([1, 5, 30, 85])))
        for bib_id in range(20)
    }
    tables = tables_of(
        patrons=[
            {"patron_id": patron_id, "patron_code_id": 1} for patron_id in range(90)
        ],
        bibs=[{"bib_id": bib_id} for bib_id in readers_by_bib],
        item_records=[
            {"item_id": bib_id, "bib_id": bib_id} for bib_id in readers_by_bib
        ],
        **build_log_tables(
            *(
                (6001, None, (6, patron_id), (38, bib_id))
                for bib_id in readers_by_bib
                for patron_id in readers_by_bib[bib_id]
            )
        ),
    )
    expected = []
    for bib_id, readers in readers_by_bib.items():
        overlaps = {
            other_id: len(readers & other_readers)
            for other_id, other_readers in readers_by_bib.items()
            if other_id != bib_id
        }
        similarities = {
            other_id: overlap / len(readers | readers_by_bib[other_id])
            for other_id, overlap in overlaps.items()
            if overlap >= min_shared
        }
        top_matches = sorted(similarities, key=similarities.get, reverse=True)[:3]
        expected += [
            (bib_id, other_id, rank, overlaps[other_id], similarities[other_id])
            for rank, other_id in enumerate(top_matches, 1)
        ]
    assert expected and sorted(
        collect_tuples(readership.also_borrowed(tables, n=3, min_shared=min_shared))
    ) == sorted(expected)


def test_purge_retains_recent_and_open_loans_and_is_idempotent(tables_of, tmp_path):
    log_tables = build_log_tables(
        (6001, "2024-10-17 11:59:59", (6, 70), (6, 71), (38, 1), (38, 2)),
        (6005, "2024-10-17 12:00:00", (6, 72)),
        (6005, "2024-01-01", (6, 70), (6, 70), (38, 2)),
    )
    log_tables["transaction_details"] += details(None, (6, 73))
    tables = tables_of(
        item_records=[{"item_id": 2, "loan_patron_id": 70}], **log_tables
    )
    for _ in range(2):
        purged_df = purge_loan_history(tables, f"{tmp_path}/first", as_of=AS_OF)
    assert collect_multiset(purged_df, "num_value") == {
        (70,): 1,
        (72,): 1,
        (None,): 4,
        (1,): 1,
        (2,): 2,
    }
    purged_tables = tables.replacing("transaction_details", purged_df)
    with pytest.raises(ValueError, match="read from it"):
        purge_loan_history(purged_tables, f"{tmp_path}/first", as_of=AS_OF)
    assert collect_multiset(
        purge_loan_history(purged_tables, f"{tmp_path}/second", as_of=AS_OF)
    ) == collect_multiset(purged_df)


def test_catalogue_export_includes_all_tags_and_eligible_items(tables_of, tmp_path):
    subfields = [{"subfield": "q", "data": 'é\n"'}, {"subfield": None, "data": None}]
    loanable_fields = IN_STOCK_FIELDS | {"bib_id": 1, "loanable_outside_system": True}
    tables = tables_of(
        bibs=[{"bib_id": 1, "record_status_id": 1}],
        bib_tags=[
            {"tag_id": 1, "bib_id": 1},
            {"tag_id": 2, "bib_id": 1, "tag_number": 20, "subfields": subfields},
        ],
        item_records=[
            loanable_fields | {"item_id": item_id, "material_type_id": item_id}
            for item_id in (3, 2, 1)
        ],
    )
    for _ in range(2):
        records_df = export_network_catalogue(
            tables, str(tmp_path), exclude_material_types=[2]
        )
    assert collect_tuples(describe_records(records_df)) == [
        (1, None, 2, 2, 2, 0, '20$qé\n"$\n')
    ]
    [record] = [
        json.loads(line)
        for part_file in tmp_path.glob("*/*.json")
        for line in part_file.read_bytes().splitlines()
    ]
    assert [item["item_id"] for item in record["items"]] == [1, 3] and record["tags"][
        0
    ]["subfields"] == subfields
