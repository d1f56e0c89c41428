"""Tests for batch job output, idempotency and partial failure handling."""

import logging
import re

import pytest

from carrel import REPORTS, Period, Tables
from carrel.jobs.active_patrons import ActivePatronSketches
from carrel.jobs.bounces import merge_bounced_patrons
from carrel.jobs.checkout_counts import CheckoutCountStore
from carrel.jobs.exports import ExportError, export_monthly, export_semiannual
from carrel.jobs.log_load import EventLogStore
from carrel.plans import get_sql_statements
from carrel.plans.site import AS_OF
from carrel.reports.audit import transaction_data
from carrel.reports.circulation import checkout_facts
from carrel.sources.schemas import EVENT_HEADER_COLUMNS, SCHEMAS, SchemaError
from tests.support import (
    HALF_YEAR,
    assert_matches_sql,
    collect_multiset,
    header,
    collect_tuples,
    get_physical_plan,
    read_report,
    run_sql,
    spark_settings,
)

MONTHLY_REPORTS = [
    "Bib_Count_202412",
    "Item_Count_202412",
    "Patron_Count_202412",
    "ShelfLocation_Count_202412",
]

EXACT_BORROWERS_SQL = """
SELECT organization_id, strftime(tran_client_date, '%Y%m') AS month, count(DISTINCT num_value)
FROM transaction_headers JOIN transaction_details USING (transaction_id)
WHERE transaction_type_id = 6001 AND transaction_subtype_id = 6 AND num_value IS NOT NULL
  AND organization_id IS NOT NULL AND tran_client_date IS NOT NULL
GROUP BY ROLLUP (organization_id, month)
"""


def test_monthly_export_sorts_rows_logs_counts_and_overwrites_stale_files(
    odd, tmp_path, caplog
):
    (tmp_path / MONTHLY_REPORTS[0]).mkdir()
    (tmp_path / MONTHLY_REPORTS[0] / "part-of-a-stopped-run.csv").write_text(
        "branch_id,branch_name,total\n0,Stale,1\n"
    )
    with caplog.at_level(logging.INFO, "carrel"):
        exports = export_monthly(odd, str(tmp_path), as_of=AS_OF)
    assert [export.name for export in exports] == MONTHLY_REPORTS
    for export in exports:
        rows = read_report(tmp_path, export.name)
        sort_keys = [
            [int(row["branch_id"])] if "branch_id" in row else [*row.values()][:1]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert f"{export.name}: {len(rows)} rows" in caplog.messages


def test_export_continues_after_report_failure(spark, odd, tmp_path):
    tables_without_patrons = Tables.from_frames(
        spark, {name: odd[name] for name in SCHEMAS if name != "patrons"}
    )
    with pytest.raises(ExportError, match="could not write Patron_Count_202412$"):
        export_monthly(
            tables_without_patrons, str(tmp_path), as_of=AS_OF, test_mode=True
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        name for name in MONTHLY_REPORTS if "Patron" not in name
    ]
    assert len(read_report(tmp_path, MONTHLY_REPORTS[3])) == 10


def test_empty_report_includes_csv_header(tables_of, tmp_path):
    assert [
        export.rows
        for export in export_monthly(tables_of(), str(tmp_path), as_of="2024-03-01")
    ] == [0] * 4
    (part_file,) = (tmp_path / "Bib_Count_202402").glob("*.csv")
    assert part_file.read_text() == "branch_id,branch_name,total\n"


def test_semiannual_export_writes_all_rows(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    checkouts, requests = export_semiannual(
        Tables.from_parquet(spark, folder), str(tmp_path), as_of="2025-06-30"
    )
    assert (checkouts.name, requests.name) == (
        "CircTrxStatistics_202407_202412",
        "ILLRequestStatistics_202407_202412",
    )
    assert_matches_sql(
        checkouts.read(spark).drop("report"),
        get_sql_statements()["checkout_facts"],
        folder,
    )
    assert_matches_sql(
        requests.read(spark).drop("report"),
        get_sql_statements()["ill_request_facts"],
        folder,
    )
    sort_keys = [
        (row["branch_name"], row["patron_code"])
        for row in read_report(tmp_path, checkouts.name)
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == checkouts.rows


def test_log_store_loads_idempotently_and_prunes_month_partitions(
    spark, odd, odd_folder, tmp_path
):
    log_store = EventLogStore(spark, str(tmp_path))
    log_store.load(odd)
    log_store.load(odd)
    served_tables = log_store.serve(odd)
    assert collect_multiset(
        served_tables["transaction_details"].drop(*EVENT_HEADER_COLUMNS)
    ) == collect_multiset(odd["transaction_details"])
    assert set(collect_multiset(log_store.quarantined(), "reason")) == {
        ("no_header",),
        ("no_time",),
        ("no_type",),
    }

    transactions_df = transaction_data(served_tables, period=HALF_YEAR).where(
        "transaction_type_id IS NOT NULL"
    )
    assert collect_multiset(
        log_store.loaded(HALF_YEAR).where("is_detail"), *transactions_df.columns
    ) == collect_multiset(transactions_df)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        partition_filters = re.findall(
            r"PartitionFilters: \[[^\]]*",
            get_physical_plan(transactions_df.select("*")),
        )
    assert len(partition_filters) == 2 and all(
        ">= 202407" in clause and "<= 202412" in clause for clause in partition_filters
    )
    assert_matches_sql(
        checkout_facts(served_tables, period=HALF_YEAR),
        get_sql_statements()["checkout_facts"],
        odd_folder,
    )


@pytest.fixture(scope="module")
def served(spark, odd, tmp_path_factory):
    """Return the edge-case tables, with transaction details read from an event log store."""
    log_store = EventLogStore(spark, str(tmp_path_factory.mktemp("log")))
    log_store.load(odd)
    return log_store.serve(odd)


def test_type_and_time_filters_are_pushed_down_to_details_scan(spark, served):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(
            transaction_data(served, types=[6033], period=HALF_YEAR)
        )
    (scan,) = re.findall(r"FileScan parquet \[[^\]]*num_value.*", plan)
    assert (
        "EqualTo(transaction_type_id,6033)" in scan
        and "LessThan(tran_client_date" in scan
    )


@pytest.mark.parametrize(
    ("name", "given"),
    [
        ("transaction_data", {}),
        ("transaction_data", {"period": HALF_YEAR}),
        ("transaction_lookup", {}),
        ("log_rule_audit", {}),
        ("ill_transactions", {}),
        ("annual_circulation_summary", {"period": HALF_YEAR}),
        ("hold_activity", {"period": HALF_YEAR, "item_branch_attribute": None}),
    ],
)
def test_report_from_log_store_matches_report_from_snapshot(odd, served, name, given):
    expected = collect_multiset(REPORTS[name](odd, **given))
    assert expected and collect_multiset(REPORTS[name](served, **given)) == expected


def test_log_load_fails_on_missing_column(spark, odd, tmp_path):
    odd["transaction_headers"].drop("user_id").write.parquet(
        f"{tmp_path}/in/transaction_headers.parquet"
    )
    with pytest.raises(SchemaError, match="user_id is missing"):
        EventLogStore(spark, f"{tmp_path}/out").load(
            Tables.from_parquet(spark, f"{tmp_path}/in")
        )
    assert not (tmp_path / "out").exists()


def test_merge_bounced_patrons_is_idempotent_and_keeps_existing_members(
    tables_of, tmp_path
):
    # Synthetic contact details.
    tables = tables_of(
        patrons=[
            {
                "patron_id": 1,
                "email_address": "A@example.org",
                "phone_voice1": "555-0100",
                "phone_voice3": "555-0100",
            },
            {"patron_id": 2, "record_set_ids": [9]},
            {"patron_id": 3, "phone_voice2": "5550100", "record_set_ids": [8]},
        ]
    )
    merge_bounced_patrons(tables, str(tmp_path), record_set=9, emails=["a@example.org"])
    for _ in range(2):
        members_df = merge_bounced_patrons(
            tables, str(tmp_path), record_set=9, phones=["555-0100"]
        )
        assert sorted(collect_tuples(members_df)) == [
            (1, True, True, False),
            (2, False, False, True),
        ]


def test_late_arriving_data_updates_closed_month_exactly_once(
    spark, tables_of, tmp_path
):
    loads = {
        "november": [
            header(1, 6001, "2024-11-02"),
            header(2, 6002, "2024-11-03"),
            header(3, 6001, None),
        ],
        "december": [
            header(4, 6001, "2024-11-29"),
            header(5, 6001, "2024-12-01"),
            header(6, 6001, None),
        ],
    }
    for load_name in ("november", "december", "december"):
        headers_df = tables_of(transaction_headers=loads[load_name])[
            "transaction_headers"
        ]
        CheckoutCountStore(spark, str(tmp_path)).merge(load_name, headers_df)
    counts_df = CheckoutCountStore(spark, str(tmp_path)).read()
    assert collect_multiset(counts_df) == {
        ("202411", 3, 2, 1): 1,
        ("202412", 3, 1, 0): 1,
        (None, 3, 2, 1): 1,
    }


def test_patron_sketches_approximate_exact_counts_for_overlapping_periods(
    spark, data_dir, odd_folder, tmp_path
):
    for index, folder in enumerate([str(data_dir / "sf0.1"), odd_folder]):
        sketches = ActivePatronSketches(spark, f"{tmp_path}/{index}")
        for period in (Period.year(2024), None):
            sketches.update(Tables.from_parquet(spark, folder), period)
        exact_counts = {
            (branch, month): patron_count
            for branch, month, patron_count in collect_tuples(
                run_sql(EXACT_BORROWERS_SQL, folder)
            )
        }
        estimates = collect_tuples(sketches.estimates())
        assert len(estimates) == len(exact_counts)
        for grouped_by, branch, month, patron_count in estimates:
            assert grouped_by == ("month" if month else "branch" if branch else "all")
            assert patron_count == pytest.approx(
                exact_counts[branch, month], rel=0.04, abs=2
            )
