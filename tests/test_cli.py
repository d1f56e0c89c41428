"""Tests for running reports by name and for the CLI."""

import json

import pytest

from carrel import REPORTS, Period, run_report
from carrel.cli import main
from carrel.jobs.checkout_counts import CheckoutCountStore
from carrel.operators.marc import MarcPredicate
from carrel.plans.lending import ill_request_facts
from carrel.reports.catalogue import BibFilter
from carrel.reports.items import ItemFilter
from carrel.sources.folders import HadoopPath, get_shared_folder
from tests.support import (
    collect_multiset,
    read_report,
    spark_settings,
    values,
    write_to_database,
)


@pytest.fixture
def command(spark, odd_folder, tmp_path):
    """Return a function that runs a CLI command on the edge-case snapshot, writes to tmp_path and returns the exit code."""
    return lambda *args: main([*args, "--input", odd_folder, "--output", str(tmp_path)])


@pytest.mark.parametrize(
    ("name", "texts", "parameters"),
    [
        ("shelf_list", {"shelves": "2,13", "branch": "none"}, {"shelves": [2, 13]}),
        (
            "staff_logins",
            {"period": "12/01/2024..2025-01-01"},
            {"period": Period("2024-12-01", "2025-01-01")},
        ),
        ("shelf_usage_counts", {"scoped": "False"}, {"scoped": False}),
        (
            "records_by_key",
            {"kind": "bib_id", "keys": "3,x,004"},
            {"kind": "bib_id", "keys": [3, 4]},
        ),
        (
            "bib_selections",
            {
                "selections": json.dumps(
                    {"new": {"created": "2024", "marc": {"tag": 852}}}
                )
            },
            {
                "selections": {
                    "new": BibFilter(created=Period.year(2024), marc=MarcPredicate(852))
                }
            },
        ),
        (
            "item_selections",
            {
                "selections": json.dumps(
                    {"j": {"call_numbers": ["j%"], "exclude": {"collection_id": [3]}}}
                )
            },
            {
                "selections": {
                    "j": ItemFilter(call_numbers=["j%"], exclude={"collection_id": [3]})
                }
            },
        ),
    ],
)
def test_string_parameters_are_parsed_by_type(odd, name, texts, parameters):
    expected = collect_multiset(REPORTS[name](odd, **parameters))
    assert expected and collect_multiset(run_report(name, odd, **texts)) == expected


@pytest.mark.parametrize(
    ("name", "texts", "message"),
    [
        ("nothing", {}, "no report"),
        ("patron_circulation", {}, "missing .*period"),
        ("patron_circulation", {"period": "2024", "colour": "red"}, "colour"),
        ("patron_circulation", {"period": "2024-02-01..2024-01-01"}, "after its end"),
        ("patron_circulation", {"period": "2024", "branches": "3;5"}, "branch ids"),
        ("shelf_list", {"shelves": "2,x"}, "parameter shelves"),
        ("shelf_usage_counts", {"scoped": "maybe"}, "neither true nor false"),
        ("bib_selections", {"selections": '{"a": {"colour": 1}}'}, "colour"),
        ("bib_selections", {"selections": "[1]"}, "names with values"),
    ],
)
def test_run_report_rejects_invalid_arguments(odd, name, texts, message):
    with pytest.raises(ValueError, match=message):
        run_report(name, odd, **texts)


def test_list_prints_reports_and_predefined_runs(capsys):
    assert main(["list"]) == main(["list", "--runs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert (
        "patron_circulation period [branches]" in lines and "semiannual_export" in lines
    )


def test_report_prints_to_stdout_without_output_folder(spark, odd_folder, capsys):
    assert main(["report", "top_patrons", "n=3", "--input", odd_folder]) == 0
    assert "lifetime_circ_count" in capsys.readouterr().out


def test_report_reads_keys_from_file(command, tmp_path):
    (tmp_path / "keys.txt").write_text("3\n0004\nnonsense\n")
    assert (
        command(
            "report", "records_by_key", "kind=item_id", f"keys=@{tmp_path}/keys.txt"
        )
        == 0
    )
    assert sorted(
        row["record_id"] for row in read_report(tmp_path, "records_by_key")
    ) == ["3", "4"]


def test_sql_command_joins_view_to_table(command, odd, tmp_path):
    query = "SELECT bib_id FROM bib_item_counts JOIN Bibs USING (bib_id) WHERE item_count = :copies AND NOT ill_flag"
    assert command("sql", query, "copies=0", "--name", "unheld") == 0
    bib_ids = sorted(int(row["bib_id"]) for row in read_report(tmp_path, "unheld"))
    assert bib_ids and bib_ids == values(REPORTS["bibs_without_items"](odd), "bib_id")
    assert command("sql", "SELECT * FROM loans") == command("sql", "SELECT * FROM") == 2


def test_predefined_run_limits_rows_in_test_mode(command, tmp_path):
    assert command("run", "marc_fields", "--test-mode") == 0
    assert len(read_report(tmp_path, "marc_fields")) == 10


def test_multiple_predefined_runs_with_as_of_date(command, tmp_path):
    assert (
        command("run", "checkout_facts", "hold_routing", "--as-of", "2024-08-01") == 0
    )
    months = {row["event_time"][:7] for row in read_report(tmp_path, "checkout_facts")}
    assert (min(months), max(months)) == ("2024-01", "2024-06")
    assert read_report(tmp_path, "hold_routing")


def test_predefined_runs_default_to_today_and_can_read_log_store(
    spark, command, odd_folder, tmp_path
):
    assert command("run", "patrons_registered_last_month") == 0
    assert not read_report(tmp_path, "patrons_registered_last_month")
    run_args = (
        "run",
        "ill_request_facts",
        "--as-of",
        "2025-01-15",
        "--log",
        str(tmp_path),
    )
    assert command(*run_args) == 1
    assert command("load-log") == command(*run_args) == 0
    assert (
        len(read_report(tmp_path, "ill_request_facts"))
        == ill_request_facts(spark, odd_folder).count()
        > 0
    )


def test_report_applies_column_order_and_heading_options(command, tmp_path):
    report_args = ("report", "shelf_usage_counts", "--columns", "item_count,grouped_by")
    assert (
        command(
            *report_args,
            "--order=-item_count",
            "--heading",
            "item_count=Copies, in all.",
        )
        == 0
    )
    assert (
        command(*report_args, "--heading", "colour=Red")
        == command(*report_args, "--order", "colour")
        == 2
    )
    rows = read_report(tmp_path, "shelf_usage_counts")
    counts = [int(row["Copies, in all."]) for row in rows]
    assert list(rows[0]) == ["Copies, in all.", "grouped_by"] and counts == sorted(
        counts, reverse=True
    )
    assert (
        command(
            "semiannual-export",
            "--as-of",
            "2025-01-15",
            "--heading",
            "branch_name=Branch",
        )
        == 0
    )
    assert "Branch" in read_report(tmp_path, "CircTrxStatistics_202407_202412")[0]


def test_commands_clean_up_intermediate_tables(spark, command):
    shared_folder = HadoopPath(spark, get_shared_folder(spark))
    names_before = shared_folder.names()
    assert (
        command("report", "courier_times")
        == command("purge")
        == command("contribute", "--statuses", "1")
        == 0
    )
    assert shared_folder.names() == names_before


def test_exit_codes(command, tmp_path):
    assert command("report", "staff_logins", "period=2025-01-01..2024-01-01") == 2
    assert main(["report", "shelf_list", "--input", f"{tmp_path}/absent"]) == 2
    assert (
        main(
            [
                "monthly-export",
                "--input",
                f"{tmp_path}/absent",
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_periodic_jobs_write_reports(command, tmp_path):
    assert (
        command(
            "monthly-export", "--as-of", "2024-08-01", "--exclude-branches", "5", "8"
        )
        == 0
    )
    assert "Twin" in {
        row["branch_name"] for row in read_report(tmp_path, "Item_Count_202407")
    }
    assert "Twin" not in {
        row["branch_name"]
        for row in read_report(tmp_path, "ShelfLocation_Count_202407")
    }
    assert command("load-log") == 0
    assert read_report(tmp_path, "transaction_log_summary")
    assert (
        command(
            "semiannual-export",
            "--as-of",
            "2024-08-01",
            "--log",
            str(tmp_path),
            "--test-mode",
        )
        == 0
    )
    assert len(read_report(tmp_path, "CircTrxStatistics_202401_202406")) == 10


def test_stateful_jobs_write_tables(spark, command, tmp_path):
    assert command("bounces", "--record-set", "900") == 0
    assert command("checkout-counts", "--load", "all") == 0
    assert command("active-patrons", "--period", "2024") == 0
    assert command("feed", "daily-event-counts") == 0
    assert not CheckoutCountStore(spark, str(tmp_path)).read().isEmpty()
    assert read_report(tmp_path, "active_patrons")
    assert {"record_set_900", "daily_event_counts"} <= {
        path.name for path in tmp_path.iterdir()
    }


def test_extract_reads_jdbc_connection_from_spark_conf(spark, odd, tmp_path):
    url = "jdbc:derby:memory:settings;create=true"
    write_to_database(odd["notices"], url, "queue")
    with spark_settings(
        spark, {"spark.carrel.database.url": url, "spark.carrel.table.notices": "queue"}
    ):
        assert (
            main(["extract", "notices", "--slices", "3", "--output", str(tmp_path)])
            == 0
        )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/notices.parquet")
    ) == collect_multiset(odd["notices"])
