"""Tests that incremental extracts, loads and feeds count each row exactly once and clean up obsolete files."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from carrel.jobs.checkout_counts import CheckoutCountStore
from carrel.jobs.log_load import EventLogStore
from carrel.operators.events import select_events
from carrel.reports import holds, interlibrary
from carrel.sources.database import TimeRange
from carrel.sources.folders import materialize, scratch_space
from carrel.sources.stored import AppendTable
from carrel.sources.tables import overwrite_table, get_table_path
from carrel.streaming import feeds
from tests.support import (
    YEAR,
    parse_ts,
    collect_multiset,
    details,
    header,
    collect_tuples,
    spark_settings,
    values,
)

JDBC_URL = "jdbc:derby:memory:nightly;create=true"
NOVEMBER = TimeRange(None, parse_ts("2024-12-01"))
DECEMBER = TimeRange(parse_ts("2024-12-01"), parse_ts("2025-01-01"))

LATE_UPLOAD = header(3, 6001, "2024-11-30", transaction_date=parse_ts("2024-12-01"))
HEADERS = [header(1, 6001, "2024-11-30"), header(2, None, None), LATE_UPLOAD]
DETAILS = details(1, (38, 7), (38, 7)) + details(3, (38, 8)) + details(9, (38, 9))


def test_later_snapshot_adds_new_events_and_releases_their_quarantined_rows(
    spark, tables_of, tmp_path
):
    log_store = EventLogStore(spark, str(tmp_path))
    for headers in (HEADERS[:2], HEADERS):
        log_store.load(
            tables_of(transaction_headers=headers, transaction_details=DETAILS)
        )
        assert values(log_store.table("transaction_details"), "num_value") == [
            7,
            7,
            8,
            9,
        ]
    assert collect_multiset(log_store.loaded(), "transaction_id", "load_number") == {
        (1, 1): 2,
        (3, 2): 1,
    }


def test_file_count_per_month_does_not_grow_with_shuffle_partitions(
    spark, tables_of, tmp_path
):
    tables = tables_of(
        transaction_headers=[
            header(transaction_id, 6001) for transaction_id in range(500)
        ]
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, shuffle_conf):
        EventLogStore(spark, str(tmp_path)).load(tables)
    assert 0 < len(list(tmp_path.glob("**/destination=loaded/*/*.parquet"))) <= 4


def test_log_store_filters_details_to_selected_events_without_broadcast(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr("carrel.operators.joins.MAX_BROADCAST_IDS", 0)
    log_store = EventLogStore(spark, str(tmp_path))
    log_store.load(odd)
    served_tables = log_store.serve(odd)
    for types, branches in (
        ([6033], None),
        ([6005, 6009, 6013, 6058], None),
        ([6001], [3]),
    ):
        events = select_events(served_tables, types, YEAR, branches)
        assert (
            set()
            < set(collect_multiset(events.details, "transaction_id"))
            <= set(collect_multiset(events.headers, "transaction_id"))
        )
    for report in (interlibrary.ill_request_facts, holds.hold_actions):
        assert collect_multiset(report(served_tables, period=YEAR)) == collect_multiset(
            report(odd, period=YEAR)
        )


def test_feed_fails_when_source_table_is_overwritten(spark, tables_of, tmp_path):
    headers_df = tables_of(transaction_headers=HEADERS)["transaction_headers"]
    folder = str(tmp_path)
    overwrite_table(headers_df, get_table_path(folder, "transaction_headers"))
    assert (
        sum(values(feeds.feed_daily_event_counts(spark, folder, folder), "events")) == 3
    )
    overwrite_table(headers_df, get_table_path(folder, "transaction_headers"))
    with pytest.raises(StreamingQueryException, match="was replaced"):
        feeds.feed_daily_event_counts(spark, folder, folder)


def test_checkouts_are_deduplicated_across_loads(spark, tables_of, tmp_path):
    count_store = CheckoutCountStore(spark, str(tmp_path))
    for load_name, headers in {"first": HEADERS[:1], "everything": HEADERS}.items():
        count_store.merge(
            load_name, tables_of(transaction_headers=headers)["transaction_headers"]
        )
    assert collect_tuples(count_store.read()) == [("202411", 3, 2, 1)]


def test_scratch_space_deletes_its_intermediate_tables_on_exit(spark):
    outer_df = materialize(spark.range(1))
    with pytest.raises(ZeroDivisionError), scratch_space():
        scratch_files = [
            Path(uri.removeprefix("file:"))
            for uri in materialize(spark.range(1)).inputFiles()
        ]
        assert scratch_files and all(map(Path.exists, scratch_files))
        raise ZeroDivisionError
    assert not any(map(Path.exists, scratch_files)) and outer_df.count() == 1


def test_writer_deletes_own_superseded_parts_and_lists_remaining_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("carrel.sources.stored.GRACE_LOADS", 1)
    AppendTable(spark, str(tmp_path), "id bigint").add("earlier run", spark.range(1))
    table = AppendTable(spark, str(tmp_path), "id bigint")
    parts = list(table.parts)
    for load_name in "abc":
        table.add(load_name, spark.range(1))
        parts += table.parts
    assert [Path(part).exists() for part in parts] == [True, False, True, True]
    assert table.superseded() == [parts[0], parts[2]] and table.read().count() == 4
