"""Tests that streaming feed output is independent of arrival order, batch boundaries and restarts."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from carrel.plans import get_sql_statements
from carrel.sources.folders import HadoopPath
from carrel.sources.schemas import SchemaError
from carrel.sources.tables import get_table_path
from carrel.streaming import feeds
from carrel.streaming.runner import TriggerConfig
from tests.odd_snapshot import generate_edge_case_tables
from tests.support import assert_matches_sql, header, collect_tuples, write_rows

STREAM_SOURCE_TABLES = {
    "checkout_items": ["transaction_headers", "transaction_details"],
    "daily_event_counts": ["transaction_headers"],
    "hold_status": ["transaction_headers"],
    "overdue_notices": ["notices"],
}
NUM_BATCHES = 4


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_out_of_order_input_and_restarts_do_not_affect_output(
    spark, odd_folder, tmp_path, monkeypatch, name
):
    source_dir = tmp_path / "in"
    rows_by_table = generate_edge_case_tables()
    shutil.copytree(
        odd_folder,
        source_dir,
        ignore=lambda *_: [f"{table}.parquet" for table in STREAM_SOURCE_TABLES[name]],
    )
    for table in STREAM_SOURCE_TABLES[name]:
        random.Random(7).shuffle(rows_by_table[table])

    def write_batch(batch_index, file_times=None):
        for table in STREAM_SOURCE_TABLES[name]:
            path = f"{get_table_path(source_dir, table)}/{batch_index}.parquet"
            write_rows(path, table, rows_by_table[table][batch_index::NUM_BATCHES])
            os.utime(path, file_times)

    def run_feed():
        return getattr(feeds, f"feed_{name}")(
            spark, str(source_dir), f"{tmp_path}/out", TriggerConfig(max_files=1)
        )

    def run_feed_with_failure(after_marker):
        def inject_failure(path, create_marker=HadoopPath.create_empty):
            if after_marker:
                create_marker(path)
            raise OSError("the power failed")

        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="power failed"
        ):
            patcher.setattr(HadoopPath, "create_empty", inject_failure)
            run_feed()

    write_batch(0)
    write_batch(1)
    run_feed_with_failure(after_marker=False)
    run_feed()
    write_batch(2)
    run_feed_with_failure(after_marker=True)
    write_batch(3, file_times=(86_400, 86_400))
    run_feed()
    assert_matches_sql(run_feed(), get_sql_statements()[f"stream_{name}"], odd_folder)


def test_long_running_feed_picks_up_new_files(spark, tmp_path):
    def write_event_file(transaction_id):
        write_rows(
            tmp_path / "staged", "transaction_headers", [header(transaction_id, 6001)]
        )
        os.renames(
            tmp_path / "staged",
            f"{tmp_path}/in/transaction_headers.parquet/{transaction_id}.parquet",
        )

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (
            tmp_path / f"daily_event_counts/_progress/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    write_event_file(1)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            feeds.feed_daily_event_counts,
            spark,
            f"{tmp_path}/in",
            str(tmp_path),
            TriggerConfig("1 second"),
        )
        try:
            wait_for_commit(batch_id=0)
            write_event_file(2)
            wait_for_commit(batch_id=1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(future.result(), "events") == [(2,)]


def test_feed_fails_on_missing_column(spark, odd, tmp_path):
    odd["transaction_headers"].drop("transaction_date").write.parquet(
        f"{tmp_path}/transaction_headers.parquet"
    )
    with pytest.raises(SchemaError, match="transaction_date is missing"):
        feeds.feed_daily_event_counts(spark, str(tmp_path), f"{tmp_path}/out")
