"""Tests for snapshots, CSV reports, the shared folder and incrementally loaded tables."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from carrel import Tables
from carrel.session import apply_default_config
from carrel.sources import stored, tables
from carrel.sources.csv_files import read_csv, write_csv
from carrel.sources.folders import HadoopPath, materialize, get_shared_folder
from carrel.sources.schemas import SchemaError, conform_to_schema
from carrel.sources.stored import AppendTable, UpsertTable
from carrel.sources.tables import repartition_for_write, overwrite_table
from tests.support import (
    parse_ts,
    collect_multiset,
    create_df,
    collect_tuples,
    get_physical_plan,
    read_report,
    spark_settings,
    values,
)


def create_failing_df(spark):
    return spark.range(10).where("assert_true(id < 9, 'the source broke off') IS NULL")


def test_snapshot_is_validated_against_schema(spark, tmp_path):
    create_df(spark, "key_kind int, extra int", [(1, 1)]).write.parquet(
        f"{tmp_path}/key_lists.parquet"
    )
    with pytest.raises(
        SchemaError, match="key_kind is int, not string; column key_text is missing"
    ):
        Tables.from_parquet(spark, str(tmp_path))["key_lists"]


def test_unknown_table_error_includes_table_name(odd):
    with pytest.raises(KeyError, match="loans"):
        odd["loans"]


def test_tables_load_from_dataframes_and_metastore(spark):
    strings_df = create_df(
        spark, "TRANSACTION_STRING string, transaction_string_id int", [("Title", 1)]
    )
    conformed_df = Tables.from_frames(spark, {"transaction_strings": strings_df})[
        "transaction_strings"
    ]
    conformed_df.createOrReplaceGlobalTempView("transaction_strings")
    assert collect_tuples(
        Tables.from_metastore(spark, "global_temp")["transaction_strings"]
    ) == [(1, "Title")]


def test_conform_to_schema_casts_int_to_boolean_and_timestamp_to_date(spark):
    df = create_df(
        spark, "due timestamp_ntz, flag int", [(parse_ts("2024-03-10 23:59"), 1)]
    )
    assert collect_tuples(conform_to_schema(df, "flag boolean, due date")) == [
        (True, parse_ts("2024-03-10").date())
    ]
    with pytest.raises(SchemaError, match="title"):
        conform_to_schema(df, "title string")


def test_lookup_table_is_broadcast_only_below_size_limit(spark, odd, monkeypatch):
    def get_join_plan():
        return get_physical_plan(
            odd["patrons"].join(odd.for_lookup("organizations"), "organization_id")
        )

    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_join_plan()
        monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 100)
        assert "BroadcastHashJoin" not in get_join_plan()


def test_default_config_preserves_session_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        apply_default_config(session).conf.get("spark.sql.autoBroadcastJoinThreshold")
        == "-1"
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = ["a,b", 'say "hi"', "two\nlines", "cr\ronly", "cr\r\nlf", " edge ", " "]
    texts += ["#1", "back\\", "null", "é\U0001f4da"]
    timestamp = parse_ts("2024-03-10 02:30:00.000001")
    price = Decimal("1234.1250")
    schema = "text string, time timestamp_ntz, price decimal(19,4)"
    rows = [(text, timestamp, price) for text in texts] + [(None, None, None)]
    assert (
        write_csv(
            create_df(spark, schema, [*rows, ("", None, None)]), str(tmp_path), "report"
        )
        == len(rows) + 1
    )
    assert collect_multiset(
        read_csv(spark, str(tmp_path), "report", schema)
    ) == collect_multiset(create_df(spark, schema, [*rows, rows[-1]]))
    written_rows = read_report(tmp_path, "report")
    assert [row["text"] for row in written_rows] == [*texts, "", ""]
    assert written_rows[0] == {
        "text": "a,b",
        "time": "2024-03-10 02:30:00.000001",
        "price": "1234.1250",
    }


@pytest.mark.parametrize("name", ["", ".", "..", "a/.."])
def test_write_csv_rejects_names_resolving_to_enclosing_folder(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain name"):
        write_csv(spark.range(1), f"{tmp_path}/reports", name)


def test_overwrite_drops_old_partitions_but_keeps_data_on_source_failure(
    spark, tmp_path
):
    path = f"{tmp_path}/table"

    def overwrite_with(ids_df):
        overwrite_table(
            repartition_for_write(ids_df.selectExpr("id", "id AS part"), ["part"]),
            path,
            ["part"],
        )

    with spark_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for start_id in (0, 5):
            overwrite_with(spark.range(start_id, start_id + 2))
    with pytest.raises(Exception, match="broke off"):
        overwrite_with(create_failing_df(spark))
    assert values(spark.read.parquet(path), "id") == [5, 6]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def open_totals_table(spark, folder):
    return UpsertTable(
        spark, str(folder), "id bigint, total bigint", ["id"], {"total": "sum(total)"}
    )


def test_upsert_is_idempotent_per_batch(spark, tmp_path):
    assert open_totals_table(spark, tmp_path).read().isEmpty()
    batches = {
        "first": [(1, 5), (None, 1)],
        "2024/12.b:x": [(1, 1), (1, 1), (None, 1), (2, 7)],
    }
    for batch_id in [*batches, *batches]:
        open_totals_table(spark, tmp_path).add(
            batch_id, create_df(spark, "id int, total int", batches[batch_id])
        )
    assert collect_multiset(open_totals_table(spark, tmp_path).read()) == {
        (1, 7): 1,
        (None, 2): 1,
        (2, 7): 1,
    }


def test_failed_load_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    batch_df = spark.range(2).selectExpr("id", "1 AS total")
    open_totals_table(spark, tmp_path).add("first", batch_df)
    with pytest.raises(Exception, match="broke off"):
        open_totals_table(spark, tmp_path).add(
            "second", create_failing_df(spark).selectExpr("id", "1 AS total")
        )
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(HadoopPath, "create_empty", Mock(side_effect=OSError))
        open_totals_table(spark, tmp_path).add("second", batch_df)
    assert values(open_totals_table(spark, tmp_path).read(), "total") == [1, 1]
    open_totals_table(spark, tmp_path).add("second", batch_df)
    assert values(open_totals_table(spark, tmp_path).read(), "total") == [2, 2]


def test_small_batches_are_compacted_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "SMALL_FOLDER_BYTES", 0)
    table = open_totals_table(spark, tmp_path)
    table.add("history", spark.range(50_000).selectExpr("id", "1 AS total"))
    (history_part,) = table.parts
    for day in range(8):
        table.add(f"day {day}", spark.range(1).selectExpr("id", "1 AS total"))
    assert table.parts[0] == history_part and len(table.parts) <= 4
    reopened_table = open_totals_table(spark, tmp_path)
    assert reopened_table.parts == table.parts
    assert collect_tuples(
        reopened_table.read().selectExpr("count(*) AS ids", "max(total) AS most")
    ) == [(50_000, 9)]


def test_reader_is_isolated_from_later_loads(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.add("first", spark.range(2))
    before_df, (part_path,) = table.read(), table.parts
    table.add("second", spark.range(1))
    assert Path(part_path).exists()
    assert (values(before_df, "id"), values(table.read(), "id")) == ([0, 1], [0, 0, 1])
