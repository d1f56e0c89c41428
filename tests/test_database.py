"""Tests for JDBC table extraction, using a Derby database embedded in the Spark JVM."""

import pytest
from carrel.sources.database import Database
from tests.support import collect_multiset, create_df, write_to_database

JDBC_URL = "jdbc:derby:memory:library;create=true"


@pytest.fixture(scope="module")
def library(odd):
    write_to_database(odd["transaction_headers"], JDBC_URL, "event_log")
    return Database(JDBC_URL, table_names={"transaction_headers": "event_log"})


def test_from_settings_parses_connection_and_table_names():
    # Dummy password used only in this test.
    database = Database.from_settings(
        {
            "spark.carrel.database.url": JDBC_URL,
            "spark.carrel.database.password": "not-a-secret",
            "spark.carrel.table.bibs": "catalogue",
            "spark.master": "yarn",
        }
    )
    assert database == Database(
        JDBC_URL, {"password": "not-a-secret"}, {"bibs": "catalogue"}
    )
    assert "not-a-secret" not in repr(database)
    with pytest.raises(ValueError, match="spark.carrel.database.url"):
        Database.from_settings({})


def test_partitions_are_balanced_despite_gaps_nulls_and_extreme_ids(spark):
    ids = [
        None,
        None,
        -(2**63),
        -7,
        *range(1000),
        *range(2**40, 2**40 + 1000),
        2**63 - 1,
    ]
    source_df = create_df(spark, "id bigint", zip(ids))
    source_df.write.jdbc(JDBC_URL, "gappy")
    result_df = Database(JDBC_URL).read(spark, "gappy", ["id"], slices=5)
    assert collect_multiset(result_df) == collect_multiset(source_df)
    partition_sizes = collect_multiset(
        result_df.selectExpr("spark_partition_id()")
    ).values()
    assert len(partition_sizes) == 5 and max(partition_sizes) < 1.25 * len(ids) / 5


def test_skewed_key_is_split_across_partitions(spark):
    skewed_rows = [(50, 38, item) for item in range(2000)] + [
        (50, None, 7),
        (50, 38, None),
        (50, 4, None),
        (50, 99, -1),
    ]
    other_rows = [
        (event, subtype, 5) for event in [None, *range(500)] for subtype in (6, 38)
    ]
    source_df = create_df(
        spark, "event bigint, subtype bigint, number bigint", skewed_rows + other_rows
    )
    source_df.write.jdbc(JDBC_URL, "bulky")
    result_df = Database(JDBC_URL).read(spark, "bulky", source_df.columns, slices=6)
    assert collect_multiset(result_df) == collect_multiset(source_df)
    assert (
        max(collect_multiset(result_df.selectExpr("spark_partition_id()")).values())
        < 1.25 * len(skewed_rows + other_rows) / 6
    )


def test_null_and_string_keys_are_split_across_partitions(spark):
    null_key_df = create_df(
        spark,
        "event bigint, number bigint",
        [(None, n) for n in range(900)] + [(1, None), (None, None)],
    )
    string_rows = [("barcode", str(n * 37)) for n in range(900)] + [
        ("email", ""),
        ("email", None),
        (None, "é "),
    ]
    for name, source_df in {
        "orphans": null_key_df,
        "pasted": create_df(spark, "kind string, text string", string_rows),
    }.items():
        source_df.write.jdbc(JDBC_URL, name)
        result_df = Database(JDBC_URL).read(spark, name, source_df.columns, slices=3)
        assert collect_multiset(result_df) == collect_multiset(source_df)
        assert (
            max(collect_multiset(result_df.selectExpr("spark_partition_id()")).values())
            < 400
        )


@pytest.mark.parametrize("ids", [[], [None], [4, 4, 4], [1, 2]])
def test_reads_table_with_fewer_keys_than_partitions(spark, ids):
    source_df = create_df(spark, "id bigint", zip(ids))
    source_df.write.jdbc(JDBC_URL, "few", mode="overwrite")
    assert collect_multiset(
        Database(JDBC_URL).read(spark, "few", ["id"], slices=8)
    ) == collect_multiset(source_df)
