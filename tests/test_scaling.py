"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from carrel.operators import events
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate, sort_with_tiebreaker
from carrel.reports import audit, catalogue, circulation, items, usage
from carrel.sources.folders import HadoopPath, get_shared_folder
from tests.support import (
    YEAR,
    collect_multiset,
    details,
    header,
    get_physical_plan,
    spark_settings,
    values,
)

# Lower the thresholds so that a few megabytes are planned like terabytes under the default config.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one bib_id, with the large-table config applied."""
    with spark_settings(spark, LARGE_TABLE_CONFIG):
        copies_df = spark.range(90_000, numPartitions=16)
        yield copies_df.selectExpr(
            "if(id % 3 = 0, 1, id) AS bib_id", "xxhash64(id) AS mark"
        )


def get_max_partition_fraction(df):
    partition_sizes = collect_multiset(
        df.selectExpr("*", "spark_partition_id() AS task"), "task"
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_unlike_plain_join(skewed, how):
    counts_df = aggregate(skewed, "bib_id", copies="count(*)")
    assert get_max_partition_fraction(skewed.join(counts_df, "bib_id", how)) > 0.33
    assert get_max_partition_fraction(skew_join(skewed, counts_df, "bib_id", how)) < 0.1


def test_skew_join_splits_hot_key_before_grouping_by_join_key(spark, skewed):
    bibs_df = spark.range(90_000).toDF("bib_id")
    aggregated_df = aggregate(
        skew_join(skewed, bibs_df, "bib_id"), "bib_id", highest="max(mark)"
    )
    aggregated_df.toArrow()
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_sort_with_tiebreaker_spreads_duplicate_rows_across_partitions(spark, skewed):
    copies_df = skewed.select("bib_id")
    # This few duplicate rows compress to almost nothing, so AQE would coalesce their partitions again.
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert get_max_partition_fraction(copies_df.orderBy("bib_id")) > 0.33
        assert (
            get_max_partition_fraction(sort_with_tiebreaker(copies_df, "bib_id")) < 0.1
        )


def test_widen_spreads_skewed_event_across_partitions(spark):
    headers_df = spark.range(3).toDF("transaction_id")
    details_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id < 6, id div 2, 1) AS transaction_id",
        "if(id < 6 AND id % 2 = 0, 7, 38) AS transaction_subtype_id",
        "xxhash64(id) AS num_value",
    )
    # AQE only detects that one side is small enough to broadcast after shuffling the other.
    aqe_broadcast_config = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "16k"}
    with spark_settings(
        spark,
        LARGE_TABLE_CONFIG
        | aqe_broadcast_config
        | {"spark.sql.files.maxPartitionBytes": "64k"},
    ):
        assert (
            get_max_partition_fraction(
                events.Events(headers_df, details_df).widen(
                    {"item_id": 38, "patron_code_id": 7}
                )
            )
            < 0.1
        )


def test_widen_scans_details_once_and_stays_under_jit_limit(tables_of, capsys):
    attributes = {f"attribute_{subtype}": subtype for subtype in range(6)}
    detail_rows = details(1, *((subtype, 5) for subtype in attributes.values()))
    tables = tables_of(
        transaction_headers=[header(1, 6001)], transaction_details=detail_rows
    )
    wide_df = (
        circulation.get_checkout_events(tables, YEAR)
        .keeping("event_time")
        .widen(attributes, distinct=True)
    )
    assert wide_df.toArrow().num_rows == 1
    plan = get_physical_plan(wide_df)
    assert len(re.findall(r"FileScan parquet \[[^\]]*num_value", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_bit_xor" in plan and "ObjectHashAggregate" not in plan
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    wide_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_widen_reuses_aggregation_across_both_plan_branches(spark, odd):
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(circulation.local_checkouts(odd, period=YEAR))
    assert len([line for line in plan.splitlines() if "partial_bit_xor" in line]) == 1


def test_building_transaction_log_report_writes_no_files(spark, odd):
    shared_folder = HadoopPath(spark, get_shared_folder(spark))
    names_before = shared_folder.names()
    circulation.checkout_facts(odd, period=YEAR)
    usage.top_titles(odd, period=YEAR)
    assert shared_folder.names() == names_before


def test_single_library_branch_filter_prunes_details(tables_of):
    header_rows = [
        header(transaction_id, 6001, organization_id=transaction_id % 10)
        for transaction_id in range(100)
    ]
    detail_rows = [
        row for transaction_id in range(100) for row in details(transaction_id, (6, 1))
    ]
    tables = tables_of(transaction_headers=header_rows, transaction_details=detail_rows)
    assert values(
        circulation.get_checkout_events(tables, YEAR, [3]).details, "transaction_id"
    ) == list(range(3, 100, 10))


def test_title_column_is_not_shuffled_with_checkout_rows(spark, odd, capsys):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        usage.circulation_by_item(odd, period=YEAR).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert any("title#" in columns for columns in shuffle_inputs)
    assert not [
        columns
        for columns in shuffle_inputs
        if "title#" in columns and "transaction_id#" in columns
    ]


@pytest.mark.parametrize(
    ("report", "given", "pushed", "unread"),
    [
        (items.shelf_list, {"shelves": [2, 8]}, "In(shelf_location_id", "price"),
        (
            audit.staff_logins,
            {"period": YEAR},
            "LessThan(transaction_date",
            "tran_client_date",
        ),
        (
            catalogue.repeated_headings,
            {"pattern": "a%"},
            "EqualTo(tag_number,655)",
            "browse_title",
        ),
        (
            circulation.patron_circulation,
            {"period": YEAR},
            "LessThanOrEqual(transaction_id",
            "user_id",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, odd, report, given, pushed, unread
):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        scans = "\n".join(
            re.findall(r"PushedFilters: .*", get_physical_plan(report(odd, **given)))
        )
    assert pushed in scans and unread not in scans
