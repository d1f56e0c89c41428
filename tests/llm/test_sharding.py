"""Tests that k-d tree shards are balanced, contiguously numbered and colocate similar rows."""

import random
from collections import Counter, defaultdict

import pytest

from carrel.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import collect_multiset, create_df, collect_tuples

CATALOGUE_SCHEMA = (
    "doc_id bigint, source string, age double, bytes bigint, family bigint"
)


def get_shard_sizes(sharded_rows):
    """Return the size of each shard in bytes, after asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in collect_tuples(sharded_rows, "shard", "slot", "bytes"):
        slots_by_shard[shard].append(slot)
        sizes[shard] += max(size or 1, 1)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_shards_are_balanced_with_skewed_source_and_group(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "a", "b", None]),
            rng.random(),
            rng.randint(1, 100),
            n // 4 if n % 3 else -1,
        )
        for n in range(9000)
    ]
    catalogue_df = create_df(spark, CATALOGUE_SCHEMA, rows)
    sharded_table = assign_shards(
        catalogue_df,
        size="bytes",
        dimensions=["source", "age"],
        shards=7,
        group="family",
    ).toArrow()
    sizes = get_shard_sizes(sharded_table)
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) <= 1.01 * min(sizes.values())
    assert collect_multiset(sharded_table, *catalogue_df.columns) == Counter(rows)
    shards_per_family = Counter(
        family for family, _ in collect_multiset(sharded_table, "family", "shard")
    )
    assert [
        family for family, num_shards in shards_per_family.items() if num_shards > 1
    ] == [-1]


def test_splits_grid_into_quadrants_of_target_size(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 20 AS x", "id div 20 AS y", "10 AS bytes"
    )
    sharded_df = assign_shards(
        grid_df, size="bytes", dimensions=["x", "y"], target_bytes=1000
    )
    quadrants = collect_multiset(
        sharded_df.selectExpr("shard", "x div 10 AS x", "y div 10 AS y")
    )
    assert quadrants == {(0, 0, 0): 100, (1, 0, 1): 100, (2, 1, 0): 100, (3, 1, 1): 100}


def test_splits_at_byte_weighted_median(spark):
    rows = [
        (n, "a", float(n), size, None) for n, size in enumerate([90, 10, 20, 30, 50])
    ]
    sharded_df = assign_shards(
        create_df(spark, CATALOGUE_SCHEMA, rows),
        size="bytes",
        dimensions=["age"],
        shards=2,
    )
    assert sorted(collect_tuples(sharded_df, "doc_id", "shard")) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_distributes_null_and_duplicate_rows_evenly(spark):
    rows = [(None,) * 5] * 2000 + [
        (1, "a", float("inf"), -5, 1),
        (2, "a", float("nan"), 0, 1),
    ]
    sharded_df = assign_shards(
        create_df(spark, CATALOGUE_SCHEMA, rows),
        size="bytes",
        dimensions=["age", "source"],
        shards=2,
    )
    sizes = get_shard_sizes(sharded_df)
    assert sizes.total() == len(rows) and min(sizes.values()) > 980


def test_handles_empty_input_single_row_conflicting_columns_and_write_round_trip(
    spark, tmp_path
):
    assert assign_shards(
        create_df(spark, CATALOGUE_SCHEMA, []),
        size="bytes",
        dimensions=["age"],
        shards=3,
    ).isEmpty()
    docs_df = with_conflicting_columns(
        create_df(spark, CATALOGUE_SCHEMA, [(1, "a", 1.0, 1 << 40, 1)]),
        "weight",
        "key",
        "shard",
        "tie",
    )
    sharded_df = assign_shards(docs_df, size="bytes", dimensions=["age"], shards=3)
    assert_columns_preserved(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    ) == collect_multiset(sharded_df, "doc_id", "shard")


@pytest.mark.parametrize(
    "settings", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}]
)
def test_requires_exactly_one_positive_shard_count_or_target_size(spark, settings):
    with pytest.raises(ValueError):
        assign_shards(
            create_df(spark, CATALOGUE_SCHEMA, []),
            size="bytes",
            dimensions=["age"],
            **settings
        )
