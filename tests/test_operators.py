"""Tests for the join, graph, sequence and quantile operators against brute-force reference results."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise, zip_longest

import pytest

from carrel.operators import joins
from carrel.operators.branches import parse_branches
from carrel.operators.graphs import (
    connected_components,
    link_by_shared_value,
    shortest_paths,
)
from carrel.operators.joins import skew_join, near
from carrel.operators.keys import match_ids, match_text
from carrel.operators.quantiles import exact_quantiles
from carrel.operators.sequences import compute_milestones, with_next_value
from carrel.operators.shaping import explode_selections, top_n
from tests.support import (
    parse_ts,
    collect_multiset,
    create_df,
    collect_tuples,
    get_physical_plan,
    values,
)


def compute_shortest_distances(edges):
    """Return the minimum hop count for each reachable (start, node) pair, using breadth-first search."""
    adjacency, distances = defaultdict(set), {}
    for source, target in edges:
        if None not in (source, target):
            adjacency[source].add(target)
    for start in list(adjacency):
        frontier, hops = {start}, 0
        while frontier:
            distances |= {(start, node): hops for node in frontier}
            frontier = {
                neighbor
                for node in frontier
                for neighbor in adjacency[node]
                if (start, neighbor) not in distances
            }
            hops += 1
    return distances


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["number"], ["number", "text"]])
def test_skew_join_matches_regular_join(spark, how, keys):
    left_df = create_df(
        spark,
        "number bigint, text string",
        [(1, "a"), (1, "a"), (1, None), (2, "b"), (None, "a"), (4, "a")],
    )
    lookup_rows = [(1, "a", 7), (1, None, 8), (2, "a", 9), (None, "a", 0)]
    lookup_df = create_df(
        spark, "number int, text string, label int", lookup_rows
    ).select(*keys, "label")
    expected_df = left_df.join(lookup_df, keys, how)
    assert collect_multiset(
        skew_join(left_df, lookup_df, keys, how), *expected_df.columns
    ) == collect_multiset(expected_df)


def test_near_does_not_widen_id_range_for_outliers(spark):
    ids_df = create_df(spark, "id bigint", zip([1, None, -1, *range(65_500, 65_600)]))
    filtered_df = spark.range(-10, 70_000).transform(near(ids_df, "id"))
    assert values(filtered_df, "id") == [-1, 0, 1, *range(65_500, 65_600)]
    assert "Broadcast" not in get_physical_plan(filtered_df)


def test_near_broadcasts_sparse_ids_only_within_threshold(spark, monkeypatch):
    ids_df = spark.range(600, 1000, 10)
    assert values(near(ids_df, "id")(spark.range(2000)), "id") == list(
        range(600, 1000, 10)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 39)
    assert values(near(ids_df, "id")(spark.range(2000)), "id") == list(range(600, 991))


def test_near_returns_no_rows_for_empty_ids(spark):
    assert near(spark.range(0), "id")(spark.range(5)).isEmpty()


def test_shortest_paths(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(35)]
    edges += [*pairwise(range(100, 118)), (117, 100), (1, 1), (None, 2), (2, None)]
    expected = Counter(
        (*pair, hops)
        for pair, hops in compute_shortest_distances(edges).items()
        if hops
    )
    assert (
        collect_multiset(
            shortest_paths(create_df(spark, "source bigint, target bigint", edges))
        )
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2500, node) for node in range(2000, 2200)),
        *(rng.sample(range(120), 2) for _ in range(70)),
    ]
    min_reachable = {}
    for start, node in compute_shortest_distances(
        [*edges, *(edge[::-1] for edge in edges)]
    ):
        min_reachable[start] = min(min_reachable.get(start, node), node)
    degenerate_edges = [(5000, 5000), (None, 5001), *edges[:5]]
    components_df = connected_components(
        create_df(spark, "source bigint, target bigint", edges + degenerate_edges)
    )
    assert collect_multiset(components_df) == Counter(min_reachable.items())


def test_link_by_shared_value_emits_one_edge_per_row(spark):
    df = create_df(
        spark,
        "bib bigint, isbn string",
        [(3, "a"), (2, "a"), (4, "a"), (5, "b"), (5, "b"), (6, None)],
    )
    assert collect_multiset(link_by_shared_value(df, "bib", "isbn")) == {
        (2, 2): 1,
        (3, 2): 1,
        (4, 2): 1,
    }


def test_exact_quantiles(spark):
    rng = random.Random(5)
    groups = {
        None: [rng.randrange(-(10**7), 10**7) for _ in range(501)],
        1: [rng.choice([0, 65_535, 65_536, 2**40]) for _ in range(100)],
        2: [7],
        3: list(range(10)),
    }
    quantiles = {
        "lowest": Fraction(0),
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "highest": Fraction(1),
    }
    rows = [
        (group, wait) for group, waits in groups.items() for wait in [*waits, None]
    ] + [(4, None)]
    assert collect_multiset(
        exact_quantiles(
            create_df(spark, "branch bigint, wait bigint", rows),
            "branch",
            "wait",
            quantiles,
        )
    ) == Counter(
        (
            group,
            *(
                sorted(waits)[max(1, math.ceil(quantile * len(waits))) - 1]
                for quantile in quantiles.values()
            ),
        )
        for group, waits in groups.items()
    )


def test_with_next_value_crosses_block_boundaries(spark):
    rng = random.Random(6)
    steps_by_key = {
        key: sorted(rng.sample(range(400), size))
        for key, size in enumerate([1, 2, 30, 300])
    }
    df = create_df(
        spark,
        "desk int, step int",
        [(key, step) for key, steps in steps_by_key.items() for step in steps],
    )
    result_df = with_next_value(
        df,
        keys=["desk"],
        order=["step"],
        block="step div 10",
        value="step",
        name="after",
    )
    assert collect_multiset(result_df) == Counter(
        (key, *pair)
        for key, steps in steps_by_key.items()
        for pair in zip_longest(steps, steps[1:])
    )


def test_compute_milestones_enforces_event_order(spark):
    def to_timestamp(day):
        return day and parse_ts(f"2024-01-{day:02d}")

    events = [
        (1, 20, 1),
        (1, 10, 2),
        (1, 10, 6),
        (1, 30, 3),
        (1, 20, 4),
        (1, 30, 4),
        (2, 10, 1),
        (2, 30, 2),
    ]
    events += [(3, 20, 1), (3, 10, None), (None, 10, 1)]
    rows = [(key, event_type, to_timestamp(day)) for key, event_type, day in events]
    events_df = create_df(
        spark, "loan bigint, transaction_type_id bigint, event_time timestamp_ntz", rows
    )
    milestones_df = compute_milestones(
        events_df, "loan", {"asked": 10, "came": 20, "went": 30}, events="count(*)"
    )
    assert collect_multiset(
        milestones_df, "loan", "asked", "came", "went", "events"
    ) == {
        (1, to_timestamp(2), to_timestamp(4), to_timestamp(4), 6): 1,
        (2, to_timestamp(1), None, None, 2): 1,
    }


def test_key_matching_accepts_python_lists(spark):
    df = create_df(
        spark,
        "id bigint, barcode string",
        [(1, "Ab "), (2, " ab"), (3, ""), (4, None), (5, "o'c")],
    )
    assert values(match_ids(df, "id", [1, 1, " 03", "x", None]), "id") == [1, 3]
    assert values(match_text(df, "barcode", ["aB", "AB", " ", "O'C"]), "id") == [1, 5]
    assert match_ids(df, "id", []).isEmpty()
    with pytest.raises(TypeError):
        match_text(df, "barcode", "ab")


def test_explode_selections_emits_one_row_per_matching_predicate(spark):
    exploded_df = explode_selections(
        spark.range(4),
        {"even": "id % 2 = 0", "it's small": "id < 2", "unknown": "id = NULL"},
    )
    assert sorted(collect_tuples(exploded_df)) == [
        (0, "even"),
        (0, "it's small"),
        (1, "it's small"),
        (2, "even"),
    ]


def test_rejects_empty_selections_and_negative_limit(spark):
    with pytest.raises(ValueError):
        explode_selections(spark.range(1), {})
    with pytest.raises(ValueError):
        top_n(spark.range(1), -1, "id")


def test_parse_branches():
    assert [
        parse_branches(value) for value in (None, "0", [0], "3, 5", [0, 3], [])
    ] == [None] * 3 + [[3, 5], [0, 3], []]


@pytest.mark.parametrize("text", ["", "3,", "3;5", "-1", "3) OR (1=1"])
def test_parse_branches_rejects_malformed_input(text):
    with pytest.raises(ValueError, match="branch ids"):
        parse_branches(text)
