"""Tests for pivoting attribute rows into columns, checked against a brute-force Cartesian product."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, product

import pytest

from carrel.codes import Attribute
from carrel.operators.attribute_counts import count_attributes
from carrel.operators.events import select_events
from carrel.periods import Period
from carrel.reports.holds import get_hold_history
from tests.support import collect_multiset, details, header


def compute_expected_combinations(headers, detail_rows, required, optional, distinct):
    values_by_key = defaultdict(list)
    for row in detail_rows:
        values_by_key[row["transaction_id"], row["transaction_subtype_id"]].append(
            row["num_value"]
        )
    expected = Counter()
    for transaction_id in (header_row["transaction_id"] for header_row in headers):
        value_lists = [
            values_by_key[transaction_id, subtype] for subtype in required.values()
        ]
        value_lists += [
            values_by_key[transaction_id, subtype] or [None]
            for subtype in optional.values()
        ]
        expected.update(
            (transaction_id, *combination) for combination in product(*value_lists)
        )
    return Counter(set(expected)) if distinct else expected


def test_pivot_handles_missing_null_and_duplicate_attributes(tables_of):
    tables = tables_of(
        transaction_headers=[
            header(1, 6001, "2023-07-01"),
            header(2, 6001, "2023-12-31 23:59:59.500"),
            *(
                header(transaction_id, 6001, "2023-08-01")
                for transaction_id in (3, 4, 5)
            ),
            header(6, 6001, "2024-01-01"),
            header(7, 6005, "2023-08-01"),
        ],
        transaction_details=[
            *details(1, (7, 1), (38, 100), (296, 5)),
            *details(2, (7, 2), (38, 101)),
            *details(3, (7, 1)),
            *details(4, (7, 1), (38, None)),
            *details(5, (7, 1), (7, 1), (38, 100), (38, 102)),
            *(
                row
                for transaction_id in (6, 7, 8, None)
                for row in details(transaction_id, (7, 1), (38, 100))
            ),
        ],
    )
    events = select_events(tables, [6001], Period("2023-07-01", "2024-01-01")).keeping()
    assert collect_multiset(events.widen({"code": 7, "item": 38}, {"shelf": 296})) == {
        (1, 1, 100, 5): 1,
        (2, 2, 101, None): 1,
        (4, 1, None, None): 1,
        (5, 1, 100, None): 2,
        (5, 1, 102, None): 2,
    }


@pytest.mark.parametrize("distinct", [False, True])
def test_pivot_preserves_all_small_multisets_of_edge_values(tables_of, distinct):
    edge_values = [None, 0, -1, 5, -(2**63), 2**63 - 1]
    multisets = [
        values
        for size in range(6)
        for values in combinations_with_replacement(edge_values, size)
    ]
    headers = [header(transaction_id, 6001) for transaction_id in range(len(multisets))]
    rows = [
        row
        for transaction_id, values in enumerate(multisets)
        for row in details(transaction_id, *product([38], values))
    ]
    events = select_events(
        tables_of(transaction_headers=headers, transaction_details=rows), None
    ).keeping()
    pivoted_df = events.widen({}, {"item": 38}, distinct=distinct)
    assert collect_multiset(pivoted_df) == compute_expected_combinations(
        headers, rows, {}, {"item": 38}, distinct
    )


@pytest.mark.parametrize(
    ("required", "optional", "distinct"),
    [
        ({"a": 1, "b": 2}, {"c": 3}, False),
        ({"a": 1}, {"b": 2, "c": 3}, True),
        ({}, {"a": 1, "b": 2}, False),
        ({"a": 1, "the same again": 1}, {}, False),
        ({}, {}, False),
    ],
)
def test_pivot_matches_one_join_per_attribute(tables_of, required, optional, distinct):
    rng = random.Random(2)
    headers = [header(transaction_id, 6001) for transaction_id in range(80)]
    ids = [None, *range(90)]
    subtypes = [1, 2, 3, None]
    num_values = [1, 2, 7, None]
    rows = [
        row
        for _ in range(450)
        for row in details(
            rng.choice(ids), (rng.choice(subtypes), rng.choice(num_values))
        )
    ]
    events = select_events(
        tables_of(transaction_headers=headers, transaction_details=rows), [6001]
    ).keeping()
    pivoted_df = events.widen(required, optional, distinct=distinct)
    assert pivoted_df.columns == ["transaction_id", *required, *optional]
    assert collect_multiset(pivoted_df) == compute_expected_combinations(
        headers, rows, required, optional, distinct
    )


def test_bucket_collision_does_not_merge_overflow_events(tables_of, monkeypatch):
    monkeypatch.setattr(
        "carrel.operators.events._BUCKET", "pmod(transaction_id, 1) AS _bucket"
    )
    headers = [header(transaction_id, 6001) for transaction_id in range(3)]
    rows = (
        details(0, *product([1], range(9)))
        + details(1, *product([2, 3], range(5)))
        + details(2, (1, 7))
    )
    events = select_events(
        tables_of(transaction_headers=headers, transaction_details=rows), None
    ).keeping()
    optional = {"a": 1, "b": 2, "c": 3}
    assert collect_multiset(
        events.widen({}, optional)
    ) == compute_expected_combinations(headers, rows, {}, optional, False)


def test_pivot_preserves_all_rows_of_bulk_change_event(tables_of):
    rows = details(1, (7, 4), *product([38], range(30_000))) + details(
        2, (7, 5), (38, 9)
    )
    tables = tables_of(
        transaction_headers=[header(1, 3090), header(2, 3090)], transaction_details=rows
    )
    pivoted_df = (
        select_events(tables, [3090]).keeping().widen({"code": 7}, {"item": 38})
    )
    assert collect_multiset(pivoted_df) == Counter(
        [(2, 5, 9), *((1, 4, item) for item in range(30_000))]
    )


def test_single_attribute_lookups(tables_of):
    rows = details(1, (6, 9), (6, 9), (6, 4), (6, None), (7, 2)) + details(3, (6, 1))
    tables = tables_of(
        transaction_headers=[header(1, 6001), header(2, 6001)], transaction_details=rows
    )
    events = select_events(tables, [6001]).keeping()
    assert collect_multiset(events.with_attribute("patron", 6)) == {
        (1, 9): 2,
        (1, 4): 1,
        (1, None): 1,
    }
    assert collect_multiset(events.with_attribute("patron", 6, distinct=True)) == {
        (1, 9): 1,
        (1, 4): 1,
        (1, None): 1,
    }
    assert collect_multiset(events.with_lowest({"patron": 6})) == {
        (1, 4): 1,
        (2, None): 1,
    }
    assert collect_multiset(
        events.with_values(6, [9]).with_lowest({"patron": 6, "code": 7})
    ) == {(1, 9, 2): 1, (2, None, None): 1}


def test_event_with_many_holds_and_patrons_yields_one_row_per_hold(tables_of):
    rows = details(1, *product([233, 6], range(2000)), (233, 0), (233, None))
    tables = tables_of(
        transaction_headers=[header(1, 6006), header(2, 6006)], transaction_details=rows
    )
    assert collect_multiset(
        get_hold_history(tables, patron=6), "hold_id", "patron"
    ) == {(hold, 0): 1 for hold in range(2000)}


def test_count_attributes_handles_common_and_uncommon_subtypes(tables_of):
    rng = random.Random(8)
    subtypes = [
        None,
        -4,
        0,
        1,
        999,
        2**40,
        *Attribute.OF_CHECKOUTS,
        *Attribute.OF_REQUESTS,
    ]
    entries = [
        (rng.randrange(12), rng.choice(subtypes), rng.choice([1, 2, None]))
        for _ in range(400)
    ]
    rows = [
        row
        for event_id, subtype, value in entries
        for row in details(event_id, (subtype, value))
    ]
    tables = tables_of(
        transaction_headers=[header(event_id, 6001) for event_id in range(10)],
        transaction_details=rows,
    )
    values_by_key = defaultdict(list)
    for event_id, subtype, value in entries:
        if event_id < 10 and subtype is not None:
            values_by_key[event_id, subtype].append(value)
    expected = Counter(
        (*key, len(values), len(set(values) - {None}) > 1)
        for key, values in values_by_key.items()
    )
    assert (
        collect_multiset(count_attributes(select_events(tables, None).keeping()))
        == expected
    )


def test_pivot_rejects_column_name_collision(odd):
    with pytest.raises(ValueError, match="names of their own"):
        select_events(odd, None).widen({"Branch_ID": 123})
