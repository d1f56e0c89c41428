"""Tests for the shared SQL expression helpers, evaluated in Spark."""

import random
from datetime import date
from decimal import Decimal
from fnmatch import fnmatchcase
from itertools import product

import pytest

from carrel.functions import dates, identifier, literal, text
from carrel.functions.filters import all_of, is_in, any_of, in_period, equal_to, not_in
from carrel.functions.patterns import matches_pattern
from carrel.periods import Period
from tests.support import parse_ts, create_df, collect_tuples


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each input value, bound to column ``x``."""

    def evaluate_expression(expression, data_type, inputs):
        df = create_df(
            spark, f"x {data_type}", [(value,) for value in inputs]
        ).selectExpr(f"{expression} AS result")
        return [result for (result,) in collect_tuples(df)]

    return evaluate_expression


def test_literals_round_trip(spark):
    # Synthetic SQL injection payloads that try to escape a string literal.
    injection_strings = [
        "' OR '1' = '1",
        "\\' OR TRUE --",
        "${spark.master}",
        "\\u0041 \\% \\",
        "a\nb /* \0 \U0001f4da",
    ]
    edge_values = [
        None,
        True,
        -(2**63),
        2**63 - 1,
        1e-7,
        "",
        date(1500, 2, 28),
        parse_ts("2024-03-10 02:30:00.000001"),
    ]
    constants = injection_strings + edge_values
    df = spark.range(1).selectExpr(
        *(f"{literal(value)} AS c{n}" for n, value in enumerate(constants))
    )
    assert collect_tuples(df) == [tuple(constants)]


def test_literal_rejects_non_scalar_value():
    with pytest.raises(TypeError):
        literal([1])


def test_identifier_escapes_backticks(spark):
    name = "a` + `b"
    assert spark.range(1).selectExpr(f"1 AS {identifier(name)}").columns == [name]


@pytest.mark.parametrize(
    ("condition", "kept"),
    [
        (equal_to("x", None), [1, 2, None]),
        (equal_to("x", 2), [2]),
        (is_in("x", None), [1, 2, None]),
        (is_in("x", []), []),
        (is_in("x", range(2)), [1]),
        (not_in("x", []), [1, 2, None]),
        (not_in("x", [1]), [2]),
        (all_of(), [1, 2, None]),
        (any_of(), []),
        (all_of("x = 1 OR x = 2", "x > 1"), [2]),
        (f"NOT {any_of('x = 1', 'x = 3')}", [2]),
    ],
)
def test_filters(evaluate, condition, kept):
    codes = [1, 2, None]
    assert [
        code
        for code, is_match in zip(codes, evaluate(condition, "bigint", codes))
        if is_match
    ] == kept


def test_is_in_rejects_bare_string():
    with pytest.raises(TypeError):
        is_in("x", "12")


def test_in_period_is_start_inclusive_and_end_exclusive(evaluate):
    timestamps = map(
        parse_ts,
        [
            "2023-12-31 23:59:59.999999",
            "2024-01-01",
            "2024-12-31 23:59:59.999999",
            "2025-01-01",
        ],
    )
    assert evaluate(in_period("x", Period.year(2024)), "timestamp_ntz", timestamps) == [
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.us_day_text, ["03/10/2024", "12/31/2024"]),
        (dates.iso_day_text, ["2024-03-10", "2024-12-31"]),
        (dates.iso_second_text, ["2024-03-10 02:30:00", "2024-12-31 23:59:59"]),
        (dates.month_label, ["202403", "202412"]),
        (dates.half_year_label, ["202401_202406", "202407_202412"]),
    ],
)
def test_timestamp_formatting_ignores_session_time_zone(evaluate, function, expected):
    timestamps = [
        parse_ts("2024-03-10 02:30"),
        parse_ts("2024-12-31 23:59:59.999"),
        None,
    ]
    assert evaluate(function("x"), "timestamp_ntz", timestamps) == [*expected, None]


def test_seconds_between_counts_whole_seconds_across_dst_transition(evaluate):
    elapsed_expr = dates.seconds_between(
        dates.timestamp_literal("2024-03-10 01:00:00.600"), "x"
    )
    assert evaluate(
        elapsed_expr, "timestamp_ntz", [parse_ts("2024-03-10 03:00:00.500")]
    ) == [7199]


def test_text_functions_ignore_only_case_and_trailing_spaces(evaluate):
    strings = ["ÅSA ", " åsa", "åsa\t", "  ", None]
    assert evaluate(text.text_equals("x", "Åsa  "), "string", strings) == [
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(text.text_length("x"), "string", strings) == [3, 4, 4, 0, None]
    assert evaluate(text.has_text("x"), "string", strings) == [
        True,
        True,
        True,
        False,
        None,
    ]


def test_truncate_text_counts_code_points(evaluate):
    assert evaluate(text.truncate_text("x", 2), "string", ["\U0001f4da" * 3]) == [
        "\U0001f4da" * 2
    ]


def test_labels_handle_nulls(evaluate):
    assert evaluate(text.code_label("x", "NULL", " - "), "bigint", [7, None]) == [
        "7 - ",
        " - ",
    ]
    assert evaluate(text.agency_label("x", "NULL"), "string", ["ab", None]) == [
        "ab-*Not Supplied*",
        None,
    ]


def test_format_currency(evaluate):
    amounts = [
        *map(Decimal, ["1234.125", "-1", "-0.004", "-0.005", "999999999999999.9999"]),
        None,
    ]
    expected = [
        "$1,234.13",
        "($1.00)",
        "$0.00",
        "($0.01)",
        "$1,000,000,000,000,000.00",
        None,
    ]
    assert evaluate(text.format_currency("x"), "decimal(19,4)", amounts) == expected


def test_to_record_id_parses_only_valid_ids(evaluate):
    valid = {" 007 ": 7, str(2**63 - 1): 2**63 - 1}
    invalid = [str(2**63), "+1", "-1", "1.0", "1\n", "1 1", "", None]
    assert evaluate(text.to_record_id("x"), "string", [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_matches_pattern_agrees_with_fnmatch(spark):
    like_to_glob = {
        "%": "*",
        "_": "?",
        "[a-b]": "[a-b]",
        "[^a]": "[!a]",
        "[%]": "%",
        "A": "a",
        ".": ".",
        "\\": "\\",
    }
    rng = random.Random(0)
    patterns = [rng.choices(list(like_to_glob), k=rng.randint(0, 4)) for _ in range(80)]
    strings = [
        "".join(chars)
        for size in range(4)
        for chars in product("aB.%\\\n", repeat=size)
    ]
    predicates = ", ".join(
        matches_pattern("x", "".join(pattern)) for pattern in patterns
    )
    for value, matches in collect_tuples(
        create_df(spark, "x string", zip(strings)).selectExpr(
            "x", f"array({predicates}) AS found"
        )
    ):
        assert matches == [
            fnmatchcase(value.lower(), "".join(map(like_to_glob.get, pattern)))
            for pattern in patterns
        ]


def test_matches_pattern_avoids_catastrophic_backtracking(evaluate):
    assert evaluate(
        matches_pattern("x", "%a" * 12 + "%b"),
        "string",
        ["a" * 20_000, "a" * 20_000 + "B"],
    ) == [False, True]


def test_matches_pattern_rejects_reversed_character_range():
    with pytest.raises(ValueError, match="backwards"):
        matches_pattern("x", "[6-3]")
