"""Test line-level cleaning on handcrafted texts and check its metrics against a reference implementation."""

import random
from collections import Counter

from carrel.llm.line_rules import LineRules, apply_line_rules
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_multiset, collect_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FAILED_LINE_COLUMNS = (
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#<",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n ",
        "a",
        "a a",
        "a a a",
        "a a a a",
        generate_prose(1, 100_000) + " " + generate_prose(1, 1000),
    ]
    rows = [*enumerate(texts), (None, "x"), (0, texts[0])]
    result_df = apply_line_rules(create_documents_df(spark, rows))
    assert collect_multiset(result_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert (len(texts) - 1,) in collect_tuples(result_df.where("kept").select("doc_id"))


def test_each_rule_removes_matching_lines(spark):
    navigation = [
        "Home | News | About us",
        "Shop > Garden > Tools.",
        "« Previous page",
        "Page 2 of 9",
    ]
    boilerplate = ["© 2024 Somebody. All rights reserved.", "This site uses cookies."]
    punctuation = ["a heading without an end", "Buy!!! Now!!! $$$ Cheap.***"]
    valid_lines = [
        generate_prose(1),
        "",
        "Yes.",
        "Il dit « oui » puis « non » enfin.",
        "It ended. and trailed off",
    ]
    valid_lines.append(generate_prose(2) + " So much for the privacy policy.")
    text = "\n".join(
        [*navigation, *valid_lines[:3], *boilerplate, *valid_lines[3:], *punctuation]
    )
    result_df = apply_line_rules(create_documents_df(spark, [(1, text)]))
    assert collect_tuples(result_df, "clean_text", *FAILED_LINE_COLUMNS, "kept") == [
        ("\n".join(valid_lines), 4, 2, 2, True)
    ]


def test_rejects_document_exceeding_max_loss(spark):
    valid_text = generate_prose(3)
    rows = [
        (extra_chars, valid_text + "\n" + "x" * (len(valid_text) + extra_chars))
        for extra_chars in (-1, 0, 1)
    ]
    result_df = apply_line_rules(
        create_documents_df(spark, rows), LineRules(max_loss=0.5)
    )
    actual = sorted(collect_tuples(result_df, "doc_id", "base_failed", "kept"))
    assert actual == [(-1, False, True), (0, False, True), (1, False, False)]


def test_handles_blank_text_empty_input_and_conflicting_columns(spark):
    blank_df = apply_line_rules(
        create_documents_df(spark, [(1, None), (2, "")]),
        LineRules(notices=(), controls=()),
    )
    assert collect_multiset(blank_df, "clean_text", "lost_share", "kept") == {
        ("", 0.0, False): 2
    }
    assert apply_line_rules(create_documents_df(spark, [])).isEmpty()
    assert_columns_preserved(
        apply_line_rules(
            with_conflicting_columns(
                create_documents_df(spark, [(1, "a")]), "lines", "line"
            )
        ),
        "kept",
    )
