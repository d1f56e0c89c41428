"""Test the pairwise ranker on unseen texts and its quantile threshold against sorted values."""

import pytest

from carrel.llm.examples import sample_labelled_examples
from carrel.llm.quality_ranking import (
    BLANK_QUALITY_SCORE,
    estimate_low_quality_fraction,
    fit_ranker,
    preferences_from_labels,
    threshold_by_quantile,
    with_quality_score,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples

LABELS = "doc_id bigint, label int"
PAIRS = "winner_id bigint, loser_id bigint"


def generate_low_quality_text(seed):
    words = generate_words(seed, 60)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:4] * 15)][
        seed % 3
    ]


def test_ranker_trained_on_preferences_separates_unseen_texts(spark):
    high_quality_rows = [(n, generate_prose(n, 30 + n)) for n in range(300)]
    docs = create_documents_df(
        spark,
        [
            *high_quality_rows,
            (300, generate_prose(0, 300_000)),
            *((n, generate_low_quality_text(n)) for n in range(1000, 1100)),
        ],
    )
    train_df = docs.where("doc_id % 1000 < 40").selectExpr(
        "*", "int(doc_id < 1000) AS label"
    )
    preferences_df = preferences_from_labels(train_df)
    pairs = collect_tuples(preferences_df)
    assert 40 <= len(pairs) <= 160 and all(
        winner < 1000 <= loser for winner, loser in pairs
    )

    ranker = fit_ranker(docs, preferences_df)
    scored_df = create_df(
        spark,
        "doc_id bigint, strength double",
        collect_tuples(with_quality_score(docs, ranker).drop("text")),
    )
    low_quality_fraction = estimate_low_quality_fraction(
        scored_df, with_quality_score(train_df, ranker)
    )
    assert low_quality_fraction == pytest.approx(100 / 401, abs=0.002)
    predictions_df = threshold_by_quantile(
        scored_df, low_quality_fraction, pass_mark=0.3
    ).selectExpr("doc_id < 1000", "kept", "score >= 0.3")
    assert collect_multiset(predictions_df) == {
        (True, True, True): 301,
        (False, False, False): 100,
    }


@pytest.mark.parametrize(
    ("share", "weakest_kept"),
    [(0, -5.0), (0.1, 1.0), (0.3, 2.0), (0.5, 3.0), (1, 900.0)],
)
def test_threshold_is_exact_quantile_and_keeps_ties(spark, share, weakest_kept):
    raw_scores = [
        -5.0,
        1.0,
        2.0,
        2.0,
        2.0,
        3.0,
        4.0,
        5.0,
        6.0,
        900.0,
        None,
        BLANK_QUALITY_SCORE,
    ]
    rows = collect_tuples(
        threshold_by_quantile(
            create_df(spark, "strength double", zip(raw_scores)), share
        )
    )
    assert all(
        kept == (score >= 0.5) == ((raw_score or -9) >= weakest_kept)
        for raw_score, score, kept in rows
    )
    assert all(0 <= score <= 1 for _, score, _ in rows)


def test_sampling_caps_examples_and_excludes_invalid_labels(spark):
    docs = create_documents_df(
        spark,
        [(None, "a"), (1, "b"), (2, "c"), (3, None), (4, "e"), (4, "d"), (5, "d")],
    )
    labels_df = create_df(
        spark,
        LABELS,
        [(None, 1), (1, None), (2, 0), (2, 1), (3, 0), (3, 0), (4, 1), (5, 1), (6, 1)],
    )
    assert sorted(
        collect_tuples(
            sample_labelled_examples(docs, labels_df, "label"), "doc_id", "text"
        )
    ) == [(3, ""), (4, "d")]
    large_df = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    assert (
        sample_labelled_examples(large_df, large_df, "1", max_examples=50).count() == 50
    )


def test_handles_nulls_duplicates_empty_input_and_conflicting_columns(spark):
    docs = create_documents_df(spark, [(None, None), (1, " "), (2, "a"), (2, "a")])
    untrained_ranker = fit_ranker(docs, create_df(spark, PAIRS, [(None, 1), (2, 99)]))
    assert collect_multiset(with_quality_score(docs, untrained_ranker), "strength") == {
        (BLANK_QUALITY_SCORE,): 2,
        (0.0,): 2,
    }
    empty_df = with_quality_score(
        create_documents_df(spark, []),
        fit_ranker(docs, preferences_from_labels(create_df(spark, LABELS, []))),
    )
    assert threshold_by_quantile(
        empty_df,
        estimate_low_quality_fraction(empty_df, empty_df.selectExpr("*", "1 AS label")),
    ).isEmpty()
    scored_df = with_quality_score(
        with_conflicting_columns(docs, "margin", "strength"), untrained_ranker
    )
    assert_columns_preserved(threshold_by_quantile(scored_df, 0.5), "score", "kept")
