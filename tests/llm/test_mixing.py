"""Test the domain classifier on unseen texts and the fitted sampling rates against a NumPy gradient descent."""

import random

import numpy as np
import pytest

from carrel.llm.domains import fit_domain_model, with_posteriors
from carrel.llm.mixing import fit_sampling_rates, resample, with_sampling_rates
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples

SCORED_SCHEMA = "doc_id bigint, n_tokens bigint, posterior map<string, double>"
VOCABULARIES = {"law": generate_words(1, 50), "sport": generate_words(2, 50)}


def generate_domain_text(domain, seed, count=40):
    return " ".join(random.Random(seed).choices(VOCABULARIES[domain], k=count))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_domain_text(domain, seed), domain)
        for domain in VOCABULARIES
        for seed in range(30)
    ] + [(None, None)]
    return fit_domain_model(
        create_df(spark, "text string, label string", examples),
        ["law", "sport", "unseen"],
    )


def test_posteriors_reflect_domain_vocabulary(spark, model):
    texts = [
        generate_domain_text("law", 99),
        generate_domain_text("sport", 99, 200_000),
        generate_domain_text("law", 98, 500)
        + " "
        + generate_domain_text("sport", 98, 500),
    ]
    scored_df = with_posteriors(
        create_documents_df(spark, list(enumerate([*texts, None, ""]))), model
    ).orderBy("doc_id")
    law, sport, mixed, null, empty = collect_tuples(
        scored_df.selectExpr("n_tokens", "posterior['law'] AS law")
    )
    assert (law, sport, null, empty) == ((40, 1.0), (200_000, 0.0), (0, 0.5), (0, 0.5))
    assert 0.01 < mixed[1] < 0.99


def test_rates_match_reference_gradient_descent_and_meet_targets(spark):
    rng = np.random.default_rng(9)
    token_counts = rng.integers(1, 500, 3000)
    posteriors = rng.dirichlet([0.5, 0.2, 0.1], 3000)
    rows = [
        (n, int(token_counts[n]), dict(zip("abc", posteriors[n].tolist())))
        for n in range(3000)
    ]
    scored_df = create_df(spark, SCORED_SCHEMA, rows)
    weights = np.array([0.25, 0.35, 0.4])
    mixture = fit_sampling_rates(
        scored_df, dict(zip("abc", weights.tolist())), max_rate=4, tolerance=2e-4
    )

    expected_rates = np.ones(3000)
    target_tokens = weights * token_counts.sum()
    for _ in mixture.steps:
        expected_rates = np.clip(
            expected_rates
            + posteriors
            @ (
                (target_tokens - expected_rates * token_counts @ posteriors)
                / (token_counts @ posteriors)
            ),
            0,
            4,
        )
    actual_rates, copies = np.array(
        collect_tuples(
            with_sampling_rates(scored_df, mixture).orderBy("doc_id"), "rate", "copies"
        )
    ).T
    assert actual_rates == pytest.approx(expected_rates, abs=1e-6)
    assert (actual_rates.min(), actual_rates.max()) == (0, 4)
    assert actual_rates * token_counts @ posteriors == pytest.approx(
        target_tokens, rel=0.02
    )
    assert copies * token_counts @ posteriors == pytest.approx(target_tokens, rel=0.05)


def test_infeasible_targets_are_capped_and_logged(spark, caplog):
    scored_df = create_df(
        spark, SCORED_SCHEMA, [(1, 900, {"a": 1.0}), (2, 100, {"b": 1.0})]
    )
    mixture = fit_sampling_rates(scored_df, {"a": 1, "b": 1, "absent": 8}, max_rate=2)
    assert mixture.target == {"a": 500, "b": 500, "absent": 0}
    assert mixture.expected == pytest.approx({"a": 500, "b": 200, "absent": 0})
    assert caplog.messages == ["domain b gets 200 tokens where 500 were wanted"]
    assert collect_multiset(
        resample(with_sampling_rates(scored_df, mixture)).where("doc_id = 2"), "copy"
    ) == {(0,): 1, (1,): 1}


@pytest.mark.parametrize(
    ("scarce", "expected"), [(400, {"a": 392, "b": 392}), (10, {"a": 250, "b": 10})]
)
def test_scarcest_domain_limits_mixture_size_down_to_minimum(spark, scarce, expected):
    scored_df = create_df(
        spark, SCORED_SCHEMA, [(1, 1000 - scarce, {"a": 1.0}), (2, scarce, {"b": 1.0})]
    )
    mixture = fit_sampling_rates(
        scored_df, {"a": 1, "b": 1, "absent": 1}, token_share=0.5, grow=True, max_rate=1
    )
    assert mixture.expected == pytest.approx(expected | {"absent": 0})


def test_handles_nulls_duplicates_empty_input_and_conflicting_columns(spark, model):
    edge_case_df = create_df(
        spark,
        SCORED_SCHEMA,
        [(None, None, None), (1, 5, {}), (2, 5, {"a": 1.0}), (2, 5, {"a": 1.0})],
    )
    assert collect_multiset(
        with_sampling_rates(
            edge_case_df, fit_sampling_rates(edge_case_df, {"a": 1}, token_share=2)
        ),
        "rate",
        "copies",
    ) == {(2.0, 2): 4}
    untrained_model = fit_domain_model(
        create_df(spark, "text string, label string", []), ["law"]
    )
    empty_df = with_posteriors(create_documents_df(spark, []), untrained_model)
    assert with_sampling_rates(
        empty_df, fit_sampling_rates(empty_df, {"law": 1})
    ).isEmpty()
    assert collect_tuples(
        with_posteriors(create_documents_df(spark, [(1, "a")]), untrained_model),
        "posterior",
    ) == [([],)]
    scored_df = with_posteriors(
        with_conflicting_columns(
            create_documents_df(spark, [(1, "a")]), "shares", "rate", "scores"
        ),
        model,
    )
    assert_columns_preserved(
        with_sampling_rates(
            scored_df,
            fit_sampling_rates(scored_df, {"law": 1, "sport": 1}, tolerance=0.1),
        )
    )


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": float("nan")}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        fit_sampling_rates(create_df(spark, SCORED_SCHEMA, []), weights)
