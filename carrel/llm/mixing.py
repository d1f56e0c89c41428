"""Resampling a corpus to target domain weights when documents have soft domain assignments. Pure Spark SQL.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` is expected to add ``r * t * p[d]`` tokens to
domain ``d``. The rates minimise the squared errors against the domain targets, each divided by the domain's
available tokens. They are fitted by projected gradient descent: Spark sums the expected tokens, then every rate
moves against the gradient and is clipped to its bounds. Taking the gradient per token makes 1 a safe step size.

Rates are not stored between steps. They are recomputed from the document's posterior and the previous steps (one
number per domain each), so a step is a single aggregation and no state is lost if an executor fails.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carrel.functions import Sql, literal
from carrel.llm.columns import array_literal, restore_columns, stash_columns
from carrel.operators.shaping import aggregate
from carrel.sources.folders import materialize

log = logging.getLogger(__name__)

# Log a warning when a domain deviates from its target by more than this fraction of the token budget.
_DEVIATION_THRESHOLD = 0.01

# Leave headroom: some of a domain's tokens are in other domains' documents and get downsampled with them.
_USABLE_SHARE = 0.98


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates: the initial rate, the gradient steps, and the resulting token counts per domain."""

    start: float
    max_rate: float
    steps: list[list[float]]
    available: dict[str, float]
    target: dict[str, float]
    expected: dict[str, float]


def fit_sampling_rates(
    scored_df: DataFrame,
    weights: Mapping[str, float],
    *,
    token_share: float = 1.0,
    grow: bool = False,
    max_rate: float = 4.0,
    tolerance: float = 1e-5,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` for rows with ``n_tokens`` and a ``posterior`` map.

    The token budget is ``token_share`` times the corpus's tokens, split according to ``weights``. The weight of a
    domain with no documents is redistributed proportionally. Targets that are infeasible within the bounds get a
    least-squares fit and a warning; compare ``expected`` with ``target``. The fit converges when no domain changes
    by more than ``tolerance`` of the budget in one step. Rows with null token counts or posteriors are ignored.

    With ``grow``, ``token_share`` is a minimum: the mixture is made as large as its scarcest domain allows.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("weights must be finite, not negative and not all zero")
    if token_share <= 0 or max_rate <= 0:
        raise ValueError("token_share and max_rate must be positive")
    domains = list(weights)
    # Documents with the same posterior always have the same rate, so aggregate them into one row.
    memberships = scored_df.where("n_tokens > 0").selectExpr(
        f"{_posterior_array(domains)} AS shares", "n_tokens"
    )
    tokens_by_posterior = materialize(
        aggregate(memberships, "shares", tokens="sum(n_tokens)")
    )

    available = _compute_expected_tokens(tokens_by_posterior, "1D", len(domains))
    effective_weights = [
        weight if tokens else 0 for weight, tokens in zip(weights.values(), available)
    ]
    if grow:
        token_share = max(
            token_share,
            _USABLE_SHARE
            * max_rate
            * _max_feasible_share(available, effective_weights),
        )
    initial_rate = float(min(token_share, max_rate))
    budget = token_share * sum(available)
    targets = [
        budget * weight / (sum(effective_weights) or 1) for weight in effective_weights
    ]

    steps, expected = [], [initial_rate * tokens for tokens in available]
    for _ in range(max_steps):
        steps.append(
            [
                (target - curr) / tokens if tokens else 0
                for target, curr, tokens in zip(targets, expected, available)
            ]
        )
        previous, expected = expected, _compute_expected_tokens(
            tokens_by_posterior,
            _sampling_rate_expr(initial_rate, steps, max_rate),
            len(domains),
        )
        if (
            max(abs(curr - prev) for curr, prev in zip(expected, previous))
            <= tolerance * budget
        ):
            break
    else:
        log.warning("the mixture was still moving after %d steps", max_steps)
    for domain, target, achieved in zip(domains, targets, expected):
        if abs(achieved - target) > _DEVIATION_THRESHOLD * budget:
            log.warning(
                "domain %s gets %.0f tokens where %.0f were wanted",
                domain,
                achieved,
                target,
            )
    return Mixture(
        initial_rate,
        max_rate,
        steps,
        *(dict(zip(domains, totals)) for totals in (available, targets, expected)),
    )


def with_sampling_rates(
    scored_df: DataFrame, mixture: Mixture, *, seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``rate`` and ``copies``, the rate stochastically rounded to an integer.

    The random draw is a hash of the seed, id and token count, so it is the same across task retries and duplicate
    rows. A row with a null or empty posterior keeps the initial rate. Output columns overwrite input columns of the
    same name.
    """
    draw = f"pmod(xxhash64({literal(seed)}, doc_id, n_tokens), {1 << 53}) / {1 << 53}"
    df = stash_columns(
        scored_df, shares=_posterior_array(list(mixture.target)), draw=draw
    )
    df = df.selectExpr(
        "*",
        f"{_sampling_rate_expr(mixture.start, mixture.steps, mixture.max_rate)} AS rate",
    )
    return restore_columns(
        df,
        scored_df,
        "rate",
        copies="int(floor(rate)) + int(draw < rate - floor(rate))",
    )


def resample(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index. Null ``copies`` is treated as zero."""
    exploded_df = stash_columns(df, copies="copies").selectExpr(
        "*", "posexplode(array_repeat(0, copies)) AS (copy, unused)"
    )
    return restore_columns(exploded_df, df, "copy")


def _max_feasible_share(available: Sequence[float], weights: Sequence[float]) -> float:
    """Return the fraction of all tokens that can be sampled at these weights before a domain is exhausted."""
    budgets = [
        tokens * sum(weights) / weight
        for tokens, weight in zip(available, weights)
        if weight
    ]
    return min(budgets) / sum(available) if budgets else 0.0


def _posterior_array(domains: Sequence[str]) -> Sql:
    return f"array({', '.join(f'coalesce(double(posterior[{literal(domain)}]), 0D)' for domain in domains)})"


def _sampling_rate_expr(
    initial_rate: float, steps: Sequence[Sequence[float]], max_rate: float
) -> Sql:
    """Return a SQL expression that applies the gradient steps, clipping the rate to its bounds after each."""
    update_terms = "".join(
        f" + shares[{i}] * step[{i}]" for i in range(len(steps[0]) if steps else 0)
    )
    clipped = f"least(greatest(rate{update_terms}, 0D), {literal(float(max_rate))})"
    return f"aggregate({array_literal(steps, 'array<double>')}, {literal(initial_rate)}, (rate, step) -> {clipped})"


def _compute_expected_tokens(
    tokens_by_posterior: DataFrame, rate: Sql, n_domains: int
) -> list[float]:
    """Sum the expected tokens per domain. Decimal sums are independent of row order, keeping the fit deterministic."""
    sampled_tokens = tokens_by_posterior.selectExpr(
        "shares", f"tokens * {rate} AS drawn"
    )
    sums = sampled_tokens.selectExpr(
        *(f"sum(CAST(drawn * shares[{i}] AS decimal(28, 6)))" for i in range(n_domains))
    )
    return [float(total or 0) for total in sums.first()]
