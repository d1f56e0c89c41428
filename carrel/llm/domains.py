"""Naive Bayes classifier that assigns domain probabilities to each document, in pure Spark SQL."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions import Sql, literal
from carrel.llm.columns import (
    TEXT_OR_EMPTY,
    WORD_PATTERN,
    extract_all_matches,
    with_pushdown_barrier,
    array_literal,
    restore_columns,
    stash_columns,
)
from carrel.operators.shaping import aggregate

# Dirichlet smoothing: pseudo-counts from the pooled distribution, added per domain to stabilise small domains.
_SMOOTHING_WORDS = 1000

_POSTERIOR_DIGITS = 4


@dataclass(frozen=True)
class DomainModel:
    """Each domain's log prior and its log-likelihood for each word hash bucket."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: tuple[list[float], ...]
    buckets: int


def fit_domain_model(
    examples: DataFrame, domains: Iterable[str], *, buckets: int = 4096
) -> DomainModel:
    """Fit a model on the examples' ``text``, for those ``domains`` that appear in the ``label`` column.

    Words are counted in Spark, and one count per domain and bucket is collected to the driver.
    """
    examples = examples.where(F.col("label").isin(list(domains)))
    doc_counts = dict(
        sorted(aggregate(examples, "label", documents="count(*)").collect())
    )
    words_df = examples.selectExpr(
        "label", f"explode({extract_all_matches(TEXT_OR_EMPTY, WORD_PATTERN)}) AS word"
    )
    word_counts = {domain: [0] * buckets for domain in doc_counts}
    for domain, bucket, count in aggregate(
        words_df, "label", _hash_bucket("word", buckets), words="count(*)"
    ).collect():
        word_counts[domain][bucket] = count

    pooled_counts = [
        sum(bucket_counts) + 1 for bucket_counts in zip(*word_counts.values())
    ]
    scale = _SMOOTHING_WORDS / max(sum(pooled_counts), 1)

    def compute_log_likelihoods(domain_counts: list[int]) -> list[float]:
        total = sum(domain_counts) + _SMOOTHING_WORDS
        return [
            round(math.log((count + scale * pooled_count) / total), 3)
            for count, pooled_count in zip(domain_counts, pooled_counts)
        ]

    log_priors = tuple(
        math.log(doc_count / sum(doc_counts.values()))
        for doc_count in doc_counts.values()
    )
    return DomainModel(
        tuple(doc_counts),
        log_priors,
        tuple(map(compute_log_likelihoods, word_counts.values())),
        buckets,
    )


def with_posteriors(
    docs: DataFrame, model: DomainModel, *, independent_words: int = 12
) -> DataFrame:
    """Add ``n_tokens``, the word count, and ``posterior``, a map from each domain to its probability.

    Every word is scored, but words are not independent, so plain naive Bayes would be overconfident on any long
    text, even a mixed one. The log-likelihood is therefore scaled to at most ``independent_words`` effective words.
    A text without words gets the priors, and a model without domains gives an empty map.
    """
    hashed_words = f"transform({extract_all_matches(TEXT_OR_EMPTY, WORD_PATTERN)}, word -> {_hash_bucket('word', model.buckets)})"
    df = stash_columns(docs, hashed=hashed_words).selectExpr(
        "*", "bigint(size(hashed)) AS n_tokens"
    )
    score_exprs = [
        f"{literal(log_prior)} + least(1D, {literal(independent_words)} / greatest(n_tokens, 1))"
        f" * aggregate(hashed, 0D, (sum, bucket) -> sum + {array_literal(log_likelihoods, 'double')}[bucket])"
        for log_prior, log_likelihoods in zip(model.log_priors, model.log_likelihoods)
    ]
    df = df.selectExpr(
        "*", f"CAST(array({', '.join(score_exprs)}) AS array<double>) AS scores"
    )
    df = with_pushdown_barrier(df, "n_tokens", "scores").selectExpr(
        "*", "transform(scores, score -> exp(score - array_max(scores))) AS odds"
    )
    probabilities = f"transform(odds, own -> round(own / aggregate(odds, 0D, (sum, each) -> sum + each), {_POSTERIOR_DIGITS}))"
    return restore_columns(
        df,
        docs,
        "n_tokens",
        posterior=f"map_from_arrays({array_literal(model.domains, 'string')}, {probabilities})",
    )


def _hash_bucket(word: Sql, buckets: int) -> Sql:
    return f"pmod(hash({word}), {buckets})"
