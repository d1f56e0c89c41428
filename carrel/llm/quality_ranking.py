"""Rank documents by quality with a Bradley-Terry model and keep those above a quantile.

A document's Bradley-Terry *strength* is a weighted sum of its text features. The probability that it is preferred
to another document is the sigmoid of their difference in strength. The weights are fitted on a bounded sample of
pairwise preferences. The threshold is an exact quantile of the strengths of all documents.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions import Sql, literal
from carrel.llm.batches import to_list_array, with_arrow_column
from carrel.llm.columns import TEXT_OR_EMPTY, restore_columns, stash_columns
from carrel.llm.examples import hash_sample
from carrel.llm.text_features import FEATURES, extract_text_features
from carrel.operators.quantiles import exact_quantiles
from carrel.operators.shaping import aggregate
from carrel.sources.folders import materialize

# Sentinel for texts without words, which cannot be scored and rank below all others.
BLANK_QUALITY_SCORE = -1000.0

# Strengths are quantized to millionths for ranking; quantile fractions have a resolution of about 1e-7.
_TICKS, _SHARE_STEPS = 1_000_000, 1 << 23

_LABELS_PER_POOL = 1000
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model with one weight per entry of ``FEATURES``."""

    weights: tuple[float, ...]


def preferences_from_labels(labelled_df: DataFrame) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from each ``doc_id``'s ``label``: 1 for good, 0 for bad.

    Documents are hashed into small buckets and ordered pseudo-randomly. Each is paired with the nearest preceding
    and following document of the opposite label, giving at most two pairs per document. Other labels and null ids
    are ignored.
    """
    valid_df = (
        labelled_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .select("doc_id", "label")
        .distinct()
    )
    partition_clause = (
        f"PARTITION BY pmod(hash(doc_id), {valid_df.count() // _LABELS_PER_POOL + 1})"
    )

    def find_opposite_label_id(direction: str) -> Sql:
        window = f"OVER ({partition_clause} ORDER BY xxhash64(doc_id) {direction})"
        last_id_by_label = [
            f"last(if(label = {label}, doc_id, NULL), TRUE) {window}"
            for label in (0, 1)
        ]
        return f"if(label = 1, {last_id_by_label[0]}, {last_id_by_label[1]})"

    neighbours_df = valid_df.selectExpr(
        "*",
        f"array({find_opposite_label_id('ASC')}, {find_opposite_label_id('DESC')}) AS rivals",
    )
    pairs_df = neighbours_df.selectExpr("*", "explode(rivals) AS rival").where(
        "rival IS NOT NULL"
    )
    return pairs_df.selectExpr(
        "if(label = 1, doc_id, rival) AS winner_id",
        "if(label = 1, rival, doc_id) AS loser_id",
    ).distinct()


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 50_000,
    penalty: float = 1.0,
) -> QualityRanker:
    """Minimise the logistic loss on feature differences over a sample of at most ``max_pairs`` preferences.

    Sampling bounds the data that is broadcast and collected. Pairs with a null or unknown id are ignored, duplicate
    pairs count each time, and a duplicate id uses its lexicographically smallest text. If there are no pairs, all
    weights are zero.
    """
    non_null_df = preferences.select("winner_id", "loser_id").dropna()
    pairs_df = materialize(hash_sample(non_null_df, max_pairs, "winner_id", "loser_id"))
    sampled_ids_df = pairs_df.selectExpr(
        "explode(array(winner_id, loser_id)) AS doc_id"
    ).distinct()
    texts = aggregate(
        docs.select("doc_id", "text").join(F.broadcast(sampled_ids_df), "doc_id"),
        "doc_id",
        text=f"min({TEXT_OR_EMPTY})",
    )
    feature_table = (
        with_arrow_column(
            texts, "features", "array<double>", lambda: _compute_feature_arrays
        )
        .drop("text")
        .toArrow()
    )

    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    index_by_id = {
        doc_id: index
        for index, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    index_pairs = [
        (index_by_id[winner], index_by_id[loser])
        for winner, loser in pairs_df.collect()
        if winner in index_by_id and loser in index_by_id
    ]
    winners, losers = np.array(index_pairs, int).reshape(-1, 2).T
    return QualityRanker(
        tuple(_fit_logistic(features[winners] - features[losers], penalty).tolist())
    )


def with_quality_score(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add ``strength``, computed on the full text, or ``BLANK_QUALITY_SCORE`` if the text is null or has no words.

    Requires no shuffle. Rows are scored independently of ids, duplicates and other columns. An existing
    ``strength`` column is overwritten.
    """

    def compute_strengths(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        is_blank = features[:, FEATURES.index("is_blank")] > 0
        return pa.array(
            np.where(
                is_blank, BLANK_QUALITY_SCORE, (features * ranker.weights).sum(axis=1)
            )
        )

    scored_df = with_arrow_column(
        stash_columns(docs, text=TEXT_OR_EMPTY),
        "strength",
        "double",
        lambda: compute_strengths,
    )
    return restore_columns(scored_df, docs, "strength")


def estimate_low_quality_fraction(
    ranked_df: DataFrame, labelled_df: DataFrame
) -> float:
    """Estimate the fraction of ``ranked_df`` that would be labelled 0, for use when no drop fraction is set by policy.

    ``labelled_df`` is a bounded sample with ``strength`` and ``label``, on which a logistic regression is fitted.
    Its predictions are averaged over the whole corpus, so the sample need not have the corpus's class balance.
    Texts without words are excluded. Returns 0 unless both labels are present.
    """
    sample = np.array(
        _filter_non_blank(labelled_df).select("strength", "label").dropna().collect(),
        float,
    ).reshape(-1, 2)
    if len(set(sample[:, 1])) < 2:
        return 0.0
    mean_strength = sample[:, 0].mean()
    signs = 2 * sample[:, 1] - 1
    slope, intercept = _fit_logistic(
        np.column_stack([(sample[:, 0] - mean_strength) * signs, signs]), penalty=0.01
    ).tolist()
    low_quality_prob = _sigmoid(
        f"-({literal(slope)} * (strength - {literal(float(mean_strength))}) + {literal(intercept)})"
    )
    return (
        _filter_non_blank(ranked_df)
        .selectExpr(f"coalesce(avg({low_quality_prob}), 0D)")
        .first()[0]
    )


def threshold_by_quantile(
    ranked_df: DataFrame, drop_share: float, *, pass_mark: float = 0.5
) -> DataFrame:
    """Add ``kept`` and ``score``. The bottom ``drop_share`` of rows are not kept and score below ``pass_mark``.

    The score ranges from 0 to 1 and increases with ``strength``. Rows tied at the cutoff are kept, and duplicate
    rows count each time. Rows with a null strength or no words score 0, are not kept, and are excluded from the
    quantile. Output columns overwrite existing columns of the same name. ``ranked_df`` is scanned several times,
    so it should be materialized.
    """
    if not (0 <= drop_share <= 1 and 0 < pass_mark < 1):
        raise ValueError(
            "drop_share must lie from 0 to 1, and pass_mark strictly between"
        )
    quantized_strength = f"bigint(round(strength * {_TICKS}))"
    quantized_df = _filter_non_blank(ranked_df).selectExpr(
        "0 AS corpus", f"{quantized_strength} AS tick"
    )
    row_count = max(quantized_df.count(), 1)
    cutoff_quantile = Fraction(
        min(round(drop_share * row_count) + 1, row_count), row_count
    ).limit_denominator(_SHARE_STEPS)
    cutoff_row = exact_quantiles(
        quantized_df, "corpus", "tick", {"cut": cutoff_quantile}
    ).first()

    margin = f"if(strength > {BLANK_QUALITY_SCORE}, ({quantized_strength} - {literal(cutoff_row.cut if cutoff_row else 0)}) / {_TICKS}, NULL)"
    sigmoid_score = _sigmoid(
        f"margin + {literal(math.log(pass_mark / (1 - pass_mark)))}"
    )
    score = f"coalesce(if(margin = 0, {literal(pass_mark)}, {sigmoid_score}), 0D)"
    return restore_columns(
        stash_columns(ranked_df, margin=margin),
        ranked_df,
        score=score,
        kept="coalesce(margin >= 0, FALSE)",
    )


def _filter_non_blank(ranked_df: DataFrame) -> DataFrame:
    return ranked_df.where(f"strength > {BLANK_QUALITY_SCORE}")


def _sigmoid(value: Sql) -> Sql:
    return f"1 / (1 + exp(-({value})))"


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    return to_list_array(
        np.arange(len(texts) + 1) * len(FEATURES),
        extract_text_features(texts).reshape(-1),
    )


def _fit_logistic(features: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularised logistic regression weights by damped Newton steps, treating every row as a positive example."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -features @ weights).sum() + penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, features @ weights))
        hessian = features.T * (
            error_prob * (1 - error_prob)
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ error_prob - penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights
