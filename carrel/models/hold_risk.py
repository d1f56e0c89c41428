"""Predict which ready holds will go unclaimed, so that staff can remind those patrons.

The model is a logistic regression on log-bucketed wait time, patron code and notice delivery option. Holds
are pre-aggregated by these three features, so each training iteration reads a small weighted table
regardless of the size of the history.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.codes import Attribute, EventType
from carrel.functions import Sql, literal
from carrel.functions.filters import in_period
from carrel.operators.joins import skew_join
from carrel.operators.shaping import aggregate
from carrel.periods import Period
from carrel.registry import report
from carrel.reports.holds import get_hold_history
from carrel.sources.folders import materialize
from carrel.sources.tables import Tables

# The ridge penalty in units of training holds: strong on a short history, negligible on a long one.
_PRIOR_WEIGHT = 3.0

_CATEGORICAL_FEATURES = ("patron_code_id", "delivery_option_id")


@dataclass(frozen=True)
class RiskModel:
    """Linear model of the log-odds that a hold goes unclaimed: an intercept and one weight per SQL condition."""

    intercept: float
    weights: Mapping[Sql, float] = field(default_factory=dict)

    @classmethod
    def train(cls, holds: DataFrame) -> RiskModel:
        """Fit on the output of ``build_hold_features``. With a single class, predict the smoothed base rate."""
        examples = materialize(
            aggregate(
                holds,
                "wait_step",
                *_CATEGORICAL_FEATURES,
                "double(unclaimed) AS label",
                holds="count(*)",
            )
        )
        distinct_values = {
            column: f"sort_array(collect_set({column}))"
            for column in ("wait_step", *_CATEGORICAL_FEATURES)
        }
        stats = (
            aggregate(
                examples,
                seen="sum(holds)",
                unclaimed="sum(holds * label)",
                **distinct_values,
            )
            .fillna(0)
            .first()
        )
        if stats.unclaimed in (0, stats.seen):
            return cls(
                math.log((stats.unclaimed + 1) / (stats.seen - stats.unclaimed + 1))
            )
        # Wait buckets use cumulative (thermometer) encoding, so the penalty smooths adjacent buckets.
        conditions = [
            *(f"{column} IS NULL" for column in distinct_values),
            *(
                f"(wait_step >= {literal(bucket)}) IS TRUE"
                for bucket in stats.wait_step
            ),
            *(
                f"{column} <=> {literal(code)}"
                for column in _CATEGORICAL_FEATURES
                for code in stats[column]
            ),
        ]
        features = array_to_vector(
            F.expr(f"CAST(array({', '.join(conditions)}) AS array<double>)")
        )
        reg_param = _PRIOR_WEIGHT / stats.seen
        estimator = LogisticRegression(
            weightCol="holds", regParam=reg_param, standardization=False, tol=1e-4
        )
        model = estimator.fit(examples.withColumn("features", features))
        return cls(
            model.intercept,
            dict(zip(conditions, model.coefficients.toArray().tolist())),
        )

    def risk(self) -> Sql:
        """Return the predicted probability as SQL over ``build_hold_features`` rows. Unseen codes have zero weight."""
        terms = [
            f"if({condition}, {literal(weight)}, 0D)"
            for condition, weight in self.weights.items()
        ]
        log_odds = f"aggregate(array({', '.join([literal(self.intercept), *terms])}), 0D, (sum, term) -> sum + term)"
        return f"1 / (1 + exp(-{log_odds}))"


def build_hold_features(tables: Tables) -> DataFrame:
    """Return one row per hold that became ready, with its outcome and the features known at that time."""
    first_ready = f"min(if(transaction_type_id = {EventType.HOLD_READY}, struct(event_time, patron_id), NULL))"
    holds = aggregate(
        get_hold_history(tables, patron_id=Attribute.PATRON),
        "hold_id",
        ready_at=f"{first_ready}.event_time",
        patron_id=f"{first_ready}.patron_id",
        placed_at=f"min(if(transaction_type_id = {EventType.HOLD_PLACED}, event_time, NULL))",
        unclaimed=f"bool_or(transaction_type_id = {EventType.HOLD_UNCLAIMED})",
    )
    return skew_join(
        holds.where("ready_at IS NOT NULL"), tables["patrons"], "patron_id", "left"
    ).selectExpr(
        "hold_id",
        "ready_at",
        "unclaimed",
        "if(placed_at <= ready_at, int(2 * log2(1 + datediff(ready_at, placed_at))), NULL) AS wait_step",
        *_CATEGORICAL_FEATURES,
    )


@report
def unclaimed_hold_risk(tables: Tables, *, period: Period) -> DataFrame:
    """Score each hold that became ready in the period, using a model trained on holds ready before the period."""
    holds = materialize(build_hold_features(tables))
    model = RiskModel.train(holds.where(f"ready_at < {literal(period.start)}"))
    period_holds = holds.where(in_period("ready_at", period))
    return period_holds.selectExpr(
        "hold_id", "ready_at", "unclaimed", f"{model.risk()} AS risk"
    )
