"""Tests for the models and price estimates: accuracy on held-out data and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from carrel import Period, Tables
from carrel.models.forecast import checkout_forecast
from carrel.models.hold_risk import unclaimed_hold_risk
from carrel.models.material_types import material_type_suggestions
from carrel.reports.stock import price_quantiles
from tests.support import (
    collect_multiset,
    branch,
    details,
    header,
    collect_tuples,
    run_sql,
)

TRAINING_PERIOD = Period("2024-01-01", "2024-12-01")
LAST_QUARTER = Period("2024-10-01", "2025-01-01")

DAILY_CHECKOUTS_SQL = """
SELECT organization_id, tran_client_date::DATE AS day, count(*)
FROM transaction_headers
WHERE transaction_type_id = 6001 AND year(tran_client_date) = 2024
GROUP BY ALL
"""

READY_HOLDS_SQL = """
SELECT num_value, min(tran_client_date) FILTER (transaction_type_id = 6006) AS ready_at,
       bool_or(transaction_type_id = 6008)
FROM transaction_headers JOIN transaction_details USING (transaction_id)
WHERE transaction_subtype_id = 233 AND num_value IS NOT NULL AND tran_client_date IS NOT NULL
GROUP BY ALL
HAVING ready_at IS NOT NULL
"""

TYPED_ITEMS_SQL = """
SELECT item_id, bib_id % 5 = 0, material_type_id, format_id
FROM item_records JOIN bibs USING (bib_id)
WHERE material_type_id IS NOT NULL
"""

PRICES_SQL = "SELECT material_type_id, list(price ORDER BY price) FROM item_records WHERE price > 0 GROUP BY ALL"


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Tables.from_parquet(spark, str(data_dir / "sf0.01"))


def mean_squared_error(pairs):
    return fmean((predicted - actual) ** 2 for predicted, actual in pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_branch_mean_baseline(spark, data_dir, scale):
    data_path = str(data_dir / scale)
    counts = Counter(
        {
            (branch_id, day): total
            for branch_id, day, total in collect_tuples(
                run_sql(DAILY_CHECKOUTS_SQL, data_path)
            )
        }
    )
    branch_means = Counter()
    for (branch_id, day), total in counts.items():
        if day < TRAINING_PERIOD.end.date():
            branch_means[branch_id] += (
                total / (TRAINING_PERIOD.end - TRAINING_PERIOD.start).days
            )
    rows = collect_tuples(
        checkout_forecast(
            Tables.from_parquet(spark, data_path), training=TRAINING_PERIOD
        )
    )
    assert all(
        actual == counts[branch_id, day] and forecast >= 0
        for branch_id, day, actual, forecast in rows
    )
    baseline_mse = mean_squared_error(
        (branch_means[branch_id], actual) for branch_id, _, actual, _ in rows
    )
    model_mse = mean_squared_error((forecast, actual) for *_, actual, forecast in rows)
    assert model_mse < (0.8 if scale == "sf0.1" else 1) * baseline_mse


def test_forecast_learns_weekly_seasonality_without_leaking_future_data(tables_of):
    mondays = [str(date(2024, 1, 1) + timedelta(weeks=week)) for week in range(48)] * 30
    history = [
        header(transaction_id, 6001, day) for transaction_id, day in enumerate(mondays)
    ]
    future = [header(-i, 6001, "2024-12-01") for i in range(1, 500)]
    organizations = [branch(3), branch(4), branch(1, organization_code_id=1)]

    def run_forecast(headers):
        forecast_df = checkout_forecast(
            tables_of(transaction_headers=headers, organizations=organizations),
            training=TRAINING_PERIOD,
        )
        return {
            (branch_id, day.day): predicted
            for branch_id, day, _, predicted in collect_tuples(forecast_df)
        }

    predictions = run_forecast(history)
    assert predictions.keys() == {
        (branch_id, day) for branch_id in (3, 4) for day in range(1, 29)
    }
    assert (
        predictions[3, 2] == pytest.approx(30, rel=0.1)
        and predictions[3, 3] < 1
        and predictions[4, 2] == 0
    )
    assert run_forecast(history + future) == pytest.approx(predictions)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_hold_risk_beats_base_rate(spark, data_dir, scale):
    data_path = str(data_dir / scale)
    base_rate = fmean(
        unclaimed
        for _, ready_at, unclaimed in collect_tuples(
            run_sql(READY_HOLDS_SQL, data_path)
        )
        if ready_at < LAST_QUARTER.start
    )
    scored = collect_tuples(
        unclaimed_hold_risk(Tables.from_parquet(spark, data_path), period=LAST_QUARTER),
        "risk",
        "unclaimed",
    )
    baseline_mse = mean_squared_error((base_rate, unclaimed) for _, unclaimed in scored)
    assert mean_squared_error(scored) < (0.95 if scale == "sf0.1" else 1) * baseline_mse


def test_hold_risk_scores_all_ready_holds_despite_missing_features(odd, odd_folder):
    scored = collect_tuples(unclaimed_hold_risk(odd, period=LAST_QUARTER))
    holds = collect_tuples(run_sql(READY_HOLDS_SQL, odd_folder))
    ready_holds = [
        hold for hold in holds if LAST_QUARTER.start <= hold[1] < LAST_QUARTER.end
    ]
    assert sorted(hold[:3] for hold in scored) == sorted(ready_holds)
    assert all(0 < risk < 1 for *_, risk in scored)


def test_hold_risk_has_no_label_leakage(sample):
    before = dict(
        collect_tuples(
            unclaimed_hold_risk(sample, period=LAST_QUARTER), "hold_id", "risk"
        )
    )
    unclaimed_events_df = sample["transaction_headers"].where(
        "transaction_type_id = 6008"
    )
    is_scored_hold = F.col("num_value").isin(list(before)) & (
        F.col("transaction_subtype_id") == 233
    )
    is_unclaimed_event = F.col("transaction_id").isin(
        [
            transaction_id
            for (transaction_id,) in collect_tuples(
                unclaimed_events_df, "transaction_id"
            )
        ]
    )
    unlabeled_details_df = sample["transaction_details"].where(
        ~(is_scored_hold & is_unclaimed_event).eqNullSafe(True)
    )
    after = unclaimed_hold_risk(
        sample.replacing("transaction_details", unlabeled_details_df),
        period=LAST_QUARTER,
    ).toArrow()
    assert set(collect_multiset(after, "unclaimed")) == {(False,)}
    assert dict(collect_tuples(after, "hold_id", "risk")) == pytest.approx(before)


def test_hold_risk_defaults_to_half_without_training_data(tables_of):
    tables = tables_of(
        transaction_headers=[header(1, 6006, "2024-11-01")],
        transaction_details=details(1, (233, 5)),
    )
    assert collect_tuples(
        unclaimed_hold_risk(tables, period=LAST_QUARTER), "hold_id", "risk"
    ) == [(5, 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_suggestions_beat_most_frequent_type_per_format(spark, data_dir, scale):
    data_path = str(data_dir / scale)
    items = collect_tuples(run_sql(TYPED_ITEMS_SQL, data_path))
    type_counts_by_format = defaultdict(Counter)
    for _, held_out, material_type, bib_format in items:
        if not held_out:
            type_counts_by_format[bib_format][material_type] += 1
    most_frequent_type = {
        bib_format: max(sorted(counts), key=counts.get)
        for bib_format, counts in type_counts_by_format.items()
    }
    baseline_correct = sum(
        held_out and most_frequent_type.get(bib_format) == actual
        for _, held_out, actual, bib_format in items
    )
    rows = collect_tuples(
        material_type_suggestions(Tables.from_parquet(spark, data_path))
    )
    assert sorted(row[:3] for row in rows) == sorted(item[:3] for item in items)
    assert (
        sum(
            held_out and suggested == actual
            for _, held_out, actual, suggested, _ in rows
        )
        > baseline_correct
    )


def test_suggestions_ignore_held_out_labels(odd):
    columns = ("item_id", "suggested_type_id", "confidence")
    masked_type = F.expr(
        "if(bib_id % 5 = 0, material_type_id * 0 + 777, material_type_id)"
    )
    masked_tables = odd.replacing(
        "item_records", odd["item_records"].withColumn("material_type_id", masked_type)
    )
    suggestions = collect_multiset(material_type_suggestions(odd), *columns)
    assert (
        collect_multiset(material_type_suggestions(masked_tables), *columns)
        == suggestions
    )
    assert all(
        suggested is not None and 0 < confidence < 1
        for _, suggested, confidence in suggestions
    )


def test_suggestions_are_null_without_training_data(tables_of):
    tables = tables_of(
        bibs=[{"bib_id": 5}],
        item_records=[{"item_id": 1, "bib_id": 5, "material_type_id": 2}],
    )
    assert collect_tuples(material_type_suggestions(tables)) == [
        (1, True, 2, None, None)
    ]


def test_price_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, odd_folder
):
    for data_path in (str(data_dir / "sf0.1"), odd_folder):
        prices_by_type = dict(collect_tuples(run_sql(PRICES_SQL, data_path)))
        rows = collect_tuples(price_quantiles(Tables.from_parquet(spark, data_path)))
        assert {row[0]: row[1] for row in rows} == {
            material_type: len(prices)
            for material_type, prices in prices_by_type.items()
        }
        for material_type, item_count, *estimates in rows:
            assert estimates == sorted(estimates)
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                ranks = [
                    rank
                    for rank, price in enumerate(prices_by_type[material_type], 1)
                    if price == estimate
                ]
                assert any(
                    abs(rank - quantile * item_count) <= 0.001 * item_count + 1
                    for rank in ranks
                )
