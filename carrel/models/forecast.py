"""Forecast daily checkouts per branch to support desk staffing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from carrel.codes import BRANCH_ORGANIZATION_CODE, EventType
from carrel.functions import Sql, literal
from carrel.functions.filters import equal_to
from carrel.operators.events import get_event_headers
from carrel.operators.shaping import aggregate
from carrel.periods import Period
from carrel.registry import report
from carrel.sources.folders import materialize
from carrel.sources.tables import Tables

# Estimate the current level from the last four weeks of training data, so every weekday is weighted equally.
_RECENT_DAYS = 28

# Prior strengths, in expected checkouts: the count at which a branch's own ratio has the same weight as the
# consortium's, and the count at which the consortium's has the same weight as a neutral ratio of 1.
_BRANCH_PRIOR = 300
_CONSORTIUM_PRIOR = 20


@report
def checkout_forecast(tables: Tables, *, training: Period, days: int = 28) -> DataFrame:
    """Return forecast and actual checkouts per branch for the ``days`` after the training period.

    The forecast is the branch's daily mean multiplied by a weekday factor and a recent-level factor. For small
    branches, both factors shrink toward the consortium-wide values. Training uses whole days, and no later
    data leaks into the forecast.
    """
    training_start = training.start.date()
    forecast_start = training.end.date()
    training_days = (forecast_start - training_start).days
    if training_days < 1 or days < 1:
        raise ValueError(
            "a forecast needs at least one day to learn from and one to predict"
        )
    recent_days = min(_RECENT_DAYS, training_days)

    checkouts = get_event_headers(
        tables,
        [EventType.CHECKOUT],
        Period(training_start, forecast_start + timedelta(days)),
    )
    daily_counts = materialize(
        aggregate(checkouts, "branch_id", "date(event_time) AS day", actual="count(*)")
    )
    weekday_totals = ", ".join(
        f"sum(if(weekday(day) = {weekday}, actual, 0))" for weekday in range(7)
    )
    history = aggregate(
        daily_counts.where(f"day < {literal(forecast_start)}"),
        "branch_id",
        mean=f"sum(actual) / {training_days}",
        recent=f"sum(if(day >= {literal(forecast_start - timedelta(recent_days))}, actual, 0))",
        by_weekday=f"array({weekday_totals})",
    )
    forecast_dates = f"sequence({literal(forecast_start)}, {literal(forecast_start + timedelta(days - 1))})"
    branches = tables["organizations"].where(
        equal_to("organization_code_id", BRANCH_ORGANIZATION_CODE)
    )
    date_spine = branches.selectExpr(
        "organization_id AS branch_id", f"explode({forecast_dates}) AS day"
    )
    branch_days = (
        date_spine.join(history, "branch_id", "left")
        .join(daily_counts, ["branch_id", "day"], "left")
        .fillna(0)
    )

    weekday_count = f"{_weekday_counts(training_start, training_days)}[weekday(day)]"
    weekday_factor = _smoothed_ratio(
        "coalesce(by_weekday[weekday(day)], 0)", f"mean * {weekday_count}"
    )
    level_factor = _smoothed_ratio("recent", f"mean * {recent_days}")
    forecast = f"mean * {weekday_factor} * {level_factor}"
    return branch_days.selectExpr(
        "branch_id", "day AS forecast_day", "actual", f"{forecast} AS forecast"
    )


def _weekday_counts(start_date: date, days: int) -> Sql:
    """Build an array counting each weekday, Monday first, in the ``days`` days from ``start_date``."""
    counts = (
        len(range((weekday - start_date.weekday()) % 7, days, 7))
        for weekday in range(7)
    )
    return f"array({', '.join(map(literal, counts))})"


def _smoothed_ratio(observed: Sql, expected: Sql) -> Sql:
    """Compute a branch's observed-to-expected checkout ratio, shrunk toward the all-branch ratio for that day."""
    total_observed, total_expected = (
        f"sum({count}) OVER (PARTITION BY day)" for count in (observed, expected)
    )
    consortium_ratio = f"({total_observed} + {_CONSORTIUM_PRIOR}) / ({total_expected} + {_CONSORTIUM_PRIOR})"
    return f"(({observed} + {_BRANCH_PRIOR} * {consortium_ratio}) / ({expected} + {_BRANCH_PRIOR}))"
