"""Prediction jobs. Each model is evaluated on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from carrel.models import forecast, hold_risk, material_types
from carrel.periods import DateLike, Period, month_start
from carrel.plans.site import AS_OF, load_snapshot


def material_type_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a material type for each item, holding out every fifth title from training."""
    return material_types.material_type_suggestions(load_snapshot(spark, folder))


def unclaimed_hold_risk(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Score the risk of going unclaimed for each hold that became ready in Q4 of the previous year."""
    year = Period.previous_year(as_of)
    last_quarter = Period(month_start(year.end, -3), year.end)
    return hold_risk.unclaimed_hold_risk(
        load_snapshot(spark, folder), period=last_quarter
    )


def checkout_forecast(
    spark: SparkSession, folder: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Forecast checkouts per branch for the first four weeks of December, training on January to November."""
    year = Period.previous_year(as_of)
    training_period = Period(year.start, month_start(year.end, -1))
    return forecast.checkout_forecast(
        load_snapshot(spark, folder), training=training_period
    )
