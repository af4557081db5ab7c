"""Forecast daily amounts as a per-store level multiplied by a weekly seasonal factor shared across stores."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null, safe_divide
from tillbook.operators.calendar import fill_gaps
from tillbook.operators.finance import STORE_DAY_KEY

BASELINE_DAYS = 28

_LEVEL_HALF_LIFE_DAYS = 28
# Prior weight, in store-days, that shrinks each weekday factor towards 1 to stabilize it on short histories.
_FLAT_PRIOR_DAYS = 2


def forecast_measures(
    daily: DataFrame, measures: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Forecast each measure from ``start_date`` through ``end_date`` for every store with earlier data.

    The output has ``measure``, ``forecast``, ``baseline`` (the simple mean of the last four weeks) and ``actual``.
    Only ``actual`` uses data from ``start_date`` onwards. Seasonality is estimated from values normalized by each
    store's mean, so currencies are never mixed. Window partitions are bounded by the number of stores times days.
    """
    filled = fill_gaps(
        daily.where(F.col("business_date") <= end_date),
        ["store_id"],
        "business_date",
        F.lit(end_date),
    )
    unpivoted = filled.fillna(0).unpivot(
        list(STORE_DAY_KEY), list(measures), "measure", "actual"
    )
    age_days = F.datediff(F.lit(start_date), "business_date")
    past_value = F.when(age_days > 0, F.col("actual"))

    series_window = Window.partitionBy("store_id", "measure")
    normalized = unpivoted.withColumn(
        "relative",
        F.when(
            age_days > 0,
            safe_divide(F.abs("actual"), F.avg(F.abs(past_value)).over(series_window)),
        ),
    )
    weekday_window = Window.partitionBy("measure", F.weekday("business_date"))
    seasonal_factor = (
        zero_if_null(F.sum("relative").over(weekday_window)) + _FLAT_PRIOR_DAYS
    ) / (F.count("relative").over(weekday_window) + _FLAT_PRIOR_DAYS)
    weight = F.when(age_days > 0, F.pow(0.5, age_days / _LEVEL_HALF_LIFE_DAYS))
    level = safe_divide(
        F.sum(weight * past_value).over(series_window),
        F.sum(weight * F.col("factor")).over(series_window),
    )
    recent_total = F.sum(F.when(age_days <= BASELINE_DAYS, past_value)).over(
        series_window
    )
    fitted = normalized.withColumn("factor", seasonal_factor).withColumns(
        {"level": level, "baseline": recent_total / BASELINE_DAYS}
    )
    forecast = F.greatest(F.col("level") * F.col("factor"), F.lit(0.0)).alias(
        "forecast"
    )
    return fitted.where((age_days <= 0) & F.isnotnull("level")).select(
        *STORE_DAY_KEY, "measure", forecast, "baseline", "actual"
    )


def sales_forecast(sales: DataFrame, start_date: date, days: int = 14) -> DataFrame:
    """Forecast each store's sales for ``days`` days from ``start_date``, alongside the flat baseline and actuals."""
    forecast = forecast_measures(
        sales, ["sales_minor"], start_date, start_date + timedelta(days=days - 1)
    )
    amount_cols = [
        F.col(name).alias(f"{name}_minor")
        for name in ("forecast", "baseline", "actual")
    ]
    return forecast.select(*STORE_DAY_KEY, *amount_cols)
