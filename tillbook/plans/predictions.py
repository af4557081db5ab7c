"""Predictions and estimates.

Models train only on data known at the cutoff (``cut``), so predictions can be compared with actual outcomes.
A trained model is saved in ``model_dir``, which defaults to a new directory in the shared scratch space. If that
directory already contains a model, it is reused without retraining to score the rows after the cutoff.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import HOUR
from tillbook.models import (
    attribution,
    cash_flow,
    forecast,
    parcel_chain,
    repeat_purchase,
    return_risk,
    segments,
    transit_time,
)
from tillbook.models.classifier import load_or_train
from tillbook.operators.finance import aggregate_daily_sales
from tillbook.operators.tracking import with_shipment_status
from tillbook.plans.defaults import AS_OF, FORECAST_START, TRAINING_CUTOFF
from tillbook.runtime import materialize, new_scratch_path
from tillbook.sources.files import Location
from tillbook.sources.table import Table
from tillbook.sources.warehouse import Warehouse


def delivery_odds(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Predict the delivery probability of every open shipment."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return parcel_chain.predict_delivery_probability(
        warehouse.shipments(), warehouse.scans()
    )


def return_risk_model(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    cut: datetime = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on past shipments and score the return risk of new ones, so high-risk orders can be reviewed first."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    features = materialize(
        return_risk.build_features(
            warehouse.shipments(), warehouse.orders(), warehouse.payments()
        )
    )
    model = load_or_train(
        _resolve_model_dir(spark, model_dir),
        lambda: return_risk.train(features, warehouse.scans(), cut),
    )
    holdout = return_risk.with_return_label(
        features.where(F.col("shipped_at") >= cut), warehouse.scans()
    )
    return return_risk.score(model, holdout).select(
        "store_id", "shipping_partner", "awb", "return_risk", "returned"
    )


def transit_time_model(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    cut: datetime = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each new shipment's transit time, and a promised time that 90% of shipments are expected to meet."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    shipments = warehouse.shipments()
    scans = warehouse.scans()
    model = Table(transit_time.MODEL, _resolve_model_dir(spark, model_dir))
    if not model.live_loads():
        model.replace(transit_time.train(shipments, scans, cut))
    holdout = with_shipment_status(shipments.where(F.col("shipped_at") >= cut), scans)
    return transit_time.predict(
        model.read(), holdout.withColumn("actual_hours", F.col("transit") / HOUR)
    ).select(
        "store_id",
        "shipping_partner",
        "awb",
        "predicted_hours",
        "promised_hours",
        "actual_hours",
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    cut: datetime = TRAINING_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's probability of ordering again within 30 days."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    model = load_or_train(
        _resolve_model_dir(spark, model_dir),
        lambda: repeat_purchase.train(warehouse.orders(), cut),
    )
    scored = repeat_purchase.score(model, warehouse.orders(), cut)
    return scored.select(
        "store_id", "customer_id", "past_orders", "repeat_chance", "ordered_again"
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Group customers across all stores into five segments by recency, frequency and monetary value (RFM)."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return segments.customer_segments(warehouse.orders(), as_of)


def sales_forecast(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    first: date = FORECAST_START,
) -> DataFrame:
    """Forecast each store's daily sales for two weeks and return the forecast alongside actuals."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return forecast.sales_forecast(
        aggregate_daily_sales(warehouse.orders(), warehouse.stores()), first
    )


def campaign_attribution(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Estimate the sales attributable to each campaign, including lagged effects, and its return on ad spend."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return attribution.campaign_attribution(
        warehouse.orders(), warehouse.ad_spend(), warehouse.stores()
    )


def cash_flow_forecast(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    first: date = AS_OF.date(),
    days: int = 28,
) -> DataFrame:
    """Forecast each store's daily cash flow from expected captures, payouts, refunds, freight and ad spend."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return cash_flow.cash_flow_forecast(
        warehouse.order_headers(),
        warehouse.captures(),
        warehouse.payouts(),
        warehouse.refunds(),
        warehouse.shipments(),
        warehouse.scans(),
        warehouse.ad_spend(),
        warehouse.stores(),
        first,
        days,
    )


def _resolve_model_dir(spark: SparkSession, model_dir: str | None) -> Location:
    return Location(spark, model_dir or new_scratch_path(spark, "model"))
