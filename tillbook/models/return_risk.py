"""Probability that a shipment is returned, based on features available at ship time."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.models import classifier
from tillbook.operators.linking import link_to_orders, group_by_order
from tillbook.operators.relational import skew_safe_join
from tillbook.operators.state import ORDER_KEY, SHIPMENT_KEY
from tillbook.operators.tracking import TERMINAL_STATUSES, with_shipment_status

FEATURES = ("shipping_partner", "dest_zone", "payment", "value", "heaviness")

_REFERENCE_TOTAL_MINOR = 100_000
_REFERENCE_WEIGHT_GRAMS = 500


def build_features(
    shipments: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build ``FEATURES`` for each shipment, ignoring payments made after it was shipped."""
    payment_times = group_by_order(payments, orders).agg(
        F.min(F.when(F.col("status") == "captured", F.col("event_ts"))).alias(
            "paid_at"
        ),
        F.min("event_ts").alias("tried_at"),
    )
    payment_status = (
        F.when(F.col("order_id").isNull(), "no_order")
        .when(F.col("paid_at") <= F.col("shipped_at"), "prepaid")
        .when(F.col("tried_at") <= F.col("shipped_at"), "failed")
        .otherwise("not_tried")
    )
    return skew_safe_join(
        link_to_orders(shipments, orders, "total_minor"), payment_times, ORDER_KEY
    ).select(
        *SHIPMENT_KEY,
        "shipped_at",
        "dest_zone",
        payment_status.alias("payment"),
        _log2_bucket("total_minor", _REFERENCE_TOTAL_MINOR).alias("value"),
        _log2_bucket("weight_grams", _REFERENCE_WEIGHT_GRAMS).alias("heaviness"),
    )


def with_return_label(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Add the ``returned`` label, which is null unless the shipment has reached a terminal status."""
    is_returned = F.when(
        F.col("status").isin(*TERMINAL_STATUSES), F.col("status") == "returned"
    )
    return with_shipment_status(shipments, scans).select(
        *shipments.columns, is_returned.alias("returned")
    )


def train(features: DataFrame, scans: DataFrame, cutoff: datetime) -> PipelineModel:
    """Train on shipments that were shipped and reached a terminal status before ``cutoff``."""
    labelled = with_return_label(
        features.where(F.col("shipped_at") < cutoff),
        scans.where(F.col("event_ts") < cutoff),
    )
    return classifier.train(
        labelled.where(F.col("returned").isNotNull()), FEATURES, "returned"
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add each shipment's ``return_risk``."""
    return classifier.score(model, features, "return_risk")


def _log2_bucket(column: str, reference: int) -> Column:
    """Return ``log2(column / reference)`` rounded to the nearest integer, or 0 for null or non-positive values."""
    return F.when(
        F.col(column) > 0, F.rint(F.log2(F.col(column) / reference))
    ).otherwise(0.0)
