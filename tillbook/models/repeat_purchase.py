"""Probability that a customer orders again within the prediction horizon.

The model is trained on the latest period with known outcomes: features are computed as of one horizon before the
cutoff, and the label is whether the customer ordered between then and the cutoff.
"""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import DAY, micros_between
from tillbook.models import classifier
from tillbook.operators.customers import filter_non_guest_orders
from tillbook.operators.state import CUSTOMER_KEY

HORIZON = timedelta(days=30)

# Order counts decay exponentially at two rates. Unlike raw counts, they are comparable across history lengths.
_HALF_LIVES_DAYS = {"recent_activity": 10, "activity": 30}
FEATURES = (*_HALF_LIVES_DAYS, "came_back")


def build_features(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Build ``FEATURES``, ``past_orders`` and the ``ordered_again`` label for customers who ordered before ``as_of``."""
    is_past = F.col("created_at") < as_of
    age_days = F.when(is_past, micros_between("created_at", F.lit(as_of)) / DAY)
    decayed_counts = {
        name: F.sum(F.pow(0.5, age_days / half_life))
        for name, half_life in _HALF_LIVES_DAYS.items()
    }
    customers = (
        filter_non_guest_orders(orders)
        .where(F.col("created_at") < as_of + HORIZON)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count_if(is_past).alias("past_orders"),
            (F.count_if(is_past) > 1).cast("double").alias("came_back"),
            *[
                F.round(F.log1p(count), 2).alias(name)
                for name, count in decayed_counts.items()
            ],
            F.bool_or(~is_past).alias("ordered_again"),
        )
    )
    return customers.where(F.col("past_orders") > 0)


def train(orders: DataFrame, cutoff: datetime) -> PipelineModel:
    """Train the model using only orders created before ``cutoff``."""
    return classifier.train(
        build_features(orders, cutoff - HORIZON), FEATURES, "ordered_again"
    )


def score(model: PipelineModel, orders: DataFrame, as_of: datetime) -> DataFrame:
    """Predict each customer's ``repeat_chance`` over the horizon starting at ``as_of``."""
    return classifier.score(model, build_features(orders, as_of), "repeat_chance")
