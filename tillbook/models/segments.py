"""Customer segmentation by recency, frequency and monetary value (RFM), using k-means over all customers."""

from datetime import datetime

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import DAY, micros_between
from tillbook.operators.customers import customer_totals
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.runtime import materialize

RFM_FEATURES = ("recency_days", "orders", "sales_minor")


def customer_segments(
    orders: DataFrame, as_of: datetime, num_segments: int = 5
) -> DataFrame:
    """Return each customer's ``RFM_FEATURES`` and segment at ``as_of``. Segments are numbered by ascending spend."""
    recency = (micros_between("last_order_at", F.lit(as_of)) / DAY).alias(
        "recency_days"
    )
    totals = customer_totals(orders.where(F.col("created_at") < as_of))
    customers = materialize(
        totals.select("store_id", "customer_id", recency, "orders", "sales_minor")
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(
        F.array(*[f"z_{feature}" for feature in RFM_FEATURES])
    ).alias("features")
    features = materialize(
        _standardize_features(customers).select(*customers.columns, feature_vector)
    )
    model = KMeans(k=num_segments, maxIter=100, tol=0.005, seed=0).fit(features)
    cluster_ranks = np.array(model.clusterCenters())[:, -1].argsort().argsort().tolist()
    return model.transform(features).select(
        *customers.columns, F.lit(cluster_ranks)[F.col("prediction")].alias("segment")
    )


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Add per-store z-scores of the log-transformed features to remove the effect of currency and store size."""
    log_features = {
        feature: F.log1p(F.greatest(feature, F.lit(0))) for feature in RFM_FEATURES
    }
    store_stats = customers.groupBy("store_id").agg(
        *[F.avg(log).alias(f"mean_{feature}") for feature, log in log_features.items()],
        *[
            F.when(F.min(log) < F.max(log), F.stddev_pop(log)).alias(
                f"spread_{feature}"
            )
            for feature, log in log_features.items()
        ],
    )
    z_scores = {
        f"z_{feature}": F.coalesce(
            F.try_divide(log - F.col(f"mean_{feature}"), f"spread_{feature}"),
            F.lit(0.0),
        )
        for feature, log in log_features.items()
    }
    return broadcast_join_if_small(
        customers, store_stats, ["store_id"], "inner"
    ).withColumns(z_scores)
