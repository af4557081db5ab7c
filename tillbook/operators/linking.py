"""Link payments and shipments to orders by order id, or by a unique order reference when the id is missing."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.operators.relational import skew_safe_join
from tillbook.operators.state import ORDER_KEY


def link_to_orders(
    records: DataFrame, orders: DataFrame, *order_cols: str
) -> DataFrame:
    """Resolve each record's ``order_id`` (null for orphans) and add ``order_cols`` from the matched order.

    Orders are keyed by both id and reference, so a single join handles both cases without dropping or duplicating
    records. A record with an unknown order id is an orphan; it does not fall back to its reference.
    """
    id_key = F.concat(F.lit("i"), F.col("order_id").cast("string"))
    ref_key = F.concat(F.lit("r"), F.col("order_ref"))
    keyed_orders = orders.select(
        "store_id",
        "order_id",
        *order_cols,
        F.explode(F.array(id_key, ref_key)).alias("handle")
    )
    order_lookup = (
        keyed_orders.groupBy("handle", "store_id")
        .agg(
            F.count("*").alias("orders"),
            *[F.min(name).alias(name) for name in ("order_id", *order_cols)]
        )
        .where(F.col("orders") == 1)
        .drop("orders")
    )
    keyed_records = records.withColumn("handle", F.coalesce(id_key, ref_key)).drop(
        "order_id"
    )
    return skew_safe_join(keyed_records, order_lookup, ["handle", "store_id"]).drop(
        "handle"
    )


def inner_join_orders(
    records: DataFrame, orders: DataFrame, *order_cols: str
) -> DataFrame:
    """Apply ``link_to_orders`` and drop records with no matching order."""
    return link_to_orders(records, orders, *order_cols).where(
        F.col("order_id").isNotNull()
    )


def group_by_order(records: DataFrame, orders: DataFrame) -> GroupedData:
    """Fill missing order ids and group by order key. Unknown ids remain until the caller joins to ``orders``."""
    return fill_order_ids(records, orders).groupBy(*ORDER_KEY)


def fill_order_ids(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Fill missing order ids from references, and add the ``outcome``: present, filled, ambiguous or unmatched.

    Existing ids are preserved even if no such order exists. A reference shared by several orders leaves the id null.
    """
    ref_lookup = orders.groupBy(F.col("order_ref").alias("wanted_ref"), "store_id").agg(
        F.count("*").alias("matches"), F.min("order_id").alias("matched_id")
    )
    outcome = (
        F.when(F.col("order_id").isNotNull(), "present")
        .when(F.col("matches") == 1, "filled")
        .when(F.col("matches") > 1, "ambiguous")
        .otherwise("unmatched")
    )
    order_id = F.coalesce(
        "order_id", F.when(F.col("matches") == 1, F.col("matched_id"))
    )
    keyed_records = records.withColumn(
        "wanted_ref", F.when(F.col("order_id").isNull(), F.col("order_ref"))
    )
    joined = skew_safe_join(keyed_records, ref_lookup, ["wanted_ref", "store_id"])
    return joined.withColumns({"outcome": outcome, "order_id": order_id}).drop(
        "wanted_ref", "matches", "matched_id"
    )
