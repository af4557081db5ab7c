"""Market basket analysis: products that are frequently bought together.

Counts are exact, but limited to candidate pairs. A product below minimum support cannot be in a frequent pair, so it
is pruned first (Apriori; Agrawal and Srikant, VLDB 1994). Baskets that are identical after pruning are deduplicated
with a weight and split into blocks that run in separate tasks. Short baskets yield a bounded number of pairs per line
item. Long baskets are not fully expanded: they are probed for the pairs found in short baskets, and generate new
pairs only among products that they share with other long baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null
from tillbook.operators.relational import (
    broadcast_join_if_small,
    skew_safe_join,
    union_by_name,
)
from tillbook.operators.state import ORDER_KEY, PRODUCT_KEY, live
from tillbook.runtime import materialize

PAIR_KEY = ("product_a", "product_b", "store_id")
PRODUCTS_PER_BLOCK = 32
BASKETS_PER_PROBE = 256


def products_bought_together(
    orders: DataFrame, min_orders: int = 2, long_above: int = 256
) -> DataFrame:
    """Return product pairs that occur in at least ``min_orders`` of a store's live orders, with their lift.

    Baskets with more than ``long_above`` products are treated as long. This affects performance, not the result.
    """
    distinct_products = F.array_distinct(
        F.array_compact("line_items.product_id")
    ).alias("products")
    baskets = materialize(
        live(orders).select(*ORDER_KEY, distinct_products).where(F.size("products") > 0)
    )
    items = baskets.select(
        *ORDER_KEY,
        F.size("products").alias("size"),
        F.explode("products").alias("product_id"),
    )
    frequent_products = _get_frequent_products(items, min_orders)

    short_basket_items = items.where(F.col("size").between(2, long_above))
    long_basket_items = items.where(F.col("size") > long_above)
    pairs = _count_cooccurrences(
        skew_safe_join(short_basket_items, frequent_products, PRODUCT_KEY, "left_semi")
    )
    if not long_basket_items.isEmpty():
        pairs = _add_long_basket_counts(
            materialize(pairs), long_basket_items, min_orders
        )

    pairs = _with_product_order_counts(
        pairs.where(F.col("orders_both") >= min_orders), frequent_products
    )
    basket_counts = baskets.groupBy("store_id").agg(F.count("*").alias("baskets"))
    lift = (
        F.col("orders_both") / F.col("orders_a") * F.col("baskets") / F.col("orders_b")
    )
    return broadcast_join_if_small(pairs, basket_counts, ["store_id"], "inner").select(
        "store_id",
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def _get_frequent_products(items: DataFrame, min_orders: int) -> DataFrame:
    return (
        items.groupBy(*PRODUCT_KEY)
        .agg(F.count("*").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    # Each collected array is bounded by the number of line items in its source order row.
    baskets = items.groupBy(*ORDER_KEY).agg(
        F.sort_array(F.collect_list("product_id")).alias("products")
    )
    distinct_baskets = (
        baskets.where(F.size("products") > 1)
        .groupBy("store_id", "products")
        .agg(F.count("*").alias("weight"))
    )

    size = F.size("products")
    block_starts = distinct_baskets.withColumn(
        "start", F.explode(F.sequence(F.lit(1), size - 1, F.lit(PRODUCTS_PER_BLOCK)))
    )
    blocks = block_starts.withColumn(
        "products", F.slice("products", F.col("start"), size)
    ).repartition("products")
    with_product_a = blocks.select(
        "*",
        F.posexplode(F.slice("products", 1, PRODUCTS_PER_BLOCK)).alias(
            "pos", "product_a"
        ),
    )
    pairs = with_product_a.withColumn(
        "product_b", F.explode(F.slice("products", F.col("pos") + 2, size))
    )
    return pairs.groupBy(*PAIR_KEY).agg(F.sum("weight").alias("orders_both"))


def _add_long_basket_counts(
    short_basket_pairs: DataFrame, long_basket_items: DataFrame, min_orders: int
) -> DataFrame:
    """Add long-basket pair counts. Probing and expansion each yield a pair's full count, so only one is added."""
    product_counts = materialize(_get_frequent_products(long_basket_items, 1))
    long_basket_pairs = _count_cooccurrences(
        skew_safe_join(
            long_basket_items,
            product_counts.where(F.col("orders") >= min_orders),
            PRODUCT_KEY,
            "left_semi",
        )
    )
    counts = union_by_name(
        [
            short_basket_pairs,
            _count_pairs_in_long_baskets(
                short_basket_pairs, long_basket_items, product_counts
            ),
            long_basket_pairs.withColumnRenamed("orders_both", "count"),
        ]
    )
    return counts.groupBy(*PAIR_KEY).agg(
        (zero_if_null(F.max("orders_both")) + zero_if_null(F.max("count"))).alias(
            "orders_both"
        )
    )


def _count_pairs_in_long_baskets(
    pairs: DataFrame, long_basket_items: DataFrame, product_counts: DataFrame
) -> DataFrame:
    """Count each pair by probing the long baskets that contain its rarer product, salting to bound work per task."""
    num_salt_buckets = F.ceil(F.col("orders") / BASKETS_PER_PROBE)
    a_is_rarer = F.col("orders_a") <= F.col("orders_b")
    probes = (
        _with_product_order_counts(pairs, product_counts)
        .select(
            *PAIR_KEY,
            F.when(a_is_rarer, F.col("product_a"))
            .otherwise(F.col("product_b"))
            .alias("product_id"),
            F.when(a_is_rarer, F.col("product_b"))
            .otherwise(F.col("product_a"))
            .alias("other"),
            F.least("orders_a", "orders_b").alias("orders"),
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), num_salt_buckets - 1)))
    )
    salted_items = skew_safe_join(
        long_basket_items, product_counts, PRODUCT_KEY, "inner"
    ).select(
        *ORDER_KEY,
        "product_id",
        F.pmod(F.xxhash64("order_id"), num_salt_buckets).alias("share"),
    )
    candidates = probes.join(salted_items, [*PRODUCT_KEY, "share"])
    other_items = long_basket_items.withColumnRenamed("product_id", "other")
    return (
        candidates.join(other_items, ["other", *ORDER_KEY], "left_semi")
        .groupBy(*PAIR_KEY)
        .count()
    )


def _with_product_order_counts(
    pairs: DataFrame, product_counts: DataFrame
) -> DataFrame:
    """Add ``orders_a`` and ``orders_b``, keeping only pairs with both products in ``product_counts``."""
    for side in ("a", "b"):
        side_counts = product_counts.withColumnsRenamed(
            {"product_id": f"product_{side}", "orders": f"orders_{side}"}
        )
        pairs = skew_safe_join(
            pairs, side_counts, [f"product_{side}", "store_id"], "inner"
        )
    return pairs
