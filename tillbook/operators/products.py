"""Product reports based on the current line items of live orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null, total, totals
from tillbook.operators.calendar import filter_period
from tillbook.operators.orders import explode_order_lines
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.operators.state import ORDER_KEY, PRODUCT_KEY, live
from tillbook.runtime import materialize


def get_sold_line_items(orders: DataFrame) -> DataFrame:
    """Return the line items of live orders, excluding those with a null ``product_id``."""
    return explode_order_lines(live(orders)).where(F.col("product_id").isNotNull())


def product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return units, sales and distinct order count for each product sold, with its title and stock on hand."""
    order_totals = (
        get_sold_line_items(orders)
        .groupBy(*ORDER_KEY, "product_id")
        .agg(
            total("quantity").alias("units"), total("amount_minor").alias("sales_minor")
        )
    )
    product_totals = order_totals.groupBy(*PRODUCT_KEY).agg(
        *totals("units", "sales_minor"), F.count("*").alias("orders")
    )
    return product_totals.join(products, list(PRODUCT_KEY), "left").select(
        "store_id", "product_id", "title", "on_hand", "units", "sales_minor", "orders"
    )


def stock_cover(
    products: DataFrame,
    orders: DataFrame,
    stores: DataFrame,
    end_date: date,
    lookback_days: int = 28,
    low_stock_days: int = 14,
) -> DataFrame:
    """Estimate days of stock cover per product from its sales rate over the ``lookback_days`` through ``end_date``."""
    recent_orders = filter_period(
        orders,
        stores,
        "created_at",
        end_date - timedelta(days=lookback_days - 1),
        end_date,
    )
    units_sold = (
        get_sold_line_items(recent_orders)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("quantity").alias("units"))
    )
    units = zero_if_null("units")
    on_hand = F.col("on_hand")
    days_of_cover = F.when(
        on_hand.isNotNull() & (units > 0),
        float(lookback_days) * F.greatest(on_hand, F.lit(0)) / units,
    )
    stock_state = (
        F.when(on_hand.isNull(), "unknown")
        .when(on_hand <= 0, "out")
        .when(units <= 0, "idle")
        .when(days_of_cover < low_stock_days, "low")
        .otherwise("ok")
    )
    return products.join(units_sold, list(PRODUCT_KEY), "left").select(
        "store_id",
        "product_id",
        "on_hand",
        units.alias(f"units_{lookback_days}d"),
        days_of_cover.alias("days_of_cover"),
        stock_state.alias("stock_state"),
    )


def best_sellers(orders: DataFrame, min_percent: float = 2.0) -> DataFrame:
    """Return products that account for at least ``min_percent`` of their store's units sold.

    Partial aggregation reduces the line items to catalogue size before the shuffle, so exact counts are affordable.
    """
    lines = get_sold_line_items(orders).where(F.col("quantity") > 0)
    units_sold = materialize(
        lines.groupBy(*PRODUCT_KEY).agg(F.sum("quantity").alias("units"))
    )
    store_units = units_sold.groupBy("store_id").agg(
        F.sum("units").alias("store_units")
    )
    joined = broadcast_join_if_small(units_sold, store_units, ["store_id"], "inner")
    return joined.where(
        F.col("units") * 100.0 >= F.col("store_units") * min_percent
    ).select("store_id", "product_id", "units", "store_units")
