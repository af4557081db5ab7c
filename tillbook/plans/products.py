"""Reports on products and inventory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, products
from tillbook.plans.defaults import MONTH_LAST
from tillbook.sources.warehouse import Warehouse


def product_sales(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report units, sales, orders and current stock per product, excluding cancelled orders."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return products.product_sales(warehouse.orders(), warehouse.products())


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    end_date: date = MONTH_LAST,
    lookback_days: int = 28
) -> DataFrame:
    """Estimate days of stock cover per product and flag low or idle stock."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    orders = warehouse.orders_near(
        end_date - timedelta(days=lookback_days - 1), end_date
    )
    return products.stock_cover(
        warehouse.products(), orders, warehouse.stores(), end_date, lookback_days
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Find the products that account for at least 2% of their store's units sold."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return products.best_sellers(warehouse.orders())


def products_bought_together(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    min_orders: int = 2
) -> DataFrame:
    """Find product pairs frequently ordered together in each store, as candidates for bundles."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return baskets.products_bought_together(warehouse.orders(), min_orders)
