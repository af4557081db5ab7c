"""Customer reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import customers
from tillbook.sources.warehouse import Warehouse


def customer_summary(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report each customer's order count, sales and first and last order, excluding cancelled orders."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return customers.customer_summary(warehouse.orders(), warehouse.customers())


def cohort_retention(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report retention and cumulative sales for each monthly cohort of new customers."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return customers.cohort_retention(warehouse.orders(), warehouse.stores())


def approx_active_buyers(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Estimate each store's distinct buyers over a trailing 30-day window, as a daily series for charting."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return customers.active_buyers(warehouse.orders(), warehouse.stores())


def customer_identities(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Merge a store's accounts that share an email or phone, directly or transitively, and report totals per identity."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return customers.resolve_customer_identities(
        warehouse.customers(), warehouse.orders()
    )
