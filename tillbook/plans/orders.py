"""Reports on individual orders and their fulfillments."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import orders
from tillbook.operators.registry import filter_active_store
from tillbook.sources.warehouse import Warehouse


def order_history(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 history of each order's totals and cancellation, for audits and point-in-time reports."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return orders.order_history(warehouse.log("order_events"))


def recent_orders(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    requested_store_id: str = "store-03",
    saved_store_id: str = "store-05",
    offset: int = 10,
    page_size: int = 25,
) -> DataFrame:
    """Return one page of the active store's most recent orders."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return orders.recent_orders(
        filter_active_store(
            warehouse.orders(), warehouse.stores(), requested_store_id, saved_store_id
        ),
        offset,
        page_size,
    )


def current_fulfillments(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the latest status and waybill number for each fulfillment."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return warehouse.fulfillments().select(
        "store_id", "fulfillment_id", "order_id", "status", "awb", "event_ts"
    )
