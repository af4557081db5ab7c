"""Export an accounting period's orders as plain Parquet, partitioned by store, for downstream tools."""

import uuid
from datetime import date

from pyspark.sql import DataFrame

from tillbook.operators.calendar import filter_period
from tillbook.operators.registry import with_currency
from tillbook.sources import schemas
from tillbook.sources.files import Location
from tillbook.sources.warehouse import Warehouse

EXPORT_SCHEMA = {
    "store_id": "string",
    "order_id": "bigint",
    "business_date": "date",
    "currency": "string",
    "order_ref": "string",
    "customer_id": "bigint",
    "created_at": "timestamp",
    "total_minor": "bigint",
    "cancelled_at": "timestamp",
}


def folder(warehouse: Warehouse, start_date: date, end_date: date) -> Location:
    """Return a period's export directory, which contains only that export's ``store_id=<store>`` partitions."""
    return _export_location(warehouse) / f"{start_date}_{end_date}"


def run(warehouse: Warehouse, start_date: date, end_date: date) -> None:
    """Export the orders created from ``start_date`` through ``end_date`` in each store's time zone.

    Only this period's export is replaced. The new export is fully written to a staging directory before it is swapped
    in. The previous one is archived in a hidden directory as an audit trail of earlier exports.
    """
    stores = warehouse.stores()
    suffix = f"{start_date}_{end_date}-{uuid.uuid4().hex}"
    orders = filter_period(
        warehouse.orders_near(start_date, end_date),
        stores,
        "created_at",
        start_date,
        end_date,
    )
    export_df = schemas.conform_to_schema(
        with_currency(orders, stores), EXPORT_SCHEMA
    ).hint("rebalance", "store_id")
    staging_dir = _export_location(warehouse) / f"_staging-{suffix}"
    target_dir = folder(warehouse, start_date, end_date)
    export_df.write.partitionBy("store_id").parquet(staging_dir.path)
    if target_dir.exists():
        target_dir.rename(_export_location(warehouse) / f"_replaced-{suffix}")
    staging_dir.rename(target_dir)


def read(warehouse: Warehouse, start_date: date, end_date: date) -> DataFrame:
    """Read the latest export for a period."""
    reader = warehouse.spark.read.schema(schemas.to_ddl(EXPORT_SCHEMA))
    return reader.parquet(folder(warehouse, start_date, end_date).path).select(
        *EXPORT_SCHEMA
    )


def _export_location(warehouse: Warehouse) -> Location:
    return Location(warehouse.spark, warehouse.tables_dir) / "order_exports"
