"""Onboard newly registered stores: create their tables and run their initial load."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import totals
from tillbook.jobs import run_log, sync, webhook_loader
from tillbook.operators.registry import find_stores_without_rows
from tillbook.operators.relational import union_by_name
from tillbook.runtime import run_concurrently
from tillbook.sources import catalog
from tillbook.sources.warehouse import Warehouse

# Tables created for every new store, each paired with its main amount column.
CORE_TABLES = (
    (catalog.ORDERS, "total_minor"),
    (catalog.PAYMENTS, "amount_minor"),
    (catalog.AD_SPEND, "spend_minor"),
    (catalog.SHIPMENTS, "freight_minor"),
)


def find_new_stores(warehouse: Warehouse) -> list[str]:
    """Return the registered stores with no historical orders. Loading them does not change the result."""
    return find_stores_without_rows(
        warehouse.stores(), warehouse.inputs.read("order_events")
    )


def run(warehouse: Warehouse, store_ids: Sequence[str]) -> None:
    """Create the given stores' tables and load all their landed data. No files or rows are written for other stores."""
    if not store_ids:
        return
    store_filter = F.col("store_id").isin(list(store_ids))
    run_name = run_log.generate_run_id()
    deliveries, api_pages = (
        warehouse.inputs.read(table).where(store_filter)
        for table in ("webhook_inbox", "api_pages")
    )
    tasks = [
        partial(
            sync.load,
            warehouse,
            sync.EVERYTHING,
            api_pages,
            f"{run_name}/pages",
            all_stores=False,
        ),
        partial(
            webhook_loader.load,
            warehouse,
            webhook_loader.EVERYTHING,
            deliveries,
            f"{run_name}/webhooks",
        ),
        *[
            partial(warehouse.table(spec).create_stores, store_ids)
            for spec, _ in CORE_TABLES
        ],
    ]
    run_concurrently(warehouse.spark, tasks)


def summary(warehouse: Warehouse, store_ids: Sequence[str]) -> DataFrame:
    """Return the loaded row count and total amount per store and core table."""
    loaded_only = warehouse.without_history()
    table_names = F.explode(F.lit([spec.name for spec, _ in CORE_TABLES])).alias(
        "table_name"
    )
    table_dfs = [
        loaded_only.table(spec)
        .read()
        .select(
            "store_id",
            F.lit(spec.name).alias("table_name"),
            F.lit(1).alias("row_count"),
            F.col(amount_col).alias("amount_minor"),
        )
        for spec, amount_col in CORE_TABLES
    ]
    store_rows = union_by_name(
        [warehouse.stores().select("store_id", table_names), *table_dfs]
    ).where(F.col("store_id").isin(list(store_ids)))
    return store_rows.groupBy("store_id", "table_name").agg(
        *totals("row_count", "amount_minor")
    )
