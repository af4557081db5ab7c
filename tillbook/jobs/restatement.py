"""Publish the daily sales report as of a cutoff, then restate the days affected by later events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.calendar import filter_period, with_business_date
from tillbook.operators.finance import (
    STORE_DAY_KEY,
    aggregate_daily_sales,
    aggregate_daily,
    sales_facts,
)
from tillbook.operators.relational import (
    broadcast_join_if_small,
    range_pruned_semi_join,
)
from tillbook.operators.state import ORDER_KEY, current_orders
from tillbook.runtime import materialize
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse

SALES_REPORT = TableSpec(
    "daily_sales_report",
    {
        "store_id": "string",
        "business_date": "date",
        "orders": "bigint",
        "sales_minor": "bigint",
    },
    STORE_DAY_KEY,
    per_store=False,
)


def publish(warehouse: Warehouse, cutoff: datetime) -> None:
    """Overwrite the report using the events received before ``cutoff``."""
    events = warehouse.log("order_events").where(F.col("received_at") < cutoff)
    warehouse.table(SALES_REPORT).replace(
        aggregate_daily_sales(current_orders(events), warehouse.stores())
    )


def refresh(warehouse: Warehouse, since: datetime) -> None:
    """Recompute every current or past business date of the orders with an event received at or after ``since``.

    Order state is rebuilt only for orders with an event dated to one of those days. The time filters for both the new
    events and the affected days are pushed down to the scan.
    """
    stores = warehouse.stores()
    events = warehouse.log("order_events")
    changed_order_events = range_pruned_semi_join(
        events, events.where(F.col("received_at") >= since), ORDER_KEY
    )
    affected_days = materialize(
        with_business_date(changed_order_events, stores, "created_at")
        .select(*STORE_DAY_KEY)
        .distinct()
    )
    start_date, end_date = affected_days.agg(
        F.min("business_date"), F.max("business_date")
    ).first()
    if start_date is None:
        return
    candidates = _filter_to_days(
        filter_period(events, stores, "created_at", start_date, end_date), affected_days
    )
    orders = current_orders(range_pruned_semi_join(events, candidates, ORDER_KEY))
    # Union in the affected days so that a day with no remaining orders gets a zero row, which supersedes the stale one.
    warehouse.table(SALES_REPORT).upsert(
        aggregate_daily(
            _filter_to_days(sales_facts(orders, stores), affected_days), affected_days
        )
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return a snapshot of the current report. Later refreshes do not affect the returned DataFrame."""
    return warehouse.table(SALES_REPORT).read().where(F.col("orders") > 0)


def _filter_to_days(df: DataFrame, days: DataFrame) -> DataFrame:
    return broadcast_join_if_small(df, days, STORE_DAY_KEY, "left_semi")
