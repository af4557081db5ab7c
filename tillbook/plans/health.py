"""Feed health reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import health
from tillbook.operators.relational import union_by_name
from tillbook.plans.defaults import AS_OF
from tillbook.sources.warehouse import Warehouse


def go_live_check(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether each registered store has received an order webhook and all six of its feeds are healthy."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    feed_health = health.feed_health(warehouse.runs(), warehouse.store_feeds(), as_of)
    return health.store_readiness(
        warehouse.stores(), feed_health, warehouse.log("order_events"), as_of
    )


def feed_incidents(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Group consecutive failed runs of a feed into incidents, with their cause and time to recovery."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return health.feed_incidents(warehouse.runs())


def ingest_latency(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Measure webhook delivery latency and the share of deliveries that meet the 10-second target."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    event_logs = [
        warehouse.log(name)
        for name in ("order_events", "fulfillment_events", "gateway_events")
    ]
    return health.ingest_latency(union_by_name(event_logs))


def late_arrivals(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """List the store-days whose reports need recomputing because of late-arriving order events."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return health.late_arrivals(warehouse.log("order_events"), warehouse.stores())
