"""Check the health of every expected feed at a given time and record an alert for each unhealthy one."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.health import STORE_FEED_KEY, feed_health, with_failure_counts
from tillbook.runtime import materialize
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse

ALERTS = TableSpec(
    "feed_alerts",
    {
        "store_id": "string",
        "feed": "string",
        "checked_at": "timestamp",
        "health": "string",
        "last_run_at": "timestamp",
        "last_ok_at": "timestamp",
        "failures_since_ok": "bigint",
    },
    (*STORE_FEED_KEY, "checked_at"),
    per_store=False,
)


def run(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Insert any missing alerts for ``as_of`` and return the health of all feeds."""
    runs = warehouse.runs()
    feed_statuses = materialize(feed_health(runs, warehouse.store_feeds(), as_of))
    health = materialize(
        with_failure_counts(feed_statuses, runs).drop("last_ok_run_id")
    )
    alerts = health.where(F.col("health") != "healthy").withColumn(
        "checked_at", F.lit(as_of)
    )
    warehouse.table(ALERTS).insert_missing(alerts)
    return health
