"""Provisional count and value of new orders per store and hour. The daily reports are the source of truth."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.times import HOUR, micros_between, period_start, add_micros
from tillbook.operators.relational import first_per_key
from tillbook.operators.state import ORDER_KEY
from tillbook.sources.schemas import EVENT_ENVELOPE
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.intake import Intake
from tillbook.streaming.summaries import (
    FactSource,
    apply_batch,
    read_summary,
    summary_spec,
)

HOURLY_SALES = summary_spec(
    "live_hourly_sales",
    {"store_id": "string", "window_start": "timestamp", "window_end": "timestamp"},
    ["orders", "sales_minor"],
)
COUNTED_CREATIONS = TableSpec(
    "live_hourly_sales_creations",
    {**EVENT_ENVELOPE, "order_id": "bigint", "total_minor": "bigint"},
    ORDER_KEY,
    lambda creations: first_per_key(creations, ORDER_KEY, "received_at", "event_id"),
    per_store=False,
    indexed=True,
)
TABLES = (HOURLY_SALES, COUNTED_CREATIONS)


def start(
    warehouse: Warehouse, source_config: Intake = Intake(), lateness_hours: int = 2
) -> StreamingQuery:
    """Aggregate orders by hour, using each order's first creation event received within ``lateness_hours``.

    Lateness is computed per row from ``event_ts`` and ``received_at``. A watermark would make it depend on
    micro-batch boundaries.
    """
    is_on_time = micros_between("event_ts", "received_at") <= lateness_hours * HOUR
    creations = source_config.stream(warehouse, "order_events").where(
        (F.col("topic") == "orders/create") & is_on_time
    )
    process_batch = partial(
        apply_batch,
        warehouse,
        HOURLY_SALES,
        [FactSource(COUNTED_CREATIONS, _to_hourly_measures)],
    )
    return source_config.start(
        warehouse,
        HOURLY_SALES.name,
        creations.select(*COUNTED_CREATIONS.schema),
        process_batch,
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return the current hourly totals, including windows that are still open."""
    return read_summary(warehouse.table(HOURLY_SALES))


def _to_hourly_measures(creations: DataFrame) -> DataFrame:
    window_start = period_start("event_ts", HOUR)
    return creations.select(
        "store_id",
        window_start.alias("window_start"),
        add_micros(window_start, HOUR).alias("window_end"),
        F.lit(1).alias("orders"),
        F.col("total_minor").alias("sales_minor"),
    )
