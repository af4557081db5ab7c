"""Order-level views: line items, version history and recent orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.relational import first_per_key
from tillbook.operators.runs import collapse_runs
from tillbook.operators.state import ORDER_KEY, order_event_precedence

ORDER_FIELDS = ("order_ref", "customer_id", "created_at", "total_minor", "cancelled_at")


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line item, numbered from 1. Duplicate lines are preserved."""
    lines = orders.select(
        "store_id", "order_id", F.posexplode("line_items").alias("pos", "line")
    )
    return lines.select(
        "store_id", "order_id", (F.col("pos") + 1).alias("line_no"), "line.*"
    )


def order_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's total and cancellation status, with contiguous validity periods."""
    deduplicated = first_per_key(
        events, [*ORDER_KEY, "event_ts"], *order_event_precedence()
    )
    states = deduplicated.select(
        *ORDER_KEY,
        "event_ts",
        "total_minor",
        F.isnotnull("cancelled_at").alias("cancelled")
    )
    return collapse_runs(
        states, ORDER_KEY, ["event_ts"], ["total_minor", "cancelled"]
    ).select(
        "store_id",
        "order_id",
        F.col("run_no").cast("int").alias("version_no"),
        "total_minor",
        "cancelled",
        F.col("event_ts").alias("valid_from"),
        F.col("next_run_at").alias("valid_to"),
    )


def recent_orders(orders: DataFrame, offset: int, page_size: int) -> DataFrame:
    """Return a page of a single store's orders, newest first. Each task emits at most ``offset + page_size`` rows."""
    newest_first = [F.desc("created_at"), F.desc("order_id")]
    latest_orders = orders.orderBy(*newest_first).limit(offset + page_size)
    ranked = latest_orders.withColumn(
        "row_no",
        F.row_number().over(Window.partitionBy("store_id").orderBy(*newest_first)),
    )
    return ranked.where(F.col("row_no") > offset).select(
        "store_id", "order_id", "row_no", *ORDER_FIELDS
    )
