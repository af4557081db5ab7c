"""Match new orders to their payments to show which are still unpaid.

A stream-stream join would require a watermark and would not emit unpaid orders until it passed. Here an order appears
as unpaid immediately, and its row is upserted whenever either side receives new events, however late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.times import MINUTE, micros_between
from tillbook.operators.relational import first_per_key, skew_safe_join, union_by_name
from tillbook.operators.state import ORDER_KEY
from tillbook.runtime import cached
from tillbook.sources import schemas
from tillbook.sources.table import TableSpec, upsert_concurrently
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.intake import Intake
from tillbook.streaming.summaries import lookup_stored_versions

MATCHES = TableSpec(
    "live_order_payments",
    {
        "store_id": "string",
        "order_id": "bigint",
        "ordered_at": "timestamp",
        "total_minor": "bigint",
        "payment_id": "string",
        "paid_at": "timestamp",
        "paid_in_time": "boolean",
    },
    ORDER_KEY,
    per_store=False,
)
SEEN_CREATIONS = TableSpec(
    "live_order_payments_creations",
    {**schemas.EVENT_ENVELOPE, "order_id": "bigint", "total_minor": "bigint"},
    ORDER_KEY,
    lambda creations: first_per_key(
        creations, ORDER_KEY, "event_ts", "event_id", "received_at"
    ),
    per_store=False,
    indexed=True,
)
SEEN_CAPTURES = TableSpec(
    "live_order_payments_captures",
    {
        "order_id": "bigint",
        "store_id": "string",
        "payment_id": "string",
        "event_ts": "timestamp",
    },
    (*ORDER_KEY, "payment_id", "event_ts"),
    lambda captures: captures.drop("load").distinct(),
    per_store=False,
    indexed=True,
)
TABLES = (MATCHES, SEEN_CREATIONS, SEEN_CAPTURES)


def start(
    warehouse: Warehouse, source_config: Intake = Intake(), within_minutes: int = 30
) -> StreamingQuery:
    """Stream the order and gateway logs in one query, and recompute matches for the orders in each batch."""
    creations = source_config.stream(warehouse, "order_events").where(
        F.col("topic") == "orders/create"
    )
    captures = source_config.stream(warehouse, "gateway_events").where(
        F.col("topic").isin("payment.captured", "order.paid")
    )
    events = union_by_name(
        [creations, captures.dropna(subset=["order_id", "payment_id"])]
    )
    required_columns = {**SEEN_CREATIONS.schema, **SEEN_CAPTURES.schema}

    def process_batch(batch: DataFrame, _run_id: str) -> None:
        is_creation = F.col("topic") == "orders/create"
        with cached(batch):
            join_inputs, upserts = [], []
            for spec, predicate in (
                (SEEN_CREATIONS, is_creation),
                (SEEN_CAPTURES, ~is_creation),
            ):
                table, incoming = warehouse.table(spec), batch.where(predicate).select(
                    *spec.schema
                )
                join_inputs.append(
                    spec.current(
                        union_by_name(
                            [lookup_stored_versions(table, batch, ORDER_KEY), incoming]
                        )
                    )
                )
                upserts.append((table, spec.pruned(incoming)))
            upsert_concurrently(
                [
                    *upserts,
                    (
                        warehouse.table(MATCHES),
                        match_payments(*join_inputs, within_minutes),
                    ),
                ]
            )

    return source_config.start(
        warehouse, MATCHES.name, events.select(*required_columns), process_batch
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return every order processed so far, with its payment if one was captured within the time limit."""
    return warehouse.table(MATCHES).read()


def match_payments(
    creations: DataFrame, captures: DataFrame, within_minutes: int
) -> DataFrame:
    """Left join each order to its earliest capture within ``within_minutes`` after creation.

    ``creations`` must contain one row per order.
    """
    orders = creations.select(
        *ORDER_KEY, F.col("event_ts").alias("ordered_at"), "total_minor"
    )
    first_payment = F.min(
        F.struct(F.col("event_ts").alias("paid_at"), "payment_id")
    ).alias("payment")
    paid_orders = (
        skew_safe_join(captures, orders, ORDER_KEY, "inner")
        .where(
            micros_between("ordered_at", "event_ts").between(0, within_minutes * MINUTE)
        )
        .groupBy(*ORDER_KEY)
        .agg(first_payment)
    )
    matches = orders.join(paid_orders, list(ORDER_KEY), "left")
    return matches.select(
        *orders.columns, "payment.*", F.isnotnull("payment").alias("paid_in_time")
    )
