"""Deduplicate events and fetched versions into the current state of each order, payment, shipment and so on.

Every rule depends only on row content, so arrival order, duplicates and batch boundaries do not affect the result.
This makes all loads idempotent. ``landed_id`` identifies the webhook delivery or API page that a version came from,
and is null for historical data; ``pos`` is the record's position within its page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import first_per_key

# Each key starts with its most selective column, because Spark's sort compares a prefix of the first column first.
ORDER_KEY = ("order_id", "store_id")
FULFILLMENT_KEY = ("fulfillment_id", "store_id")
PAYMENT_KEY = ("payment_id", "store_id")
REFUND_KEY = ("refund_id", "store_id")
PAYOUT_KEY = ("settlement_id", "store_id")
SHIPMENT_KEY = ("awb", "shipping_partner", "store_id")
SCAN_KEY = (*SHIPMENT_KEY, "event_ts", "status")
AD_SPEND_KEY = ("campaign_id", "spend_date", "ad_account_id", "store_id")
PRODUCT_KEY = ("product_id", "store_id")
CUSTOMER_KEY = ("customer_id", "store_id")
REMITTANCE_KEY = ("line_id", "store_id")
RUN_KEY = ("run_id", "store_id")
DELIVERY_KEY = ("delivery_id", "store_id")

_EVENT_SORT_COLUMNS = ("event_ts", "event_id", "received_at", "landed_id")
_IMMUTABLE_PAYMENT_FIELDS = (
    "status",
    "event_ts",
    "amount_minor",
    "pay_method",
    "order_ref",
)
_LATE_ARRIVING_PAYMENT_FIELDS = ("order_id", "fee_minor", "settlement_id")


def order_event_precedence() -> list[Column]:
    """Return the latest-first ordering for order events. On timestamp ties: cancellation, then update, then creation."""
    topic = F.col("topic")
    return _latest_event_ordering(
        F.when(topic == "orders/create", 0)
        .when(topic == "orders/cancelled", 2)
        .otherwise(1)
    )


def current_orders(events: DataFrame) -> DataFrame:
    """Return the latest snapshot of each order, including cancelled orders."""
    return first_per_key(events, ORDER_KEY, *order_event_precedence())


def live(orders: DataFrame) -> DataFrame:
    """Filter current orders to those that are not cancelled."""
    return orders.where(F.col("cancelled_at").isNull())


def current_fulfillments(events: DataFrame) -> DataFrame:
    """Return the latest snapshot of each fulfillment. On timestamp ties, an update takes precedence over a creation."""
    return first_per_key(
        events,
        FULFILLMENT_KEY,
        *_latest_event_ordering(F.col("topic") != "fulfillments/create"),
    )


def filter_payment_status_events(events: DataFrame) -> DataFrame:
    """Return the gateway events for captured or failed payments, regardless of topic."""
    return events.where(
        F.col("payment_id").isNotNull() & F.col("status").isin("captured", "failed")
    )


def current_payments(events: DataFrame) -> DataFrame:
    """Return one row per payment. Captures override failures, and the earliest event sets time, amount and method.

    The order ID, fee and settlement ID often arrive late from the gateway, so each takes its latest non-null value.
    """
    aggregated_df = (
        filter_payment_status_events(events)
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.min_by(
                F.struct(*_IMMUTABLE_PAYMENT_FIELDS), _first_event_sort_key()
            ).alias("first"),
            *[
                F.max_by(field, _latest_value_sort_key(field)).alias(field)
                for field in _LATE_ARRIVING_PAYMENT_FIELDS
            ],
        )
    )
    return aggregated_df.select(
        "store_id", "payment_id", "first.*", *_LATE_ARRIVING_PAYMENT_FIELDS
    )


def decisive_payment_events(events: DataFrame) -> DataFrame:
    """Compact each payment's events to the at most four that can still affect its state, whatever arrives later."""
    event_struct = F.struct(*events.columns)
    late_fields = [
        field for field in _LATE_ARRIVING_PAYMENT_FIELDS if field in events.columns
    ]
    agg_exprs = [
        F.min_by(event_struct, _first_event_sort_key()),
        *[
            F.max_by(event_struct, _latest_value_sort_key(field))
            for field in late_fields
        ],
    ]
    compacted_df = (
        filter_payment_status_events(events)
        .groupBy(*PAYMENT_KEY)
        .agg(F.array_distinct(F.array(*agg_exprs)).alias("picks"))
    )
    return compacted_df.select(F.inline("picks"))


def captures(payments: DataFrame) -> DataFrame:
    """Return captured payments. Failures never affect a capture, so this filter can also run before aggregation."""
    return payments.where(F.col("status") == "captured")


def current_refunds(events: DataFrame) -> DataFrame:
    """Return the earliest event for each refund."""
    refund_events = events.where(
        (F.col("topic") == "refund.created") & F.col("refund_id").isNotNull()
    )
    return first_per_key(refund_events, REFUND_KEY, *_EVENT_SORT_COLUMNS)


def current_payouts(events: DataFrame) -> DataFrame:
    """Return the earliest event for each payout."""
    payout_events = events.where(
        (F.col("topic") == "settlement.processed") & F.col("settlement_id").isNotNull()
    )
    return first_per_key(payout_events, PAYOUT_KEY, *_EVENT_SORT_COLUMNS)


def current_shipments(versions: DataFrame) -> DataFrame:
    """Return the latest fetched version of each waybill, preferring a copy with a backfilled order ID on ties."""
    return first_per_key(
        versions, SHIPMENT_KEY, *_latest_fetch_ordering(), F.desc("order_id")
    )


def distinct_scans(sightings: DataFrame, *further: Column) -> DataFrame:
    """Deduplicate scans by waybill, time and status, with the earliest ``first_seen_at`` and ``further`` aggregates."""
    return sightings.groupBy(*SCAN_KEY).agg(
        F.min("first_seen_at").alias("first_seen_at"), *further
    )


def current_ad_spend(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per campaign and day. Snapshots are cumulative, so they must not be summed."""
    return first_per_key(snapshots, AD_SPEND_KEY, *_latest_fetch_ordering())


def current_products(records: DataFrame) -> DataFrame:
    """Return the most recently updated record for each product, even if an older version was fetched later."""
    return first_per_key(
        records, PRODUCT_KEY, F.desc("updated_at"), *_latest_fetch_ordering()
    )


def current_customers(records: DataFrame) -> DataFrame:
    """Return the most recently updated record for each customer, even if an older version was fetched later."""
    return first_per_key(
        records, CUSTOMER_KEY, F.desc("updated_at"), *_latest_fetch_ordering()
    )


def remittance_lines(statements: DataFrame) -> DataFrame:
    """Deduplicate the lines of the couriers' cash-on-delivery statements, keeping the earliest fetch."""
    return first_per_key(statements, REMITTANCE_KEY, "fetched_at")


def current_runs(entries: DataFrame) -> DataFrame:
    """Return the latest log entry for each run. A replayed run logs another entry with the same ID."""
    return first_per_key(entries, RUN_KEY, F.desc("finished_at"))


def quarantined_deliveries(versions: DataFrame) -> DataFrame:
    """Deduplicate quarantined deliveries, preserving the replay outcome even if a loader rejects the delivery again."""
    return first_per_key(
        versions, DELIVERY_KEY, F.col("replay_outcome").isNull(), F.desc("load")
    )


def _latest_event_ordering(topic_rank: Column) -> list[Column]:
    return [
        F.desc("event_ts"),
        topic_rank.desc(),
        F.desc("event_id"),
        F.desc("received_at"),
        F.asc("landed_id"),
    ]


def _latest_fetch_ordering() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("landed_id"), F.desc("pos")]


def _first_event_sort_key() -> Column:
    """Sort captures first, then by time. Order ID backfill rows have no timestamp and sort after real events."""
    return F.struct(
        F.col("status") != "captured", F.col("event_ts").isNull(), *_EVENT_SORT_COLUMNS
    )


def _latest_value_sort_key(field: str) -> Column:
    return F.struct(
        F.col("status") == "captured", F.col(field).isNotNull(), *_EVENT_SORT_COLUMNS
    )
