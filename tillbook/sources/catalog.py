"""Specs for the tables populated from feeds. Tables derived by a single job are declared in that job's module."""

from functools import partial

from tillbook.operators import state
from tillbook.sources.schemas import EVENT_ENVELOPE, HISTORY_SCHEMAS
from tillbook.sources.table import TableSpec

_WEBHOOK_METADATA_SCHEMA = {"landed_id": "bigint"}
_API_METADATA_SCHEMA = {"fetched_at": "timestamp", "landed_id": "bigint", "pos": "int"}
_changelog_spec = partial(TableSpec, logged=True)

ORDERS = _changelog_spec(
    "orders",
    {**HISTORY_SCHEMAS["order_events"], **_WEBHOOK_METADATA_SCHEMA},
    state.ORDER_KEY,
    state.current_orders,
)
FULFILLMENTS = _changelog_spec(
    "fulfillments",
    {**HISTORY_SCHEMAS["fulfillment_events"], **_WEBHOOK_METADATA_SCHEMA},
    state.FULFILLMENT_KEY,
    state.current_fulfillments,
)
PAYMENTS = _changelog_spec(
    "payments",
    {
        name: dtype
        for name, dtype in {
            **HISTORY_SCHEMAS["gateway_events"],
            **_WEBHOOK_METADATA_SCHEMA,
        }.items()
        if name != "refund_id"
    },
    state.PAYMENT_KEY,
    state.current_payments,
    prune=state.decisive_payment_events,
)
REFUNDS = _changelog_spec(
    "refunds",
    {
        **EVENT_ENVELOPE,
        "refund_id": "string",
        "payment_id": "string",
        "amount_minor": "bigint",
        **_WEBHOOK_METADATA_SCHEMA,
    },
    state.REFUND_KEY,
    state.current_refunds,
)
PAYOUTS = _changelog_spec(
    "payouts",
    {
        **EVENT_ENVELOPE,
        "settlement_id": "string",
        "amount_minor": "bigint",
        **_WEBHOOK_METADATA_SCHEMA,
    },
    state.PAYOUT_KEY,
    state.current_payouts,
)
AD_SPEND = _changelog_spec(
    "ad_spend",
    {**HISTORY_SCHEMAS["ad_snapshots"], **_API_METADATA_SCHEMA},
    state.AD_SPEND_KEY,
    state.current_ad_spend,
)
SHIPMENTS = _changelog_spec(
    "shipments",
    {**HISTORY_SCHEMAS["shipments"], **_API_METADATA_SCHEMA},
    state.SHIPMENT_KEY,
    state.current_shipments,
)
SCANS = TableSpec(
    "scans",
    {
        "store_id": "string",
        "shipping_partner": "string",
        "awb": "string",
        "event_ts": "timestamp",
        "status": "string",
        "first_seen_at": "timestamp",
    },
    state.SCAN_KEY,
    state.distinct_scans,
)
PRODUCTS = TableSpec(
    "products",
    {
        "store_id": "string",
        "product_id": "bigint",
        "title": "string",
        "price_minor": "bigint",
        "on_hand": "bigint",
        "updated_at": "timestamp",
        **_API_METADATA_SCHEMA,
    },
    state.PRODUCT_KEY,
    state.current_products,
)
CUSTOMERS = TableSpec(
    "customers",
    {
        "store_id": "string",
        "customer_id": "bigint",
        "name": "string",
        "email": "string",
        "phone": "string",
        "updated_at": "timestamp",
        **_API_METADATA_SCHEMA,
    },
    state.CUSTOMER_KEY,
    state.current_customers,
)

HEALTH_LOG = _changelog_spec(
    "health_log",
    HISTORY_SCHEMAS["feed_health_log"],
    state.RUN_KEY,
    state.current_runs,
    per_store=False,
)
QUARANTINED_DELIVERIES = TableSpec(
    "quarantined_deliveries",
    {
        "delivery_id": "bigint",
        "store_id": "string",
        "feed": "string",
        "topic": "string",
        "received_at": "timestamp",
        "reason": "string",
        "body": "string",
        **dict.fromkeys(
            ["event_id", "signature", "replay_reason", "replay_outcome"], "string"
        ),
    },
    state.DELIVERY_KEY,
    state.quarantined_deliveries,
)
QUARANTINED_PULLS = TableSpec(
    "quarantined_pulls",
    {
        "page_id": "bigint",
        "pos": "int",
        "store_id": "string",
        "resource": "string",
        "fetched_at": "timestamp",
        "reason": "string",
        "body": "string",
    },
    ("page_id", "pos", "store_id"),
)

FEED_TABLES = (
    ORDERS,
    FULFILLMENTS,
    PAYMENTS,
    REFUNDS,
    PAYOUTS,
    AD_SPEND,
    SHIPMENTS,
    SCANS,
    PRODUCTS,
    CUSTOMERS,
)
