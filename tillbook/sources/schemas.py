"""Explicit schemas for the input tables, shared by all stores. Schema inference is never used."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = Mapping[str, str]

EVENT_ENVELOPE = {
    "event_id": "string",
    "store_id": "string",
    "topic": "string",
    "event_ts": "timestamp",
    "received_at": "timestamp",
}

CONFIG_SCHEMAS: dict[str, Schema] = {
    "stores": {
        "store_id": "string",
        "label": "string",
        "ordinal": "int",
        "tz": "string",
        "currency": "string",
    },
    "store_feeds": {
        "store_id": "string",
        "feed": "string",
        "cadence_minutes": "int",
        "account_ref": "string",
        "signing_secret": "string",
    },
    "courier_codes": {
        "code": "string",
        "shipping_partner": "string",
        "status": "string",
    },
}

HISTORY_SCHEMAS: dict[str, Schema] = {
    "order_events": {
        **EVENT_ENVELOPE,
        "order_id": "bigint",
        "order_ref": "string",
        "customer_id": "bigint",
        "created_at": "timestamp",
        "total_minor": "bigint",
        "cancelled_at": "timestamp",
        "line_items": "array<struct<product_id:bigint,quantity:bigint,amount_minor:bigint>>",
    },
    "fulfillment_events": {
        **EVENT_ENVELOPE,
        "fulfillment_id": "bigint",
        "order_id": "bigint",
        "status": "string",
        "awb": "string",
    },
    "gateway_events": {
        **EVENT_ENVELOPE,
        "payment_id": "string",
        "refund_id": "string",
        "settlement_id": "string",
        "order_id": "bigint",
        "order_ref": "string",
        "status": "string",
        "pay_method": "string",
        "amount_minor": "bigint",
        "fee_minor": "bigint",
    },
    "shipments": {
        "awb": "string",
        "store_id": "string",
        "shipping_partner": "string",
        "order_id": "bigint",
        "order_ref": "string",
        "shipped_at": "timestamp",
        "freight_minor": "bigint",
        "dest_zone": "string",
        "weight_grams": "bigint",
        "fetched_at": "timestamp",
    },
    "tracking_scans": {
        "awb": "string",
        "store_id": "string",
        "shipping_partner": "string",
        "code": "string",
        "event_ts": "timestamp",
        "hub": "string",
        "fetched_at": "timestamp",
    },
    "ad_snapshots": {
        "campaign_id": "string",
        "store_id": "string",
        "ad_account_id": "string",
        "campaign_name": "string",
        "spend_date": "date",
        "spend_minor": "bigint",
        "fetched_at": "timestamp",
    },
    "cod_remittances": {
        "line_id": "bigint",
        "store_id": "string",
        "shipping_partner": "string",
        "remittance_id": "string",
        "awb": "string",
        "collected_minor": "bigint",
        "fee_minor": "bigint",
        "remitted_at": "timestamp",
        "fetched_at": "timestamp",
    },
    "feed_health_log": {
        "run_id": "bigint",
        "store_id": "string",
        "feed": "string",
        "finished_at": "timestamp",
        "status": "string",
        "rows_written": "bigint",
        "message": "string",
    },
}

LANDING_SCHEMAS: dict[str, Schema] = {
    "webhook_inbox": {
        "delivery_id": "bigint",
        "store_id": "string",
        "feed": "string",
        "topic": "string",
        "event_id": "string",
        "received_at": "timestamp",
        "signature": "string",
        "body": "string",
    },
    "api_pages": {
        "page_id": "bigint",
        "store_id": "string",
        "resource": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
}

INPUT_SCHEMAS = {**CONFIG_SCHEMAS, **HISTORY_SCHEMAS, **LANDING_SCHEMAS}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling those missing from ``df`` with nulls."""
    existing_cols = set(df.columns)
    cast_exprs = [
        f"CAST({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in schema.items()
    ]
    return df.selectExpr(*cast_exprs)


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from unions and joins."""
    return conform_to_schema(spark.range(0).where(F.lit(False)), schema)
