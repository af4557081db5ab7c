"""Builders for small test datasets and their rows. All stores, secrets and payloads are synthetic."""

import hashlib
import hmac
import json
import os
import time
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import Warehouse
from tillbook.sources import schemas
from tillbook.sources.table import TableSpec

START = datetime(2024, 4, 10, 6, tzinfo=UTC)
# One microsecond, in hours.
MICROSECOND_IN_HOURS = 1 / 3_600_000_000
SHOP = "store-03"
OTHER_SHOP = "store-05"
NEW_SHOP = "store-31"
IDLE_SHOP = "store 32/b"
UNREGISTERED = "store-99"

STORES = [
    {
        "store_id": store,
        "label": store.title(),
        "ordinal": ordinal,
        "tz": tz,
        "currency": currency,
    }
    for store, ordinal, tz, currency in [
        (SHOP, 2, "Asia/Kolkata", "INR"),
        (OTHER_SHOP, 1, "America/New_York", "USD"),
        (NEW_SHOP, 3, "Europe/London", "GBP"),
        (IDLE_SHOP, 4, "Asia/Kolkata", "INR"),
    ]
]
CADENCES = {
    "orders": 60,
    "ads": 360,
    "payments": 60,
    "velocity": 60,
    "itl": 60,
    "reconcile": 1440,
}
ACCOUNTS = {
    (SHOP, "ads"): " ACT_1",
    (OTHER_SHOP, "ads"): "act_",
    (SHOP, "orders"): "https://Shop.example/",
}
STATUS_CODES = {
    "PU": "picked_up",
    "IT": "in_transit",
    "OFD": "out_for_delivery",
    "NDR": "attempt_failed",
    "DL": "delivered",
    "RT": "returning",
    "RD": "returned",
}

_id_counter = count(1)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START``."""
    return START + timedelta(hours=hours)


def make_secret(store: str, feed: str) -> str:
    return f"made-up-{store}-{feed}"


def sign(secret: str, body: str) -> str:
    return hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


class SampleDataset:
    """An input directory seeded with four stores and their configuration. Add more files with ``land``."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.path = str(root / "data")
        self.tables = root / "data" / "tables"
        self._files = count()
        self._created = time.time()
        self.land("stores", STORES)
        self.land(
            "store_feeds",
            [
                {
                    "store_id": store,
                    "feed": feed,
                    "cadence_minutes": minutes,
                    "account_ref": ACCOUNTS.get((store, feed)),
                    "signing_secret": make_secret(store, feed),
                }
                for store in (SHOP, OTHER_SHOP, NEW_SHOP, IDLE_SHOP)
                for feed, minutes in CADENCES.items()
            ],
        )
        self.land(
            "courier_codes",
            [
                {"shipping_partner": courier, "code": code, "status": status}
                for courier, codes in {
                    "velocity": STATUS_CODES,
                    "itl": {**STATUS_CODES, "RT": "returned"},
                }.items()
                for code, status in codes.items()
            ],
        )
        self.warehouse = Warehouse(spark, self.path)

    def land(self, table: str, rows: Iterable[Mapping]) -> None:
        """Append a Parquet file to an input table, with a later mtime than all earlier files. Omitted columns are null."""
        file_index = next(self._files)
        path = Path(self.path) / f"{table}.parquet" / f"{file_index}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schemas.to_ddl(schemas.INPUT_SCHEMAS[table]))
        )
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), temp_path)
        os.utime(temp_path, (self._created + file_index,) * 2)
        temp_path.rename(path)

    def rows(self, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
        """Create a DataFrame with the schema of a job output table. Omitted columns are null."""
        return make_df(
            self.spark,
            schemas.to_ddl(spec.schema),
            [tuple(map(row.get, spec.schema)) for row in rows],
        )


def order_event(order_id: int, hours: float = 0, **columns) -> dict:
    """Build an order event row, by default an ``orders/create`` event with a total of 100.00."""
    order = {
        "order_id": order_id,
        "order_ref": f"#{order_id}",
        "created_at": START,
        "total_minor": 10_000,
    }
    return {**_make_envelope("orders/create", hours), **order, **columns}


def gateway_event(payment_id: str | None, hours: float = 0, **columns) -> dict:
    """Build a payment gateway event row, by default a capture of 100.00."""
    payment = {
        "payment_id": payment_id,
        "status": "captured",
        "pay_method": "card",
        "amount_minor": 10_000,
    }
    return {**_make_envelope("payment.captured", hours), **payment, **columns}


def refund(refund_id: str, payment_id: str, amount: int) -> dict:
    return gateway_event(
        payment_id,
        2,
        topic="refund.created",
        status=None,
        refund_id=refund_id,
        amount_minor=amount,
    )


def payout(settlement_id: str, amount: int) -> dict:
    return gateway_event(
        None,
        3,
        topic="settlement.processed",
        settlement_id=settlement_id,
        amount_minor=amount,
    )


def make_ad_snapshot(
    hours: float, amount: int, store: str = SHOP, account: str = "act_1"
) -> dict:
    campaign_day = {
        "store_id": store,
        "ad_account_id": account,
        "campaign_id": "c",
        "spend_date": START.date(),
    }
    return {**campaign_day, "spend_minor": amount, "fetched_at": at(hours)}


def shipment(awb: str, hours: float = 0, **columns) -> dict:
    parcel = {
        "awb": awb,
        "store_id": SHOP,
        "shipping_partner": "velocity",
        "freight_minor": 500,
    }
    return {**parcel, "shipped_at": at(hours), "fetched_at": at(hours), **columns}


def scan(awb: str, code: str, hours: float, **columns) -> dict:
    parcel = {"awb": awb, "store_id": SHOP, "shipping_partner": "velocity"}
    return {
        **parcel,
        "code": code,
        "event_ts": at(hours),
        "fetched_at": at(hours),
        **columns,
    }


def feed_run(hours: float, status: str = "ok", **columns) -> dict:
    run = {
        "run_id": next(_id_counter),
        "store_id": SHOP,
        "feed": "orders",
        "finished_at": at(hours),
        "status": status,
    }
    return {**run, **columns}


def make_order_payload(order_id: int, hours: float = 0, **fields) -> dict:
    """Build a raw order payload in the storefront's format."""
    timestamps = {"created_at": START.isoformat(), "updated_at": at(hours).isoformat()}
    return {
        "id": order_id,
        "name": f"#{order_id}",
        "total": "100.00",
        **timestamps,
        **fields,
    }


def make_payment_payload(payment_id: str, hours: float = 0, **fields) -> dict:
    """Build a raw payment payload in the gateway's webhook format."""
    return {
        "created_at": int(at(hours).timestamp()),
        "payload": {"payment": {"id": payment_id, **fields}},
    }


def delivery(
    topic: str | None, body: object, store: str = SHOP, feed: str = "orders", **columns
) -> dict:
    """Build a webhook delivery with a valid signature. A non-string body is serialized to JSON."""
    raw_body = body if isinstance(body, str) else json.dumps(body)
    delivery_id = next(_id_counter)
    envelope = {
        "delivery_id": delivery_id,
        "store_id": store,
        "feed": feed,
        "topic": topic,
        "event_id": f"e{delivery_id}",
    }
    return {
        **envelope,
        "received_at": START,
        "signature": sign(make_secret(store, feed), raw_body),
        "body": raw_body,
        **columns,
    }


def page(
    resource: str, records: list, hours: float = 0, store: str = SHOP, **columns
) -> dict:
    """Build a successful (HTTP 200) response page from a bulk API pull."""
    body = json.dumps(
        {{"velocity": "shipments", "itl": "result"}.get(resource, "data"): records}
    )
    envelope = {
        "page_id": next(_id_counter),
        "store_id": store,
        "resource": resource,
        "fetched_at": at(hours),
    }
    return {**envelope, "http_status": 200, "body": body, **columns}


def _make_envelope(topic: str, hours: float) -> dict:
    timestamps = {"event_ts": at(hours), "received_at": at(hours)}
    return {
        "event_id": f"e{next(_id_counter)}",
        "store_id": SHOP,
        "topic": topic,
        **timestamps,
    }
