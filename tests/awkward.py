"""Randomly generated tables that cover edge cases in the source feeds. All data is synthetic.

IDs and timestamps have low cardinality to force key collisions and timestamp ties. Timestamps cluster around
boundaries: store-local midnights, DST transitions, cutoffs and deadlines. Any optional value may be null, any row may
be duplicated, and some payloads are deliberately malformed.
"""

import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta, timezone
from random import Random

from tests.samples import (
    STATUS_CODES,
    NEW_SHOP,
    OTHER_SHOP,
    SHOP,
    UNREGISTERED,
    delivery,
    page,
    sign,
)

_ANCHOR_TIMESTAMPS = [
    datetime(2024, 1, 20, 18, 30, tzinfo=UTC),
    datetime(2024, 2, 29, 18, 30, tzinfo=UTC),
    datetime(2024, 3, 1, tzinfo=UTC),
    datetime(2024, 3, 10, 5, tzinfo=UTC),
    datetime(2024, 4, 1, tzinfo=UTC),
    datetime(2024, 4, 1, 4, tzinfo=UTC),
    datetime(2024, 4, 28, tzinfo=UTC),
    datetime(2024, 5, 1, tzinfo=UTC),
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, -1, -7200, 0.001, 10, 1800, 7200, 86_400, 172_800)
]
_ORDER_TOPICS = ["orders/create", "orders/updated", "orders/cancelled"]
_FULFILLMENT_TOPICS = ["fulfillments/create", "fulfillments/update"]
_GATEWAY_TOPICS = [
    "payment.captured",
    "payment.failed",
    "order.paid",
    "refund.created",
    "settlement.processed",
]
_MONEY_STRINGS = [
    "19.99",
    " 1.005 ",
    "-0.995",
    "12",
    "100.00",
    "1,299.00",
    "₹5",
    "",
    "1e3",
    "92233720368547758.08",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all history and landing tables, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    event_key = ("store_id", "event_id", "received_at")
    tables = {
        "order_events": rng.rows(600, rng.order_event, event_key),
        "fulfillment_events": rng.rows(250, rng.fulfillment_event, event_key),
        "gateway_events": rng.rows(900, rng.gateway_event, event_key),
        "shipments": rng.rows(
            250, rng.shipment, ("store_id", "shipping_partner", "awb"), repeats=False
        ),
        "tracking_scans": [rng.tracking_scan() for _ in range(1500)],
        "ad_snapshots": rng.rows(
            500,
            rng.ad_snapshot,
            ("store_id", "ad_account_id", "campaign_id", "spend_date", "fetched_at"),
        ),
        "feed_health_log": rng.rows(400, rng.feed_run, ("run_id",)),
        "webhook_inbox": rng.rows(900, rng.delivery, ("delivery_id",)),
        "api_pages": rng.rows(300, rng.page, ("page_id",)),
        "cod_remittances": rng.rows(200, rng.remittance, ("line_id",)),
    }
    tables["webhook_inbox"] += rng.rows(
        150, rng.formerly_signed_delivery, ("delivery_id",)
    )
    tables["api_pages"] += rng.rows(80, rng.error_page, ("page_id",))
    tables["feed_health_log"] += rng.rows(60, rng.refused_run, ("run_id",))
    return tables


class _EdgeCaseRandom(Random):
    def rows(
        self,
        count: int,
        make_row: Callable[[], dict],
        key: Sequence[str],
        repeats: bool = True,
    ) -> list[dict]:
        """Generate shuffled rows. Any rows that share the same ``key`` are exact duplicates."""
        rows = list(
            {
                tuple(row[name] for name in key): row
                for row in (make_row() for _ in range(count))
            }.values()
        )
        rows += self.choices(rows, k=count // 10) if repeats else []
        self.shuffle(rows)
        return rows

    def maybe(self, *values: object) -> object:
        return None if self.random() < 0.15 else self.choice(values)

    def store(self, *extra_stores: str) -> str:
        return self.choice([SHOP, SHOP, SHOP, OTHER_SHOP, UNREGISTERED, *extra_stores])

    def instant(self) -> datetime:
        return self.choice(_ANCHOR_TIMESTAMPS) + self.choice(_TIME_OFFSETS)

    def number(self, upper_bound: int) -> int:
        """Return a random ID below ``upper_bound``, skewed toward a single hot key."""
        return 1 if self.random() < 0.2 else self.randrange(upper_bound)

    def amount(self) -> object:
        return self.maybe(0, -300, 100, 500, 500, 1000, 1999)

    def reference(self) -> object:
        return self.maybe(f"#{self.number(120)}")

    def waybill(self) -> object:
        awb = f"W{self.number(50)}"
        return self.maybe(awb, awb, f" {awb.lower()} ", " ", f"{awb}\n", f"{awb}-1")

    def code(self) -> object:
        return self.maybe(*STATUS_CODES, "IT", "DL", " dl ", "??")

    def day(self) -> date:
        return self.instant().date() + timedelta(days=self.choice([0, 0, -7, -14]))

    def envelope(self, topics: Sequence[str]) -> dict:
        event_ts = self.instant()
        return {
            "event_id": f"e{self.randrange(60)}",
            "store_id": self.store(),
            "topic": self.choice([*topics, *topics, "pull", "other"]),
            "event_ts": event_ts,
            "received_at": event_ts + self.choice(_TIME_OFFSETS),
        }

    def order_event(self) -> dict:
        line_items = [
            self.maybe(
                {
                    "product_id": self.maybe(self.number(12)),
                    "quantity": self.maybe(-1, 0, 1, 3),
                    **amount,
                }
            )
            for amount in [{"amount_minor": self.amount()}] * self.choice([0, 1, 2, 5])
        ]
        return {
            **self.envelope(_ORDER_TOPICS),
            "order_id": self.number(120),
            "order_ref": self.reference(),
            "customer_id": self.maybe(self.number(30)),
            "created_at": self.instant(),
            "total_minor": self.amount(),
            "cancelled_at": self.choice([None, None, None, self.instant()]),
            "line_items": self.maybe(line_items),
        }

    def fulfillment_event(self) -> dict:
        return {
            **self.envelope(_FULFILLMENT_TOPICS),
            "fulfillment_id": self.number(80),
            "order_id": self.maybe(self.number(120)),
            "status": self.maybe("open", "success", "cancelled"),
            "awb": self.waybill(),
        }

    def gateway_event(self) -> dict:
        return {
            **self.envelope(_GATEWAY_TOPICS),
            "payment_id": self.maybe(f"p{self.number(200)}"),
            "refund_id": self.maybe(f"r{self.number(60)}"),
            "settlement_id": self.maybe(None, f"s{self.number(60)}"),
            "order_id": self.maybe(None, self.number(140)),
            "order_ref": self.reference(),
            "status": self.maybe(
                "captured", "captured", "failed", "failed", "Captured"
            ),
            "pay_method": self.maybe("card", "upi"),
            "amount_minor": self.amount(),
            "fee_minor": self.maybe(None, -7, 0, 10, 33),
        }

    def shipment(self) -> dict:
        return {
            "awb": f"W{self.randrange(50)}",
            "store_id": self.store(),
            "shipping_partner": self.choice(
                ["velocity", "velocity", "itl", "itl", "post"]
            ),
            "order_id": self.maybe(None, self.number(140)),
            "order_ref": self.reference(),
            "shipped_at": self.instant(),
            "freight_minor": self.amount(),
            "dest_zone": self.maybe("local", "remote"),
            "weight_grams": self.maybe(0, -5, 300, 4000),
            "fetched_at": self.instant(),
        }

    def tracking_scan(self) -> dict:
        return {
            "awb": f"W{self.number(45)}",
            "store_id": self.store(),
            "shipping_partner": self.choice(
                ["velocity", "velocity", "itl", "itl", "post"]
            ),
            "code": self.code(),
            "event_ts": self.maybe(self.instant()),
            "fetched_at": self.instant(),
        }

    def ad_snapshot(self) -> dict:
        return {
            "campaign_id": self.choice(["a", "B", "c", "d", "e", "f", "é"]),
            "store_id": self.store(),
            "ad_account_id": self.choice(["act_1", "act_2"]),
            "campaign_name": self.maybe("old", "new"),
            "spend_date": self.day(),
            "spend_minor": self.choice([0, 100, 100, 700]),
            "fetched_at": self.instant(),
        }

    def feed_run(self) -> dict:
        return {
            "run_id": self.randrange(10**6),
            "store_id": self.store(),
            "feed": self.choice(
                [
                    "orders",
                    "orders",
                    "ads",
                    "payments",
                    "velocity",
                    "reconcile",
                    "probe",
                ]
            ),
            "finished_at": self.instant(),
            "status": self.choice(["ok", "ok", "error", "OK"]),
            "message": self.maybe("timeout", "refused"),
        }

    def refused_run(self) -> dict:
        return {
            **self.feed_run(),
            "run_id": -self.randrange(1, 10**6),
            "message": "401: Token Rejected",
        }

    def remittance(self) -> dict:
        return {
            "line_id": self.randrange(10**6),
            "store_id": self.store(),
            "shipping_partner": self.choice(["velocity", "itl"]),
            "awb": self.waybill(),
            "collected_minor": self.amount(),
            "fee_minor": self.maybe(0, 30),
            "remitted_at": self.instant(),
            "fetched_at": self.instant(),
        }

    def formerly_signed_delivery(self) -> dict:
        row = self.delivery()
        ids = {
            "delivery_id": -1 - row["delivery_id"],
            "event_id": self.maybe(f"e{self.randrange(50, 70)}"),
        }
        return {**row, **ids, "signature": sign("dummy-old", row["body"] or "")}

    def error_page(self) -> dict:
        row = self.page()
        error = self.choice(
            [
                "token rejected",
                "ACCESS TOKEN NOT MATCH",
                "Rate limit hit",
                "timed out",
                "oops",
            ]
        )
        response = {
            "http_status": self.maybe(200, 200, 400, 401, 403, 408, 429),
            "body": json.dumps({"error": error}),
        }
        return {**row, **response, "page_id": -1 - row["page_id"]}

    def iso(self) -> object:
        tz = timezone(timedelta(minutes=self.choice([0, 330, -240])))
        valid = self.instant().astimezone(tz).isoformat().replace("+00:00", "Z")
        return (
            valid
            if self.random() < 0.9
            else self.maybe("", "2024-02-30T10:00:00Z", "2024-03-01T10:00:00", "soon")
        )

    def epoch(self) -> object:
        return self.maybe(int(self.instant().timestamp()))

    def order_record(self) -> dict:
        item = {
            "product_id": self.maybe(self.number(12)),
            "quantity": 2,
            "amount": self.maybe(*_MONEY_STRINGS),
        }
        return {
            "id": self.maybe(self.number(140)),
            "name": self.reference(),
            "customer": self.maybe({"id": self.number(30)}, {}, "guest"),
            "created_at": self.iso(),
            "updated_at": self.iso(),
            "cancelled_at": self.choice([None, None, self.iso()]),
            "items": self.maybe([], [item], [item, item, None], [7, item], "none"),
            "total": self.maybe(*_MONEY_STRINGS),
        }

    def payment_record(self) -> dict:
        return {
            "id": self.maybe(f"p{self.number(230)}"),
            "amount": self.amount(),
            "fee": self.maybe(None, 10, "free"),
            "method": self.maybe("card", "upi"),
            "settlement_id": self.maybe(None, f"s{self.number(60)}"),
            "notes": self.maybe(
                {
                    "order_id": self.maybe(self.number(140)),
                    "order_ref": self.reference(),
                },
                [],
            ),
        }

    def delivery(self) -> dict:
        topic = self.choice([*_ORDER_TOPICS, *_FULFILLMENT_TOPICS, *_GATEWAY_TOPICS])
        body = json.dumps(
            self.pushed(topic), indent=self.choice([None, 2]), ensure_ascii=False
        )
        feed = "payments" if topic in _GATEWAY_TOPICS else "orders"
        if self.random() < 0.15:
            topic = self.maybe(topic, "pull", topic.title())
            feed = self.choice(["orders", "payments", "ads", "other"])
        row = delivery(
            topic,
            self.corrupted(body),
            self.store(NEW_SHOP),
            feed,
            received_at=self.instant(),
        )
        row["delivery_id"] = self.randrange(10**6)
        row["event_id"] = self.maybe(f"e{self.randrange(60)}")
        if self.random() < 0.2:
            row["signature"] = self.maybe(
                row["signature"].upper(), row["signature"][1:]
            )
            row["body"] = self.maybe(row["body"], row["body"], row["body"] + " ")
        return row

    def pushed(self, topic: str) -> dict:
        if topic in _ORDER_TOPICS:
            return self.order_record()
        if topic in _FULFILLMENT_TOPICS:
            ids = {
                "id": self.maybe(self.number(90)),
                "order_id": self.maybe(self.number(140)),
            }
            return {
                **ids,
                "status": self.maybe("success"),
                "tracking_number": self.waybill(),
                "updated_at": self.iso(),
            }
        payload = {
            "payment": self.payment_record(),
            "refund": {
                "id": self.maybe(f"r{self.number(70)}"),
                "payment_id": "p1",
                "amount": self.amount(),
            },
            "settlement": {
                "id": self.maybe(f"s{self.number(70)}"),
                "amount": self.amount(),
            },
        }
        return {"created_at": self.epoch(), "payload": payload}

    def page(self) -> dict:
        resource = self.choice(
            [
                "orders",
                "payments",
                "ads",
                "products",
                "customers",
                "velocity",
                "itl",
                "tracking",
            ]
        )
        size = self.randrange(9)
        records = [
            self.pulled(resource) if self.random() < 0.95 else self.maybe(3, [])
            for _ in range(size)
        ]
        row = page(
            resource, records, store=self.store(NEW_SHOP), fetched_at=self.instant()
        )
        row.update(page_id=self.randrange(10**4), body=self.corrupted(row["body"]))
        if self.random() < 0.15:
            faults = [
                ("http_status", 500),
                ("http_status", None),
                ("resource", "gifts"),
                ("body", '{"data": {}}'),
            ]
            row.update([self.choice([*faults, ("body", None)])])
        return row

    def pulled(self, resource: str) -> dict:
        if resource == "orders":
            return self.order_record()
        if resource == "payments":
            status = self.maybe("captured", "failed", "authorized")
            return {
                **self.payment_record(),
                "status": status,
                "updated_at": self.epoch(),
            }
        amount = self.maybe(*_MONEY_STRINGS)
        order_id = self.maybe(self.number(140))
        order_ref = self.reference()
        email = self.maybe(
            f"u{self.randrange(60)}@mail.example",
            f" U{self.randrange(60)}@Mail.example",
            "none",
            "",
        )
        scans = [
            self.maybe({"code": self.code(), "time": self.iso(), "hub": "Hub"})
            for _ in range(self.randrange(4))
        ]
        return {
            "ads": {
                "account_id": self.maybe("act_1"),
                "campaign_id": self.maybe("a", "B", "z"),
                "campaign_name": self.maybe("pulled"),
                "date": self.maybe(
                    *[self.day().isoformat()] * 5, "2024-02-30", "2024-3-1"
                ),
                "spend": amount,
            },
            "products": {
                "id": self.maybe(self.number(14)),
                "title": self.maybe(" Tée ", "Mug"),
                "price": amount,
                "on_hand": self.maybe(-2, 0, 1, 90),
                "updated_at": self.iso(),
            },
            "customers": {
                "id": self.maybe(self.randrange(40)),
                "name": self.maybe("Made Up"),
                "email": email,
                "phone": self.maybe(
                    f"+00 {self.randrange(30)}", f"00-{self.randrange(30)}", "000"
                ),
                "updated_at": self.iso(),
            },
            "velocity": {
                "awb": self.waybill(),
                "order_id": order_id,
                "order_ref": order_ref,
                "shipped_at": self.iso(),
                "freight": amount,
                "zone": self.maybe("local"),
                "weight_grams": self.maybe(300),
            },
            "itl": {
                "awb_no": self.waybill(),
                "shop_order_id": order_id,
                "order_no": order_ref,
                "booked_on": self.epoch(),
                "charge": amount,
                "lane": self.maybe("remote"),
                "grams": self.maybe(900),
            },
            "tracking": {
                "partner": self.maybe("velocity", "itl"),
                "awb": self.waybill(),
                "scans": self.maybe(scans),
            },
        }[resource]

    def corrupted(self, body: str) -> str:
        if self.random() < 0.9:
            return body
        return self.choice(
            [
                body[:-1],
                body[: len(body) // 2],
                f"{body}}}",
                f"{body},{body}",
                f"[{body}]",
                "null",
                "",
            ]
        )
