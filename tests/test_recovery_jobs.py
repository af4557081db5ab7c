"""Tests for the live dashboard, cash on delivery, lockout and replay jobs. All payloads and secrets are synthetic."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq

from tests.comparison import collect_sorted_rows
from tests.metering import metered
from tests.samples import (
    OTHER_SHOP,
    SHOP,
    MICROSECOND_IN_HOURS,
    at,
    delivery,
    feed_run,
    gateway_event,
    make_order_payload,
    order_event,
    page,
    make_payment_payload,
    scan,
    shipment,
    sign,
)
from tests.steering import stopped_before_publishing
from tillbook.jobs import cash_on_delivery, live_dashboard, lockouts, replay
from tillbook.sources import catalog

PREVIOUS_SECRET = "made-up-former"


def remittance(line_id: int, awb: str | None, collected_minor: int | None) -> dict:
    line = {
        "line_id": line_id,
        "store_id": SHOP,
        "shipping_partner": "velocity",
        "awb": awb,
        "fee_minor": 30,
    }
    return {
        **line,
        "collected_minor": collected_minor,
        "remitted_at": at(48),
        "fetched_at": at(48),
    }


def test_dashboard_applies_cross_day_corrections_after_interrupted_run(sample):
    warehouse = sample.warehouse
    sample.land("order_events", [order_event(1), order_event(1, store_id=OTHER_SHOP)])
    sample.land("shipments", [shipment("W")])
    sample.land("cod_remittances", [remittance(1, "W", 1_000)] * 2)
    live_dashboard.run(warehouse)

    redated = delivery(
        "orders/updated",
        make_order_payload(1, 1, created_at=at(24).isoformat()),
        received_at=datetime.now(UTC),
    )
    paid = delivery(
        "order.paid", make_payment_payload("p", 24, amount=900, fee=20), feed="payments"
    )
    sample.land("webhook_inbox", [redated, paid, delivery("orders/create", "cut of")])
    sample.land(
        "api_pages",
        [
            page(
                "velocity",
                [{"awb": "w", "shipped_at": at(48).isoformat(), "freight": "7"}],
                50,
            )
        ],
    )
    with stopped_before_publishing(live_dashboard.COUNTED_SNAPSHOTS["payments"]):
        live_dashboard.run(warehouse)
    live_dashboard.run(warehouse)

    stored_keys = collect_sorted_rows(
        live_dashboard.read(warehouse), "store_id", "business_date"
    )
    assert [(store, day.day) for store, day in stored_keys] == [
        (SHOP, 11),
        (SHOP, 12),
        (OTHER_SHOP, 10),
    ]
    dashboard_df = live_dashboard.serve(
        warehouse, "gone", SHOP, date(2024, 4, 10), date(2024, 4, 12)
    )
    assert collect_sorted_rows(
        dashboard_df,
        "business_date",
        "sales_minor",
        "net_cash_minor",
        "cod_minor",
        "total_cash_minor",
    ) == [
        (date(2024, 4, 10), 0, 0, 0, 0),
        (date(2024, 4, 11), 10_000, 880, 0, 880),
        (date(2024, 4, 12), 0, -700, 970, 270),
    ]
    assert all(
        f"/{live_dashboard.DAILY_SUMMARY.name}/" in file or "/stores.parquet/" in file
        for file in dashboard_df.inputFiles()
    )
    assert collect_sorted_rows(
        warehouse.table(catalog.QUARANTINED_DELIVERIES).read(), "reason"
    ) == [("malformed_body",)]
    latency_by_feed = dict(
        collect_sorted_rows(
            warehouse.table(live_dashboard.LATENCY).read(), "feed", "max_seconds"
        )
    )
    assert 0 < latency_by_feed["orders"] < 600 < latency_by_feed["payments"]


def test_cash_on_delivery_reconciliation_reports_each_status(sample):
    sample.land("order_events", map(order_event, range(8)))
    sample.land(
        "gateway_events",
        [gateway_event(f"p{order_id}", order_id=order_id) for order_id in (5, 6)],
    )
    sample.land(
        "shipments",
        [
            *[shipment(f"W{order_id}", order_id=order_id) for order_id in range(8)],
            shipment("LOST"),
        ],
    )
    sample.land(
        "tracking_scans",
        [
            scan(f"W{order_id}", "DL", 10 + MICROSECOND_IN_HOURS * (order_id == 1))
            for order_id in range(7)
        ],
    )
    lines = [
        (" w2 ", 6_000),
        ("W2", 4_000),
        ("W3", 9_999),
        *[("W4", 10_000)] * 2,
        ("W5", 1),
        ("LOST", 5),
        (None, None),
    ]
    sample.land(
        "cod_remittances",
        [remittance(line_id, *line) for line_id, line in enumerate(lines)] * 2,
    )

    cash_on_delivery.run(sample.warehouse, at(0))
    cash_on_delivery.run(
        sample.warehouse, at(10 + MICROSECOND_IN_HOURS + 48), days_allowed=2
    )
    assert collect_sorted_rows(
        cash_on_delivery.read(sample.warehouse),
        "order_id",
        "line_id",
        "status",
        "difference_minor",
    ) == [
        (None, 6, "orphan_line", 5),
        (None, 7, "orphan_line", 0),
        (0, None, "overdue", -10_000),
        (1, None, "pending", -10_000),
        (2, None, "matched", 0),
        (3, None, "underpaid", -1),
        (4, None, "overpaid", 10_000),
        (5, None, "unexpected", 1),
    ]


def test_lockout_stays_open_until_strictly_later_success(sample):
    def run_and_collect_alerts() -> list[tuple]:
        lockouts.run(sample.warehouse)
        return collect_sorted_rows(
            lockouts.read(sample.warehouse), *list(lockouts.LOCKOUTS.schema)[1:]
        )

    auth_failures = [
        page("products", [], 1, http_status=401),
        page("orders", [], 2, body='{"error":"Token Rejected"}'),
    ]
    other_pages = [
        page("orders", [], 1),
        page("orders", [], 3, http_status=500),
        page("tracking", [], http_status=403),
    ]
    sample.land("api_pages", [*auth_failures, *auth_failures, *other_pages])
    sample.land(
        "feed_health_log", [feed_run(30, "error", message="access token not match")]
    )
    assert run_and_collect_alerts() == [("orders", at(1), at(30), None, 3, 2)]
    sample.land(
        "api_pages",
        [page("customers", [], 100), page("orders", [], 101, http_status=403)],
    )
    assert run_and_collect_alerts() == [
        ("orders", at(1), at(30), at(100), 3, 2),
        ("orders", at(101), at(101), None, 1, 0),
    ]


def test_replay_records_outcomes_without_self_join(spark, sample, tmp_path):
    quarantine = sample.warehouse.table(catalog.QUARANTINED_DELIVERIES)
    forged_count = 1_000
    rows = [
        delivery("orders/create", {}, signature="made-up", reason="bad_signature")
        for _ in range(forged_count)
    ]
    quarantine.upsert(sample.rows(quarantine.spec, rows))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with metered(spark, tmp_path / "log") as tasks:
            replay.run(sample.warehouse, [PREVIOUS_SECRET])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        collect_sorted_rows(replay.read(sample.warehouse), "outcome")
        == [("rejected",)] * forged_count
    )
    # Expect three shuffles per delivery: latest-version dedup, join with recovered deliveries, and repartition by store.
    assert sum(task.rows_sent for task in tasks) < 3.1 * forged_count


def test_replay_handles_nulls_duplicates_and_event_ids_shared_across_topics(sample):
    def make_quarantined_delivery(event_id: str | None, **overrides) -> dict:
        row = delivery(
            "orders/create",
            make_order_payload(1),
            event_id=event_id,
            reason="bad_signature",
        )
        return {**row, "signature": sign(PREVIOUS_SECRET, row["body"]), **overrides}

    warehouse = sample.warehouse
    replay.run(warehouse, [PREVIOUS_SECRET])
    assert replay.read(warehouse).isEmpty()

    cases = [
        (make_quarantined_delivery("no delivery id", delivery_id=None), None, None),
        (make_quarantined_delivery(None), "missing_key", "rejected"),
        (make_quarantined_delivery("no body", body=None), "bad_signature", "rejected"),
        (
            make_quarantined_delivery("no store", store_id=None),
            "bad_signature",
            "rejected",
        ),
        (
            make_quarantined_delivery("no topic", topic=None),
            "unhandled_topic",
            "rejected",
        ),
        (make_quarantined_delivery("in another log"), None, "recovered"),
        (make_quarantined_delivery("on this feed"), None, "duplicate"),
        (make_quarantined_delivery("on another feed"), None, "recovered"),
        (make_quarantined_delivery("pulled"), None, "recovered"),
    ]
    sample.land("fulfillment_events", [order_event(2, event_id="in another log")])
    for spec, rows in (
        (
            catalog.FULFILLMENTS,
            [
                order_event(
                    2, event_id="on this feed", topic="fulfillments/create", landed_id=0
                )
            ],
        ),
        (
            catalog.PAYMENTS,
            [gateway_event("p", event_id="on another feed", landed_id=-1)],
        ),
        (
            catalog.ORDERS,
            [order_event(2, event_id="pulled", topic="pull", landed_id=-2)],
        ),
        (catalog.QUARANTINED_DELIVERIES, [row for row, *_ in cases] * 2),
    ):
        warehouse.table(spec).upsert(sample.rows(spec, rows))
    replay.run(warehouse, [PREVIOUS_SECRET])

    quarantined_df = warehouse.table(catalog.QUARANTINED_DELIVERIES).read()
    expected = [
        (row["delivery_id"], row["body"], "bad_signature", *replay_result)
        for row, *replay_result in cases
    ]
    assert (
        collect_sorted_rows(
            quarantined_df,
            "delivery_id",
            "body",
            "reason",
            "replay_reason",
            "replay_outcome",
        )
        == expected
    )
    loaded_event_ids = collect_sorted_rows(
        warehouse.table(catalog.ORDERS).changes().where("order_id = 1"), "event_id"
    )
    assert loaded_event_ids == [
        ("in another log",),
        ("no delivery id",),
        ("on another feed",),
        ("pulled",),
    ]
