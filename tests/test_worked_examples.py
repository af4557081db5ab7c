"""Tests of small scenarios with hand-calculated expected results."""

from datetime import date

import pytest

from tests.comparison import collect_sorted_rows
from tests.samples import (
    OTHER_SHOP,
    SHOP,
    make_ad_snapshot,
    at,
    gateway_event,
    order_event,
    payout,
    refund,
    scan,
    shipment,
)
from tillbook.plans import (
    finance,
    orders,
    payments,
    predictions,
    reconciliation,
    setup_checks,
    shipping,
)


def test_duplicate_records_are_not_double_counted(spark, sample):
    sample.land(
        "order_events",
        [
            order_event(1, total_minor=9_000),
            *[order_event(1, 1, topic="orders/updated")] * 2,
        ],
    )
    sample.land(
        "gateway_events",
        [
            gateway_event("a", order_ref="#1"),
            gateway_event("a", topic="order.paid", order_ref="#1"),
            gateway_event(
                "a", 1, topic="payment.failed", status="failed", fee_minor=999
            ),
            gateway_event("a", 50, topic="pull", fee_minor=200),
            gateway_event("b", 0.5, order_id=1),
            *[refund(refund_id, "b", 3_000) for refund_id in ("r1", "r1", "r2")],
        ],
    )
    sample.land(
        "shipments",
        [
            shipment("W", order_id=1),
            shipment("W", shipping_partner="itl", order_ref="#1"),
        ],
    )
    sample.land(
        "ad_snapshots",
        [
            make_ad_snapshot(0, 1_000),
            make_ad_snapshot(6, 3_000),
            make_ad_snapshot(12, 2_500),
        ],
    )

    amount_columns = ["captured_minor", "fees_minor", "refunds_minor", "freight_minor"]
    summary_df = finance.finance_summary(spark, sample.path).where("grain = 'week'")
    assert collect_sorted_rows(
        summary_df,
        "period_start",
        "sales_minor",
        *amount_columns,
        "net_cash_minor",
        "roas",
    ) == [(date(2024, 4, 8), 10_000, 20_000, 200, 6_000, 1_000, 10_300, 4.0)]
    ledger_df = reconciliation.order_ledger(spark, sample.path)
    assert collect_sorted_rows(ledger_df, *amount_columns, "net_minor") == [
        (20_000, 200, 6_000, 1_000, 12_800)
    ]
    duplicate_charges_df = payments.double_charges(spark, sample.path)
    assert collect_sorted_rows(
        duplicate_charges_df, "payment_id", "seconds_after", "owed_minor"
    ) == [("b", 1800.0, 4_000)]


def test_payments_match_within_store_and_cancellation_wins_timestamp_tie(spark, sample):
    cancelled = order_event(
        1, 1, topic="orders/cancelled", cancelled_at=at(1), event_id="a"
    )
    updated = order_event(1, 1, topic="orders/updated", event_id="z")
    sample.land(
        "order_events", [cancelled, updated, order_event(1, store_id=OTHER_SHOP)]
    )
    sample.land(
        "gateway_events",
        [
            gateway_event("p", order_id=1),
            gateway_event("q", order_id=2, order_ref="#1"),
        ],
    )
    assert collect_sorted_rows(
        reconciliation.reconcile_payments(spark, sample.path),
        "store_id",
        "status",
        "payment_id",
    ) == [
        (SHOP, "cancelled_paid", None),
        (SHOP, "orphan_payment", "q"),
        (OTHER_SHOP, "unpaid", None),
    ]


def test_expected_payouts_are_net_of_fees(spark, sample):
    captured = [
        gateway_event(name, fee_minor=200, settlement_id=name)
        for name in ("exact", "short", "missing")
    ]
    sample.land(
        "gateway_events",
        [
            *captured,
            payout("exact", 9_800),
            payout("short", 9_700),
            payout("unexplained", 5),
        ],
    )
    findings_df = reconciliation.reconcile_settlements(spark, sample.path)
    assert collect_sorted_rows(
        findings_df, "settlement_id", "status", "difference_minor"
    ) == [
        ("exact", "matched", 0),
        ("missing", "missing_settlement", -9_800),
        ("short", "mismatch", -100),
        ("unexplained", "orphan_settlement", 5),
    ]


def test_noop_update_does_not_create_history_version(spark, sample):
    sample.land(
        "order_events",
        [
            order_event(1, hour, total_minor=amount)
            for hour, amount in enumerate([5, 5, 7, 5])
        ],
    )
    assert collect_sorted_rows(
        orders.order_history(spark, sample.path),
        "version_no",
        "total_minor",
        "valid_from",
        "valid_to",
    ) == [
        (1, 5, at(0), at(2)),
        (2, 7, at(2), at(3)),
        (3, 5, at(3), None),
    ]


def test_status_codes_are_courier_specific_and_rescans_do_not_reset_idle_time(
    spark, sample
):
    sample.land(
        "shipments",
        [
            shipment("W"),
            shipment("W", shipping_partner="itl"),
            shipment("unscanned", 27),
        ],
    )
    scans = [
        scan("W", "RT", 1),
        scan("W", "IT", 2),
        scan("W", "RT", 10),
        scan("W", "RT", 90),
        scan("W", "??", 95),
    ]
    sample.land("tracking_scans", [*scans, scan("W", "RT", 1, shipping_partner="itl")])
    stuck_df = shipping.stuck_shipments(spark, sample.path, as_of=at(100))
    assert collect_sorted_rows(
        stuck_df, "shipping_partner", "awb", "status", "idle_hours"
    ) == [
        ("velocity", "W", "returning", 90.0),
        ("velocity", "unscanned", "booked", 73.0),
    ]


def test_unknown_lane_falls_back_to_zone_then_global_estimate(spark, sample):
    history = {f"W{i}": ("local", 10) if i < 20 else ("remote", 90) for i in range(41)}
    new_shipments = [
        shipment("zone", 200, dest_zone="local", shipping_partner="itl"),
        shipment("all", 200, dest_zone="moon"),
    ]
    sample.land(
        "shipments",
        [
            *new_shipments,
            *[shipment(awb, dest_zone=zone) for awb, (zone, _) in history.items()],
        ],
    )
    sample.land(
        "tracking_scans",
        [scan(awb, "DL", hours) for awb, (_, hours) in history.items()],
    )
    predictions_df = predictions.transit_time_model(spark, sample.path, cut=at(100))
    assert collect_sorted_rows(predictions_df, "awb", "predicted_hours") == [
        ("all", pytest.approx(90)),
        ("zone", pytest.approx(10)),
    ]


def test_detects_ad_account_owned_by_another_store(spark, sample):
    sample.land(
        "ad_snapshots",
        [
            make_ad_snapshot(0, 1),
            make_ad_snapshot(0, 1, OTHER_SHOP),
            make_ad_snapshot(0, 1, account="act_2"),
        ],
    )
    assert collect_sorted_rows(
        setup_checks.ad_account_check(spark, sample.path),
        "store_id",
        "ad_account_id",
        "finding",
    ) == [
        (SHOP, "act_1", "own"),
        (SHOP, "act_2", "not_configured"),
        (OTHER_SHOP, "act_1", "other_store"),
    ]
