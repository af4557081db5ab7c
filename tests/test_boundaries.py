"""Test every report status and both sides of each threshold against hand-computed rows."""

from datetime import date

from tests.comparison import collect_sorted_rows
from tests.samples import (
    IDLE_SHOP,
    OTHER_SHOP,
    SHOP,
    START,
    MICROSECOND_IN_HOURS,
    UNREGISTERED,
    make_ad_snapshot,
    at,
    gateway_event,
    order_event,
    page,
    payout,
    refund,
    scan,
    shipment,
)
from tillbook.plans import (
    customers,
    finance,
    health,
    ingestion,
    marketing,
    payments,
    reconciliation,
    shipping,
    stream_trials,
)


def make_failed_payment_event(payment_id: str, hours: float = 0, **columns) -> dict:
    return gateway_event(
        payment_id, hours, topic="payment.failed", status="failed", **columns
    )


def test_new_shipments_are_keyed_by_store_courier_and_awb_and_keep_first_record(
    spark, sample
):
    def make_booking(awb: str, freight: str) -> dict:
        return {"awb": awb, "shipped_at": START.isoformat(), "freight": freight}

    sample.land(
        "shipments",
        [
            shipment("A"),
            shipment("B", shipping_partner="itl"),
            shipment("C", store_id=OTHER_SHOP),
        ],
    )
    early_bookings = [
        make_booking(" a", "1"),
        make_booking("b ", "2"),
        make_booking("B", "3"),
        make_booking("C", "free"),
    ]
    sample.land(
        "api_pages",
        [
            page("velocity", [make_booking("C", "9")], 5),
            page("velocity", early_bookings, 1),
        ],
    )
    new_shipments_df = ingestion.new_shipments(spark, sample.path)
    assert collect_sorted_rows(
        new_shipments_df, "awb", "freight_minor", "first_seen_at"
    ) == [("B", 200, at(1)), ("C", None, at(1))]


def test_campaign_spend_uses_latest_snapshot_and_correction_uses_max(spark, sample):
    sample.land(
        "ad_snapshots",
        [
            make_ad_snapshot(12, 250),
            *[make_ad_snapshot(6, 300)] * 2,
            make_ad_snapshot(0, 100),
            make_ad_snapshot(0, 0, OTHER_SHOP),
        ],
    )
    spend_df = marketing.campaign_daily_spend(spark, sample.path)
    assert collect_sorted_rows(
        spend_df,
        "store_id",
        "spend_minor",
        "last_fetched_at",
        "pulls",
        "corrected_minor",
    ) == [
        (SHOP, 250, at(12), 3, 50),
        (OTHER_SHOP, 0, at(0), 1, 0),
    ]


def test_refund_status_at_captured_amount_boundary(spark, sample):
    amounts = {"partial": 9_999, "full": 10_000, "over": 10_000, "failed": 5, None: 7}
    refunds = [
        refund(f"r-{payment_id}", payment_id, amount)
        for payment_id, amount in amounts.items()
    ]
    captures = [gateway_event(payment_id) for payment_id in ("partial", "full", "over")]
    sample.land(
        "gateway_events",
        [
            *captures,
            make_failed_payment_event("failed"),
            *refunds,
            *refunds,
            refund("again", "over", 1),
        ],
    )
    findings_df = reconciliation.reconcile_refunds(spark, sample.path)
    assert collect_sorted_rows(
        findings_df,
        "payment_id",
        "status",
        "refunds",
        "refunded_minor",
        "captured_minor",
    ) == [
        (None, "orphan_refund", 1, 7, 0),
        ("failed", "orphan_refund", 1, 5, 0),
        ("full", "full", 1, 10_000, 10_000),
        ("over", "over_refunded", 2, 10_001, 10_000),
        ("partial", "partial", 1, 9_999, 10_000),
    ]


def test_reconcile_fulfillments_classifies_manually_entered_waybills(spark, sample):
    cases = [
        (1, "cancelled", "A", 2, "cancelled"),
        (1, "open", "  ", 0, "no_awb"),
        (1, "open", "AA", 0, "unknown_awb"),
        (1, "open", " a ", 2, "matched"),
        (None, "open", "A", 2, "unverified"),
        (9, "open", "ORPHAN", 1, "unverified"),
        (2, "open", "A", 2, "other_order"),
    ]
    events = [
        order_event(
            order_id,
            topic="fulfillments/create",
            fulfillment_id=fulfillment_id,
            status=status,
            awb=awb,
        )
        for fulfillment_id, (order_id, status, awb, *_) in enumerate(cases)
    ]
    sample.land("fulfillment_events", events)
    sample.land("order_events", [order_event(1), order_event(2)])
    shipments = [
        shipment("A", order_ref="#1"),
        shipment("A", shipping_partner="itl"),
        shipment("ORPHAN", order_id=9),
    ]
    sample.land("shipments", shipments)
    findings_df = reconciliation.reconcile_fulfillments(spark, sample.path)
    expected_rows = [
        (fulfillment_id, *case[3:]) for fulfillment_id, case in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(findings_df, "fulfillment_id", "candidates", "finding")
        == expected_rows
    )


def test_age_bucket_upper_bounds_are_exclusive(spark, sample):
    ages_hours = [
        hours
        for days in (3, 7, 30)
        for hours in (24 * days - MICROSECOND_IN_HOURS, 24 * days)
    ]
    unassigned = [
        gateway_event(f"p{hours}", 3 - hours, fee_minor=1) for hours in ages_hours
    ]
    assigned = [
        gateway_event(payment_id, settlement_id=payment_id)
        for payment_id in ("paid", "paid later")
    ]
    after_cutoff = [
        {**payout("paid later", 1), "received_at": at(3 + MICROSECOND_IN_HOURS)},
        gateway_event("new", 3 + MICROSECOND_IN_HOURS),
    ]
    sample.land(
        "gateway_events", [*unassigned, *assigned, payout("paid", 1), *after_cutoff]
    )
    aging_df = payments.unsettled_aging(spark, sample.path, as_of=at(3))
    assert collect_sorted_rows(
        aging_df, "reason", "age_bucket", "captures", "net_minor"
    ) == [
        ("awaiting_payout", "under_3d", 1, 10_000),
        ("unassigned", "older", 1, 9_999),
        ("unassigned", "under_30d", 2, 19_998),
        ("unassigned", "under_3d", 1, 9_999),
        ("unassigned", "under_7d", 2, 19_998),
    ]


def test_fee_audit_flags_only_rates_more_than_25_percent_above_median(spark, sample):
    card_payments = [
        gateway_event(f"p{fee}", fee_minor=fee)
        for fee in (100, 150, 190, 210, 250, 251, 251)
    ]
    other_payments = [
        gateway_event("free", amount_minor=0, fee_minor=9),
        gateway_event("upi", pay_method="upi", fee_minor=900),
    ]
    sample.land("gateway_events", [*card_payments, *other_payments])
    audit_df = payments.gateway_fee_audit(spark, sample.path)
    assert collect_sorted_rows(audit_df, "payment_id", "rate_bp", "usual_rate_bp") == [
        ("p251", 251, 200.0)
    ]


def test_payment_recovery_window_includes_exactly_24_hours(spark, sample):
    sample.land("order_events", [order_event(order_id) for order_id in range(5)])
    failures = [
        make_failed_payment_event(f"f{order_id}", order_id=order_id)
        for order_id in range(5)
    ]
    other_attempts = [
        gateway_event("same method", 24, order_id=0),
        gateway_event("other method", 1, order_id=1, pay_method="upi"),
        gateway_event("too late", 24 + MICROSECOND_IN_HOURS, order_id=2),
        make_failed_payment_event("never paid", 1, order_id=3),
        gateway_event("paid first", -1, order_id=4),
    ]
    sample.land("gateway_events", [*failures, *other_attempts])
    recovery_df = payments.failed_payment_recovery(spark, sample.path)
    assert collect_sorted_rows(recovery_df, *recovery_df.columns) == [
        (SHOP, "card", 4, 2, 1, 0.5, 10_000)
    ]


def test_rollup_aggregates_across_months_and_stores_but_not_currencies(spark, sample):
    first_of_may = at(20 * 24 + 12.5)
    april_orders = [
        order_event(1, store_id=store_id)
        for store_id in (SHOP, IDLE_SHOP, OTHER_SHOP, UNREGISTERED)
    ]
    sample.land(
        "order_events",
        [*april_orders, order_event(2, created_at=first_of_may, total_minor=5)],
    )
    sample.land("ad_snapshots", [make_ad_snapshot(0, 5)])
    rollup_df = finance.store_rollup(spark, sample.path)
    april = date(2024, 4, 1)
    assert collect_sorted_rows(
        rollup_df,
        "currency",
        "store_id",
        "month_start",
        "level",
        "sales_minor",
        "net_cash_minor",
        "roas",
    ) == [
        ("INR", None, None, "currency", 20_005, -5, 4_001.0),
        ("INR", IDLE_SHOP, None, "store", 10_000, 0, None),
        ("INR", IDLE_SHOP, april, "month", 10_000, 0, None),
        ("INR", SHOP, None, "store", 10_005, -5, 2_001.0),
        ("INR", SHOP, april, "month", 10_000, -5, 2_000.0),
        ("INR", SHOP, date(2024, 5, 1), "month", 5, 0, None),
        ("USD", None, None, "currency", 10_000, 0, None),
        ("USD", OTHER_SHOP, None, "store", 10_000, 0, None),
        ("USD", OTHER_SHOP, april, "month", 10_000, 0, None),
    ]


def test_funnel_counts_stages_independently_and_excludes_negative_durations(
    spark, sample
):
    sample.land(
        "order_events",
        [*map(order_event, range(4)), order_event(4, cancelled_at=at(1))],
    )
    sample.land(
        "gateway_events",
        [
            gateway_event(payment_id, order_id=order_id)
            for payment_id, order_id in zip("abc", (3, 3, 4))
        ],
    )
    shipment_cases = [
        ("A", 2, 0),
        ("second", 9, 0),
        ("B", 5, 1),
        ("early", -1, 2),
        ("cancelled", 1, 4),
    ]
    sample.land(
        "shipments",
        [
            shipment(awb, hours, order_id=order_id)
            for awb, hours, order_id in shipment_cases
        ],
    )
    sample.land(
        "tracking_scans",
        [
            scan("second", "DL", 30),
            scan("second", "RD", 90),
            scan("cancelled", "DL", 2),
        ],
    )
    funnel_df = shipping.order_funnel(spark, sample.path)
    assert collect_sorted_rows(funnel_df, *funnel_df.columns) == [
        (SHOP, date(2024, 4, 8), 5, 1, 1, 3, 1, 3.5, 30.0)
    ]


def test_cohort_retention_fills_every_month_through_last_active_store_month(
    spark, sample
):
    june = at(24 * 60)
    purchases = [
        (1, START),
        (1, START),
        (2, START),
        (1, june),
        (3, june),
        (None, at(24 * 200)),
    ]
    events = [
        order_event(order_id, customer_id=customer_id, created_at=created_at)
        for order_id, (customer_id, created_at) in enumerate(purchases)
    ]
    sample.land(
        "order_events", [*events, order_event(9, customer_id=3, cancelled_at=START)]
    )
    cohorts_df = customers.cohort_retention(spark, sample.path)
    assert collect_sorted_rows(cohorts_df, *cohorts_df.columns[1:]) == [
        (date(2024, 4, 1), 0, 2, 2, 1.0, 30_000, 15_000.0),
        (date(2024, 4, 1), 1, 2, 0, 0.0, 0, 15_000.0),
        (date(2024, 4, 1), 2, 2, 1, 0.5, 10_000, 20_000.0),
        (date(2024, 6, 1), 0, 1, 1, 1.0, 10_000, 10_000.0),
    ]


def test_late_arrivals_counts_delays_over_two_hours_and_ignores_duplicates(
    spark, sample
):
    on_time_event = order_event(1, received_at=at(2))
    late_events = [
        order_event(2, received_at=at(2 + MICROSECOND_IN_HOURS)),
        order_event(2, 100, received_at=at(104.5)),
    ]
    sample.land(
        "order_events",
        [on_time_event, {**on_time_event, "received_at": at(900)}, *late_events],
    )
    late_arrivals_df = health.late_arrivals(spark, sample.path)
    assert collect_sorted_rows(late_arrivals_df, *late_arrivals_df.columns) == [
        (SHOP, START.date(), 2, 1, 4.5, at(104.5))
    ]


def test_payment_match_window_is_zero_to_thirty_minutes_inclusive(spark, sample):
    delays = [-MICROSECOND_IN_HOURS, 0, 0.5, 0.5 + MICROSECOND_IN_HOURS]
    sample.land(
        "order_events",
        [*map(order_event, range(5)), order_event(9, topic="orders/updated")],
    )
    captures = [
        gateway_event(f"p{order_id}", delay, order_id=order_id)
        for order_id, delay in enumerate(delays)
    ]
    sample.land(
        "gateway_events",
        [
            *captures,
            make_failed_payment_event("f", order_id=4),
            gateway_event("by reference", order_ref="#4"),
        ],
    )
    matches_df = stream_trials.stream_order_payment_match(spark, sample.path)
    assert collect_sorted_rows(
        matches_df, "order_id", "payment_id", "paid_in_time"
    ) == [
        (0, None, False),
        (1, "p1", True),
        (2, "p2", True),
        (3, None, False),
        (4, None, False),
    ]
