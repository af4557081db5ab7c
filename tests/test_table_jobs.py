"""Tests for jobs that build derived tables, covering which data a rerun overwrites and which it preserves."""

from datetime import date

import pyarrow.parquet as pq

from tests.comparison import assert_tables_equal, collect_sorted_rows
from tests.samples import (
    OTHER_SHOP,
    SHOP,
    at,
    feed_run,
    gateway_event,
    order_event,
    scan,
    shipment,
)
from tillbook.jobs import (
    migration,
    period_export,
    restatement,
    watchdog,
)
from tillbook.operators.finance import aggregate_daily_sales
from tillbook.operators.registry import resolve_active_store
from tillbook.sources import catalog


def test_incremental_sales_refresh_matches_full_rebuild(sample):
    initial_events = [
        order_event(order_id, created_at=at(24 * day))
        for order_id, day in enumerate([0, 0, 1, 2, 3])
    ]
    edited = order_event(0, 500, topic="orders/updated", total_minor=1)
    cancelled = order_event(
        2,
        1,
        topic="orders/cancelled",
        created_at=at(24),
        cancelled_at=at(1),
        received_at=at(500),
    )
    redated = order_event(3, 500, topic="orders/updated", created_at=at(24 * 5))
    sample.land("order_events", [*initial_events, edited, cancelled, redated])
    warehouse = sample.warehouse
    restatement.publish(warehouse, at(400))
    restatement.refresh(warehouse, at(400))

    assert_tables_equal(
        restatement.read(warehouse),
        aggregate_daily_sales(warehouse.orders(), warehouse.stores()),
    )
    rewritten_dates = collect_sorted_rows(
        warehouse.table(restatement.SALES_REPORT).changes(), "business_date"
    )
    assert [day.day for (day,) in rewritten_dates] == [10, 11, 12, 15]


def test_reexport_overwrites_only_requested_period(sample):
    first_day = (date(2024, 4, 10),) * 2
    second_day = (date(2024, 4, 11),) * 2
    midnight = 12.5
    sample.land("order_events", [order_event(1, created_at=at(midnight - 0.001))])
    sample.land("order_events", [order_event(2, created_at=at(midnight))])
    for period in (first_day, second_day):
        period_export.run(sample.warehouse, *period)
    sample.land(
        "order_events",
        [
            order_event(1, 1, created_at=at(midnight)),
            order_event(3, store_id=OTHER_SHOP),
        ],
    )
    period_export.run(sample.warehouse, *first_day)

    assert collect_sorted_rows(
        period_export.read(sample.warehouse, *first_day), "order_id", "currency"
    ) == [(3, "USD")]
    assert collect_sorted_rows(
        period_export.read(sample.warehouse, *second_day), "order_id", "currency"
    ) == [(2, "INR")]
    period_export.run(sample.warehouse, *second_day)
    arrow_table = pq.read_table(
        period_export.folder(sample.warehouse, *second_day).path
    )
    assert sorted(arrow_table["order_id"].to_pylist()) == [1, 2]


def test_watchdog_alerts_once_per_check_time(sample):
    sample.land(
        "feed_health_log",
        [
            feed_run(-2),
            feed_run(-2.001, feed="itl"),
            feed_run(-1, feed="payments"),
            feed_run(0, "error", feed="payments"),
            feed_run(1, feed="ads"),
        ],
    )
    watchdog.run(sample.warehouse, at(0))
    health_df = watchdog.run(sample.warehouse, at(0))
    health_by_feed = {
        feed: state
        for store, feed, state in collect_sorted_rows(
            health_df, "store_id", "feed", "health"
        )
        if store == SHOP
    }
    assert (
        health_by_feed.items()
        >= {
            "orders": "healthy",
            "itl": "stale",
            "payments": "failing",
            "ads": "never_run",
        }.items()
    )
    assert (
        sample.warehouse.table(watchdog.ALERTS).changes().count()
        == health_df.count() - 1
    )


def test_order_log_replay_is_idempotent_across_batch_counts(sample):
    updated = order_event(1, 5, topic="orders/updated", received_at=at(90))
    cancelled = order_event(1, 5, topic="orders/cancelled")
    sample.land(
        "order_events", [order_event(1), updated, cancelled, order_event(2, 40)]
    )
    table = sample.warehouse.without_history().table(catalog.ORDERS)
    for num_batches in (3, 2):
        migration.replay_log(
            table, sample.warehouse.inputs.read("order_events"), num_batches
        )
        assert collect_sorted_rows(table.read(), "order_id", "topic") == [
            (1, "orders/cancelled"),
            (2, "orders/create"),
        ]


def test_active_store_falls_back_from_requested_to_saved_to_first(sample):
    stores_df = sample.warehouse.stores()
    assert resolve_active_store(stores_df, SHOP, OTHER_SHOP) == SHOP
    assert resolve_active_store(stores_df, "unknown", SHOP) == SHOP
    assert resolve_active_store(stores_df, None, "unknown") == OTHER_SHOP
    assert resolve_active_store(stores_df.limit(0), SHOP) is None
