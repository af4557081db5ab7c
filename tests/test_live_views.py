"""Test that live views converge regardless of batching, arrival order and restarts. Payloads are synthetic."""

import shutil
from dataclasses import replace
from random import Random

import pytest

from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_tables_equal, expected, collect_sorted_rows
from tests.metering import metered
from tests.samples import (
    OTHER_SHOP,
    SHOP,
    MICROSECOND_IN_HOURS,
    UNREGISTERED,
    SampleDataset,
    at,
    delivery,
    feed_run,
    gateway_event,
    order_event,
    refund,
)
from tests.steering import stopped_before_publishing
from tillbook.jobs import run_log
from tillbook.sources import catalog
from tillbook.streaming import (
    daily_finance,
    dedup,
    failure_alerts,
    payment_match,
    sales_windows,
    silence_alerts,
)
from tillbook.streaming.intake import Intake

EVENT_LOGS = ("order_events", "gateway_events")
VIEWS = {
    "stream_daily_finance": (daily_finance, EVENT_LOGS, daily_finance.COUNTED_PAYMENTS),
    "stream_sales_windows": (
        sales_windows,
        ("order_events",),
        sales_windows.COUNTED_CREATIONS,
    ),
    "stream_payment_failure_alerts": (
        failure_alerts,
        ("gateway_events",),
        failure_alerts.COUNTED_ATTEMPTS,
    ),
    "stream_order_payment_match": (payment_match, EVENT_LOGS, payment_match.MATCHES),
    "stream_dedup": (dedup, ("webhook_inbox",), dedup.FIRST_DELIVERIES),
}


@pytest.mark.parametrize("name", VIEWS)
def test_view_is_unaffected_by_overlapping_batches_and_failure_between_writes(
    sample, name
):
    view, input_tables, interrupted_table = VIEWS[name]
    tables = generate_edge_case_tables()

    def land_slice(start_fraction: float, end_fraction: float) -> None:
        for table in input_tables:
            rows = tables[table]
            sample.land(
                table,
                rows[int(start_fraction * len(rows)) : int(end_fraction * len(rows))],
            )

    land_slice(0, 0.6)
    view.start(sample.warehouse).awaitTermination()
    land_slice(0.4, 1)
    with stopped_before_publishing(interrupted_table):
        view.start(sample.warehouse).awaitTermination()
    view.start(sample.warehouse).awaitTermination()
    expected_table = expected(sample.path, name)
    assert_tables_equal(
        view.read(sample.warehouse).select(expected_table.column_names), expected_table
    )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_logged_job_runs_advance_event_time_only_after_history_is_processed(
    sample, files_per_batch
):
    for hour in range(4):
        sample.land("feed_health_log", [feed_run(hour)])
    run_log.record(
        sample.warehouse, run_log.generate_run_id(), feeds_of_all_stores=["ads"]
    )
    silence_alerts.start(
        sample.warehouse, Intake(files_per_batch=files_per_batch)
    ).awaitTermination()
    alerts_df = sample.warehouse.table(silence_alerts.SILENCE_ALERTS).changes()
    assert collect_sorted_rows(alerts_df, "feed", "last_ok_at", "alert_at") == [
        ("orders", at(3), at(5))
    ]


def test_view_includes_rows_from_loads_that_expired_while_stopped(sample):
    orders_table = sample.warehouse.table(catalog.ORDERS)
    for order_id in (1, 2):
        orders_table.upsert(
            sample.rows(orders_table.spec, [order_event(order_id, landed_id=order_id)])
        )
        orders_table.compact()
        for path in orders_table.superseded_loads():
            shutil.rmtree(path)
        sales_windows.start(sample.warehouse).awaitTermination()
        assert collect_sorted_rows(sales_windows.read(sample.warehouse), "orders") == [
            (order_id,)
        ]
        assert sample.warehouse.log("order_events").count() == order_id


def test_dedup_stores_only_new_or_earlier_deliveries(sample):
    for hours in (5, 6, 7, 4):
        sample.land(
            "webhook_inbox",
            [delivery("orders/create", {}, event_id="e", received_at=at(hours))] * 2,
        )
    dedup.start(sample.warehouse, Intake(files_per_batch=1)).awaitTermination()
    assert collect_sorted_rows(
        sample.warehouse.table(dedup.FIRST_DELIVERIES).changes(), "received_at"
    ) == [(at(4),), (at(5),)]
    assert collect_sorted_rows(dedup.read(sample.warehouse), "received_at") == [
        (at(4),)
    ]


@pytest.mark.parametrize("name", VIEWS)
def test_incremental_batch_cost_is_stable_with_ten_times_the_history(
    spark, tmp_path, name
):
    view, input_tables, _ = VIEWS[name]

    def land_events(sample: SampleDataset, order_ids: range) -> None:
        keys = [
            (order_id, f"{Random(order_id).getrandbits(48):x}")
            for order_id in order_ids
        ]
        rows_by_table = {
            "order_events": (
                order_event(order_id, order_id / 10, created_at=at(order_id / 10))
                for order_id, _ in keys
            ),
            "gateway_events": (
                gateway_event(key, order_id / 10, order_id=order_id)
                for order_id, key in keys
            ),
            "webhook_inbox": (
                delivery("orders/create", "{}", event_id=key) for _, key in keys
            ),
        }
        for table in input_tables:
            sample.land(table, rows_by_table[table])

    def measure_batch_cost(history_size: int) -> tuple[int, int]:
        sample = SampleDataset(spark, tmp_path / f"{history_size} rows")
        land_events(sample, range(0, 2 * history_size, 2))
        view.start(sample.warehouse).awaitTermination()
        land_events(sample, range(0, 2 * history_size, history_size // 50 + 1))
        with metered(spark, tmp_path / f"log-{history_size}") as tasks:
            view.start(sample.warehouse).awaitTermination()
        return sum(task.rows_scanned for task in tasks), sum(
            task.rows_sent for task in tasks
        )

    for small_history_cost, large_history_cost in zip(
        measure_batch_cost(5_000), measure_batch_cost(50_000)
    ):
        assert 0 < large_history_cost <= 1.5 * small_history_cost


def test_first_batch_is_deduplicated_once_for_both_aggregates_and_facts(
    spark, sample, tmp_path
):
    num_orders = 1_000
    sample.land(
        "order_events",
        [
            order_event(order_id, hours)
            for order_id in range(num_orders)
            for hours in (0, 1)
        ],
    )
    with metered(spark, tmp_path / "log") as tasks:
        daily_finance.start(sample.warehouse).awaitTermination()
    assert collect_sorted_rows(daily_finance.read(sample.warehouse), "orders") == [
        (num_orders,)
    ]
    # Each order is shuffled twice: once for deduplication and once for the sorted write.
    assert sum(task.rows_received for task in tasks) < 2.1 * num_orders


def test_daily_finance_handles_null_ids_duplicates_and_empty_batch(sample):
    def process_batch(orders: list[dict], payments: list[dict]) -> list[tuple]:
        sample.land("order_events", orders * 2)
        sample.land("gateway_events", payments * 2)
        daily_finance.start(sample.warehouse).awaitTermination()
        measures = [
            "orders",
            "sales_minor",
            "captured_minor",
            "fees_minor",
            "refunds_minor",
        ]
        return collect_sorted_rows(
            daily_finance.read(sample.warehouse), "store_id", *measures
        )

    orders = [
        order_event(None),
        order_event(None, 1, total_minor=7),
        order_event(1),
        order_event(1, store_id=None),
    ]
    payments = [
        gateway_event(None),
        gateway_event("p", 1),
        refund(None, "p", 1),
        refund("r", "p", 30),
    ]
    initial_totals = [(None, 1, 10_000, 0, 0, 0), (SHOP, 2, 10_007, 10_000, 0, 30)]
    assert process_batch(orders, payments) == initial_totals
    assert process_batch([], []) == initial_totals
    late_payments = [
        gateway_event("p", amount_minor=900),
        gateway_event("p", 2, fee_minor=20),
        gateway_event("p", 3),
    ]
    assert process_batch([order_event(1, 1, total_minor=None)], late_payments) == [
        initial_totals[0],
        (SHOP, 2, 7, 900, 20, 30),
    ]


def test_daily_finance_stores_only_events_that_determine_amount_and_fee(sample):
    overrides = [{}, {"fee_minor": 20}, {"order_id": 1}, {"settlement_id": "s"}]
    sample.land(
        "gateway_events",
        [gateway_event("p", hours, **fields) for hours, fields in enumerate(overrides)],
    )
    daily_finance.start(sample.warehouse).awaitTermination()
    assert collect_sorted_rows(
        daily_finance.read(sample.warehouse), "captured_minor", "fees_minor"
    ) == [(10_000, 20)]
    counted_df = sample.warehouse.table(daily_finance.COUNTED_PAYMENTS).versions()
    assert collect_sorted_rows(counted_df, "event_ts") == [(at(0),), (at(1),)]
    assert "pay_method" not in counted_df.columns


def test_daily_finance_corrects_facts_stored_with_wider_schema(sample):
    sample.land(
        "gateway_events",
        [gateway_event("p", fee_minor=5), gateway_event("p", 1, settlement_id="s")],
    )
    with pytest.MonkeyPatch.context() as patch:
        wide_spec = replace(
            daily_finance.COUNTED_PAYMENTS, schema=catalog.PAYMENTS.schema
        )
        patch.setattr(daily_finance, "COUNTED_PAYMENTS", wide_spec)
        daily_finance.start(sample.warehouse).awaitTermination()
    sample.warehouse.table(daily_finance.COUNTED_PAYMENTS).compact()
    sample.land("gateway_events", [gateway_event("p", 2, fee_minor=20)])
    daily_finance.start(sample.warehouse).awaitTermination()
    assert collect_sorted_rows(
        daily_finance.read(sample.warehouse), "captured_minor", "fees_minor"
    ) == [(10_000, 20)]


def test_lost_checkpoint_does_not_double_count(sample, tmp_path):
    sample.land("order_events", [order_event(1), order_event(2)])
    for checkpoint_name in ("first", "second"):
        sales_windows.start(
            sample.warehouse, Intake(checkpoint_dir=str(tmp_path / checkpoint_name))
        ).awaitTermination()
    assert collect_sorted_rows(
        sales_windows.read(sample.warehouse), "orders", "sales_minor"
    ) == [(2, 20_000)]


def test_silence_alert_fires_once_as_soon_as_deadline_passes(sample):
    def process_runs(*runs: dict) -> list[tuple]:
        sample.land("feed_health_log", runs)
        silence_alerts.start(sample.warehouse).awaitTermination()
        return collect_sorted_rows(
            sample.warehouse.table(silence_alerts.SILENCE_ALERTS).changes(),
            "last_ok_at",
            "alert_at",
        )

    assert process_runs(feed_run(0), feed_run(2, "error", store_id=OTHER_SHOP)) == []
    assert process_runs(
        feed_run(2), feed_run(4 + MICROSECOND_IN_HOURS, "error", store_id=UNREGISTERED)
    ) == [(at(2), at(4))]
    assert process_runs(feed_run(50, "error"), feed_run(51)) == [(at(2), at(4))]


def test_silence_alerts_are_correct_across_batches_and_restart(sample):
    runs = sorted(
        generate_edge_case_tables()["feed_health_log"],
        key=lambda run: run["finished_at"],
    )
    for batch in (runs[:150], runs[150:]):
        sample.land("feed_health_log", Random(5).sample(batch, len(batch)))
    with stopped_before_publishing(silence_alerts.SILENCE_ALERTS):
        silence_alerts.start(
            sample.warehouse, Intake(files_per_batch=1)
        ).awaitTermination()
    silence_alerts.start(sample.warehouse, Intake(files_per_batch=1)).awaitTermination()
    assert_tables_equal(
        silence_alerts.read(sample.warehouse), expected(sample.path, "stream_watchdog")
    )
