"""Test webhook and sync jobs: initial load, quarantine, health log and recovery. Payloads and secrets are synthetic."""

import pyarrow.parquet as pq

from tests.comparison import collect_sorted_rows
from tests.samples import (
    IDLE_SHOP,
    NEW_SHOP,
    OTHER_SHOP,
    SHOP,
    at,
    delivery,
    make_order_payload,
    order_event,
    page,
    shipment,
)
from tests.steering import stopped_before_publishing
from tillbook.jobs import onboarding
from tillbook.plans.finance import finance_summary
from tillbook.plans.health import go_live_check
from tillbook.sources import catalog


def test_onboarding_loads_only_new_stores_and_is_idempotent(sample):
    sample.land("order_events", [order_event(1), order_event(1, store_id=OTHER_SHOP)])
    sample.land(
        "webhook_inbox",
        [
            delivery("orders/create", make_order_payload(7), store_id)
            for store_id in (SHOP, NEW_SHOP)
        ],
    )
    sample.land(
        "api_pages",
        [
            page(
                "orders", [make_order_payload(7), make_order_payload(8)], store=NEW_SHOP
            )
        ],
    )
    new_stores = onboarding.find_new_stores(sample.warehouse)
    assert set(new_stores) == {NEW_SHOP, IDLE_SHOP}
    with stopped_before_publishing(catalog.HEALTH_LOG):
        onboarding.run(sample.warehouse, new_stores)
    onboarding.run(sample.warehouse, onboarding.find_new_stores(sample.warehouse))

    summary = collect_sorted_rows(
        onboarding.summary(sample.warehouse, new_stores),
        "store_id",
        "table_name",
        "row_count",
        "amount_minor",
    )
    assert len(summary) == 8
    assert [row for row in summary if row[2]] == [(NEW_SHOP, "orders", 2, 20_000)]
    assert not list(sample.tables.rglob(f"store_id={SHOP}"))
