"""Daily sales and cash metrics, updated incrementally as edits, cancellations and late-arriving fees come in."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.finance import capture_facts, refund_facts, sales_facts
from tillbook.operators.state import captures
from tillbook.sources import catalog
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.intake import Intake
from tillbook.streaming.summaries import (
    FactSource,
    apply_batch,
    counted_facts_spec,
    read_summary,
    summary_spec,
)

DAILY_FINANCE = summary_spec(
    "live_daily_finance",
    {"store_id": "string", "business_date": "date"},
    ["orders", "sales_minor", "captured_minor", "fees_minor", "refunds_minor"],
)
COUNTED_ORDERS = counted_facts_spec(DAILY_FINANCE, catalog.ORDERS)
COUNTED_PAYMENTS = counted_facts_spec(DAILY_FINANCE, catalog.PAYMENTS)
COUNTED_REFUNDS = counted_facts_spec(DAILY_FINANCE, catalog.REFUNDS)
TABLES = (DAILY_FINANCE, COUNTED_ORDERS, COUNTED_PAYMENTS, COUNTED_REFUNDS)


def start(warehouse: Warehouse, source_config: Intake = Intake()) -> StreamingQuery:
    """Stream the order and gateway logs in one query, so that the summary has a single writer."""
    events = source_config.streams(warehouse, "order_events", "gateway_events").drop(
        "line_items"
    )

    def process_batch(batch: DataFrame, run_id: str) -> None:
        stores = warehouse.stores()
        fact_sources = [
            FactSource(
                COUNTED_ORDERS, lambda df: sales_facts(df, stores), "order_events"
            ),
            FactSource(
                COUNTED_PAYMENTS,
                lambda df: capture_facts(captures(df), stores),
                "gateway_events",
            ),
            FactSource(
                COUNTED_REFUNDS, lambda df: refund_facts(df, stores), "gateway_events"
            ),
        ]
        apply_batch(warehouse, DAILY_FINANCE, fact_sources, batch, run_id)

    return source_config.start(warehouse, DAILY_FINANCE.name, events, process_batch)


def read(warehouse: Warehouse) -> DataFrame:
    """Return the current metrics per store and business date."""
    return read_summary(warehouse.table(DAILY_FINANCE))
