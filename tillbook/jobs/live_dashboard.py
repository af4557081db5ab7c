"""Incrementally maintain the dashboard's daily metrics table as webhooks and API pages are ingested.

The webhook and sync loaders write the shared tables and the quarantine tables. A third stream consumes their output,
along with historical data and courier remittances, and rewrites only the store-days affected by each micro-batch. A
dashboard request then reads only one store's partitions of that table.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.times import SECOND, micros_between
from tillbook.jobs import sync, webhook_loader
from tillbook.operators import finance, state
from tillbook.operators.registry import filter_active_store
from tillbook.sources import catalog, schemas
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.intake import Intake, await_all
from tillbook.streaming.summaries import (
    FactSource,
    apply_batch,
    counted_facts_spec,
    read_summary,
    summary_spec,
)

TARGET_LATENCY_SECONDS = 10

DAILY_SUMMARY = summary_spec(
    "dashboard_days",
    {"store_id": "string", "business_date": "date"},
    [*finance.MEASURES, "cod_minor"],
    per_store=True,
)
LATENCY = TableSpec(
    "dashboard_latency",
    {
        "feed": "string",
        "run": "string",
        "shown_at": "timestamp",
        **dict.fromkeys(["events", "within_target"], "bigint"),
        **dict.fromkeys(["mean_seconds", "max_seconds"], "double"),
    },
    ("run", "feed"),
    per_store=False,
)
_REMITTANCE_LINES = TableSpec(
    "remittances",
    schemas.HISTORY_SCHEMAS["cod_remittances"],
    state.REMITTANCE_KEY,
    state.remittance_lines,
)
COUNTED_SNAPSHOTS = {
    spec.name: counted_facts_spec(DAILY_SUMMARY, spec)
    for spec in (
        catalog.ORDERS,
        catalog.PAYMENTS,
        catalog.REFUNDS,
        catalog.SHIPMENTS,
        catalog.AD_SPEND,
        _REMITTANCE_LINES,
    )
}
TABLES = (DAILY_SUMMARY, LATENCY, *COUNTED_SNAPSHOTS.values())

_SOURCE_LOGS = (
    "order_events",
    "gateway_events",
    "shipments",
    "ad_snapshots",
    "cod_remittances",
)


def run(warehouse: Warehouse, stream_config: Intake = Intake()) -> None:
    """Ingest all new files and refresh the metrics, running continuously if ``stream_config`` sets a trigger interval.

    This starts the webhook and sync loaders for all feeds, so run it instead of those two jobs.
    """
    queries = [
        webhook_loader.start(warehouse, webhook_loader.EVERYTHING, stream_config),
        sync.start(warehouse, sync.EVERYTHING, stream_config),
    ]
    if stream_config.every_seconds is None:
        await_all(queries)
    await_all([*queries, start(warehouse, stream_config)])


def start(warehouse: Warehouse, stream_config: Intake = Intake()) -> StreamingQuery:
    """Start the streaming query that updates the metrics from historical data and newly loaded rows."""

    def record_latency(batch: DataFrame, run_name: str) -> None:
        warehouse.table(LATENCY).upsert(
            _compute_latencies(batch, datetime.now(UTC)).withColumn(
                "run", F.lit(run_name)
            )
        )

    def process_batch(batch: DataFrame, run_name: str) -> None:
        apply_batch(
            warehouse,
            DAILY_SUMMARY,
            _build_contributions(warehouse.stores()),
            batch,
            run_name,
            afterwards=record_latency,
        )

    return stream_config.start(
        warehouse,
        DAILY_SUMMARY.name,
        stream_config.streams(warehouse, *_SOURCE_LOGS).drop("line_items"),
        process_batch,
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return the metrics for every store-day with at least one fact."""
    return finance.with_total_cash(read_summary(warehouse.table(DAILY_SUMMARY)))


def serve(
    warehouse: Warehouse,
    requested: str | None,
    saved: str | None,
    first: date,
    last: date,
) -> DataFrame:
    """Return the active store's daily metrics for a date range from the summary table alone, zero-filling missing days."""
    stores = warehouse.stores()
    daily_metrics = finance.densify_daily_metrics(
        read_summary(warehouse.table(DAILY_SUMMARY)), stores, first, last
    )
    return finance.with_total_cash(
        filter_active_store(daily_metrics, stores, requested, saved)
    )


def _build_contributions(stores: DataFrame) -> list[FactSource]:
    fact_sources = [
        ("orders", "order_events", lambda df: finance.sales_facts(df, stores)),
        (
            "payments",
            "gateway_events",
            lambda df: finance.capture_facts(state.captures(df), stores),
        ),
        ("refunds", "gateway_events", lambda df: finance.refund_facts(df, stores)),
        ("shipments", "shipments", lambda df: finance.freight_facts(df, stores)),
        ("ad_spend", "ad_snapshots", finance.ad_facts),
        (
            "remittances",
            "cod_remittances",
            lambda df: finance.remittance_facts(df, stores),
        ),
    ]
    return [
        FactSource(COUNTED_SNAPSHOTS[name], build_facts, log_name)
        for name, log_name, build_facts in fact_sources
    ]


def _compute_latencies(batch: DataFrame, published_at: datetime) -> DataFrame:
    """Aggregate the latency from receipt to the daily summary table for the batch's order and payment webhooks."""
    webhook_events = batch.where(
        F.col("landed_id").isNotNull() & (F.col("topic") != "pull")
    )
    feed = F.when(F.col("log") == "order_events", "orders").otherwise("payments")
    latency_seconds = micros_between("received_at", F.lit(published_at)) / SECOND
    return webhook_events.groupBy(feed.alias("feed")).agg(
        F.lit(published_at).alias("shown_at"),
        F.count("*").alias("events"),
        F.count_if(latency_seconds <= TARGET_LATENCY_SECONDS).alias("within_target"),
        F.avg(latency_seconds).alias("mean_seconds"),
        F.max(latency_seconds).alias("max_seconds"),
    )
