"""Trial runs of the jobs: each runs the real job against new scratch tables and returns its output.

Use them to preview the effect of a load on the historical data. The CLI runs the same jobs against persistent tables.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null
from tillbook.jobs import (
    backfill,
    cash_on_delivery,
    cycle,
    dashboard,
    live_dashboard,
    lockouts,
    migration,
    onboarding,
    period_export,
    reconciliation,
    replay,
    restatement,
    shipping_metrics,
    sync,
    watchdog,
    webhook_loader,
)
from tillbook.operators.finance import compare_reports
from tillbook.operators.orders import ORDER_FIELDS
from tillbook.operators.registry import resolve_active_store
from tillbook.operators.relational import mark_changes, mark_new, union_by_name
from tillbook.operators.state import distinct_scans
from tillbook.plans.defaults import (
    AS_OF,
    CLOSED_FIRST,
    CLOSED_LAST,
    MONTH_FIRST,
    MONTH_LAST,
    PUBLISHED_AT,
)
from tillbook.sources import catalog
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse


def storefront_webhook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed order webhooks and return the orders table with new orders flagged."""
    orders = _run_webhook_load(spark, data_dir, "order")
    return orders.select("store_id", "order_id", *ORDER_FIELDS, "event_ts", "is_new")


def fulfillment_webhook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed fulfillment webhooks and return the fulfillments table with new fulfillments flagged."""
    fulfillments = _run_webhook_load(spark, data_dir, "fulfillment")
    return fulfillments.select(
        "store_id", "fulfillment_id", "order_id", "status", "awb", "event_ts", "is_new"
    )


def gateway_webhook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed gateway webhooks and return the union of the payments, refunds and payouts tables."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    webhook_loader.start(warehouse, webhook_loader.GATEWAY).awaitTermination()
    refunds = warehouse.refunds().withColumnRenamed("payment_id", "refunded_payment_id")
    tables = {
        "payment": warehouse.payments().withColumnRenamed("payment_id", "entity_id"),
        "refund": refunds.withColumnRenamed("refund_id", "entity_id"),
        "payout": warehouse.payouts().withColumnRenamed("settlement_id", "entity_id"),
    }
    detail_cols = [
        "status",
        "event_ts",
        "amount_minor",
        "order_id",
        "fee_minor",
        "settlement_id",
        "refunded_payment_id",
    ]
    combined = union_by_name(
        df.withColumn("entity", F.lit(entity)) for entity, df in tables.items()
    )
    return combined.select("store_id", "entity", "entity_id", *detail_cols)


def quarantine_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every webhook delivery that cannot be loaded, with the rejection reason and raw body."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    webhook_loader.quarantine_all(warehouse)
    quarantined = warehouse.table(catalog.QUARANTINED_DELIVERIES).read()
    return quarantined.select(
        "delivery_id", "store_id", "feed", "topic", "received_at", "reason", "body"
    )


def quarantine_replay_job(
    spark: SparkSession, data_dir: str, *, former_secret: str = "dummy-old"
) -> DataFrame:
    """Load the landed webhooks, replay quarantined deliveries with a previous secret, and return their outcomes."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    webhook_loader.start(warehouse, webhook_loader.EVERYTHING).awaitTermination()
    replay.run(warehouse, [former_secret])
    return replay.read(warehouse)


def order_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders from the API and return the orders table with each row labeled inserted, updated or kept."""
    outcome = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("landed_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    orders = _run_sync(spark, data_dir, "orders")
    return orders.select(
        "store_id", "order_id", *ORDER_FIELDS, "event_ts", outcome.alias("outcome")
    )


def payment_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payments from the API and return the payments table with each row labeled inserted, updated or kept."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    payments_before = warehouse.payments()
    sync.run(warehouse, ["payments"])
    return mark_changes(warehouse.payments(), payments_before, catalog.PAYMENTS.key)


def ad_spend_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ad reports from the API and return the ad spend table with new campaign-day rows flagged."""
    return _run_sync(spark, data_dir, "ads").select(
        "store_id",
        "ad_account_id",
        "campaign_id",
        "spend_date",
        "campaign_name",
        "spend_minor",
        "fetched_at",
        "is_new",
    )


def velocity_shipment_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert shipments from the ``velocity`` courier API and return its shipments with new waybills flagged."""
    return _run_courier_sync(spark, data_dir, "velocity")


def itl_shipment_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert shipments from the ``itl`` courier API and return its shipments with new waybills flagged."""
    return _run_courier_sync(spark, data_dir, "itl")


def tracking_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tracking scans from both courier APIs and return the scans table with new scans flagged."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    sync.run(warehouse, ["tracking"])
    is_new = F.bool_and(F.col("load").isNotNull()).alias("is_new")
    return distinct_scans(warehouse.scans(), is_new).select(
        *catalog.SCANS.schema, "is_new"
    )


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each store's product catalog and inventory from the API pages and return the table."""
    return _run_initial_load(spark, data_dir, catalog.PRODUCTS)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each store's customers from the API pages and return the table."""
    return _run_initial_load(spark, data_dir, catalog.CUSTOMERS)


def log_sync_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one row per bulk API pull with its outcome and its valid and rejected record counts."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    sync.log_pulls(warehouse)
    return warehouse.table(sync.PULL_LOG).read()


def current_orders(
    spark: SparkSession, data_dir: str, *, num_batches: int = 3
) -> DataFrame:
    """Upsert the full order event log into an empty table in batches and return one row per order."""
    warehouse = Warehouse.for_trial(spark, data_dir).without_history()
    migration.replay_log(
        warehouse.table(catalog.ORDERS),
        warehouse.inputs.read("order_events"),
        num_batches,
    )
    line_count = zero_if_null(F.array_size("line_items")).alias("line_count")
    return warehouse.orders().select(
        "store_id", "order_id", *ORDER_FIELDS, "event_ts", "topic", line_count
    )


def order_id_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing order IDs on payments and shipments from their reference and return each record's outcome."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    outcomes = backfill.preview(warehouse)
    backfill.run(warehouse)
    return outcomes


def shipping_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of daily volume, outcome rates, transit time and freight per store and courier."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    shipping_metrics.run(warehouse)
    return shipping_metrics.read(warehouse)


def reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four reconciliations, persist the findings and return a summary."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    reconciliation.run(warehouse)
    return reconciliation.summary(warehouse)


def cod_reconcile_job(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    grace_days: int = cash_on_delivery.REMITTANCE_GRACE_DAYS,
) -> DataFrame:
    """Reconcile courier remittances with delivered orders to find overdue, underpaid, duplicate or unmatched cash."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    cash_on_delivery.run(warehouse, as_of, grace_days)
    return cash_on_delivery.read(warehouse)


def credential_lockout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an alert for each time a vendor rejected a store's token, including when access was restored."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    lockouts.run(warehouse)
    return lockouts.read(warehouse)


def watchdog_job(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify every expected feed as healthy, failing, stale or never run, and write the alerts."""
    return watchdog.run(Warehouse.for_trial(spark, data_dir), as_of)


def store_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    *,
    requested_store_id: str = "store-77",
    saved_store_id: str = "store-03",
    start_date: date = MONTH_FIRST,
    end_date: date = MONTH_LAST,
) -> DataFrame:
    """Import the active store into its own tables and serve its daily metrics for a period from only those tables."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    migration.import_store(
        warehouse,
        dashboard.SHOWN_TABLES,
        resolve_active_store(warehouse.stores(), requested_store_id, saved_store_id),
    )
    return dashboard.serve(
        warehouse.without_history(),
        requested_store_id,
        saved_store_id,
        start_date,
        end_date,
    )


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed webhooks and API pages on top of the historical data and return the stored daily metrics."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    live_dashboard.run(warehouse)
    return live_dashboard.read(warehouse)


def store_onboarding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the tables of newly registered stores and return their row counts and amounts."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    store_ids = onboarding.find_new_stores(warehouse)
    onboarding.run(warehouse, store_ids)
    return onboarding.summary(warehouse, store_ids)


def store_period_export(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = CLOSED_FIRST,
    end_date: date = CLOSED_LAST,
) -> DataFrame:
    """Export a period's orders to one directory per store, using each store's local dates, and read them back."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    period_export.run(warehouse, start_date, end_date)
    return period_export.read(warehouse, start_date, end_date)


def sales_restatement(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = PUBLISHED_AT
) -> DataFrame:
    """Publish the daily sales report as of ``cutoff``, refresh it with all later events, and show which days changed."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    restatement.publish(warehouse, cutoff)
    published = restatement.read(warehouse)
    restatement.refresh(warehouse, cutoff)
    return compare_reports(published, restatement.read(warehouse)).where(
        F.col("business_date") < cutoff.date()
    )


def full_sync_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one full cycle, from landed webhooks and API pages to reconciled tables, and return each store's totals."""
    warehouse = Warehouse.for_trial(spark, data_dir)
    cycle.run(warehouse)
    return cycle.store_totals(warehouse)


def _run_webhook_load(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    warehouse = Warehouse.for_trial(spark, data_dir)
    table = warehouse.table(webhook_loader.TARGETS[entity])
    versions_before = table.versions()
    webhook_loader.start(warehouse, [entity]).awaitTermination()
    return mark_new(table.read(), versions_before, table.spec.key)


def _run_sync(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    warehouse = Warehouse.for_trial(spark, data_dir)
    table = warehouse.table(sync.TARGETS[resource])
    versions_before = table.versions()
    sync.run(warehouse, [resource])
    return mark_new(table.read(), versions_before, table.spec.key)


def _run_courier_sync(spark: SparkSession, data_dir: str, courier: str) -> DataFrame:
    shipments = _run_sync(spark, data_dir, courier).where(
        F.col("shipping_partner") == courier
    )
    detail_cols = [
        "order_id",
        "order_ref",
        "shipped_at",
        "freight_minor",
        "dest_zone",
        "weight_grams",
        "fetched_at",
    ]
    return shipments.select(
        "store_id", "shipping_partner", "awb", *detail_cols, "is_new"
    )


def _run_initial_load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    warehouse = Warehouse.for_trial(spark, data_dir).without_history()
    sync.run(warehouse, [spec.name])
    return warehouse.table(spec).read().drop("fetched_at", "landed_id", "pos")
