"""Reconciliation reports that compare one feed with another."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import matching, reconcile
from tillbook.sources.warehouse import Warehouse


def reconcile_payments(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    tolerance_minor: int = 0
) -> DataFrame:
    """Compare each order's total with its captured amount, and list captures with no matching order."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return reconcile.reconcile_payments(
        warehouse.order_headers(), warehouse.captures(), tolerance_minor
    )


def reconcile_refunds(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compare refunds with their original capture, and find those that exceed it or have no matching capture."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return reconcile.reconcile_refunds(warehouse.captures(), warehouse.refunds())


def reconcile_settlements(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    tolerance_minor: int = 0
) -> DataFrame:
    """Compare each payout with its captures net of fees, and find missing or unmatched payouts."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return reconcile.reconcile_settlements(
        warehouse.captures(), warehouse.payouts(), tolerance_minor
    )


def reconcile_shipments(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Find unshipped orders, cancelled orders that were shipped, and waybills with no matching order."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return reconcile.reconcile_shipments(
        warehouse.order_headers(), warehouse.shipments()
    )


def reconcile_fulfillments(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Find fulfillments whose waybill number is missing, mistyped or belongs to another order."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return reconcile.reconcile_fulfillments(
        warehouse.fulfillments(), warehouse.shipments(), warehouse.orders()
    )


def order_ledger(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return one row per order with its captured amount, fees, refunds, freight and net amount."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    orders = warehouse.order_headers()
    return reconcile.order_ledger(
        orders, warehouse.captures(), warehouse.refunds(), warehouse.shipments()
    )


def match_orphan_payments(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    max_gap_hours: int = 48
) -> DataFrame:
    """Propose one-to-one matches between orphan captures and unpaid orders, by amount and time."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return matching.match_orphan_payments(
        warehouse.order_headers(), warehouse.captures(), max_gap_hours
    )
