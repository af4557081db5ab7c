"""Reports on the payment gateway."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import payments
from tillbook.plans.defaults import AS_OF
from tillbook.sources.warehouse import Warehouse


def current_payments(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Deduplicate the gateway event log to one row per payment, so repeated success events count once."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return warehouse.payments()


def payment_outcomes(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report payment attempts, captures, failures and the success rate per store and day."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return payments.payment_outcomes(warehouse.payments(), warehouse.stores())


def double_charges(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """List duplicate captures for the same order, with the amount still to be refunded."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return payments.find_duplicate_charges(
        warehouse.orders(), warehouse.captures(), warehouse.refunds()
    )


def unsettled_aging(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Build an aging report of captured payments that the gateway has not settled yet."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return payments.unsettled_aging(warehouse.log("gateway_events"), as_of)


def gateway_fee_audit(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Find captures with an unusually high fee for their store and payment method."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return payments.gateway_fee_audit(warehouse.captures())


def gateway_balance(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compute each store's daily running balance held by the gateway."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return payments.gateway_balance(
        warehouse.captures(), warehouse.payouts(), warehouse.stores()
    )


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report the recovery rate after a failed payment attempt and the unrecovered value, per payment method."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return payments.failed_payment_recovery(warehouse.orders(), warehouse.payments())
