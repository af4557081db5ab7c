"""Reports on shipments and couriers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import shipping
from tillbook.operators.tracking import with_shipment_status
from tillbook.plans.defaults import AS_OF
from tillbook.sources.warehouse import Warehouse


def current_shipment_status(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return the current status, last scan time and first delivery time for each waybill."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    tracked_shipments = with_shipment_status(warehouse.shipments(), warehouse.scans())
    return tracked_shipments.select(
        "store_id",
        "shipping_partner",
        "awb",
        "shipped_at",
        "status",
        "last_scan_at",
        "delivered_at",
        "failed_attempts",
    )


def shipping_metrics(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    grain: str = "week"
) -> DataFrame:
    """Report volume, delivery and return rates, transit time and freight per store, courier and ``grain`` period."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    tracked_shipments = with_shipment_status(warehouse.shipments(), warehouse.scans())
    return shipping.shipping_metrics(
        tracked_shipments, warehouse.stores(), grain
    ).withColumnRenamed("ship_date", "period_start")


def approx_transit_percentiles(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compute approximate transit time percentiles per courier, zone and month across all stores."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    tracked_shipments = with_shipment_status(warehouse.shipments(), warehouse.scans())
    return shipping.transit_percentiles(tracked_shipments, warehouse.stores())


def courier_scorecard(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compare couriers per store and zone on first-attempt delivery, speed and cost per delivered shipment."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return shipping.courier_scorecard(
        with_shipment_status(warehouse.shipments(), warehouse.scans())
    )


def stuck_shipments(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    *,
    as_of: datetime = AS_OF
) -> DataFrame:
    """List open shipments whose status has not changed for three days, with the order value at risk."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return shipping.stuck_shipments(
        warehouse.shipments(), warehouse.scans(), warehouse.orders(), as_of
    )


def order_funnel(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report the weekly order funnel: paid, shipped and delivered counts, and the time to reach each stage."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    tracked_shipments = with_shipment_status(warehouse.shipments(), warehouse.scans())
    order_lifecycles = shipping.order_journeys(
        warehouse.order_headers(), warehouse.captures(), tracked_shipments
    )
    return shipping.order_funnel(order_lifecycles, warehouse.stores())


def return_losses(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report the cost of returned shipments per store and month, comparing orders paid online with all others."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    tracked_shipments = with_shipment_status(warehouse.shipments(), warehouse.scans())
    order_lifecycles = shipping.order_journeys(
        warehouse.order_headers(), warehouse.captures(), tracked_shipments
    )
    return shipping.return_losses(order_lifecycles, warehouse.stores())
