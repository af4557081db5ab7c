"""Finance reports on store sales, cash inflow and costs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.dashboard import daily_figures
from tillbook.operators import finance
from tillbook.sources.warehouse import Warehouse


def finance_summary(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Report each store's sales, cash inflow, costs and net cash per day, week and month."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return finance.finance_summary(daily_figures(warehouse), warehouse.stores())


def store_rollup(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Roll up monthly metrics with a subtotal per store and a total per currency."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return finance.store_rollup(daily_figures(warehouse), warehouse.stores())


def finance_trend(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Build a gap-filled daily sales series per store, with cumulative, rolling and day-over-day metrics."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return finance.finance_trend(
        finance.aggregate_daily_sales(warehouse.orders(), warehouse.stores())
    )


def sales_anomalies(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Flag days on which a store's order count spikes or drops relative to its trailing four-week baseline."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return finance.detect_sales_anomalies(
        finance.aggregate_daily_sales(warehouse.orders(), warehouse.stores())
    )
