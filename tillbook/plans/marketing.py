"""Reports on ad spend."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import marketing
from tillbook.sources.warehouse import Warehouse


def campaign_daily_spend(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return daily spend per campaign from overlapping snapshots, and how much later snapshots revised it."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return marketing.campaign_daily_spend(warehouse.log("ad_snapshots"))


def top_campaigns(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None, *, top_n: int = 5
) -> DataFrame:
    """List each store's top campaigns by spend, with their share of its total ad spend."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return marketing.top_campaigns(warehouse.ad_spend(), top_n)


def acquisition_cost(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compare each store's weekly ad spend with the new customers acquired and their first orders."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return marketing.acquisition_cost(
        warehouse.orders(), warehouse.ad_spend(), warehouse.stores()
    )


def ad_spend_response(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Regress daily sales on daily ad spend per store, controlling for day of week."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return marketing.ad_spend_response(
        warehouse.orders(), warehouse.ad_spend(), warehouse.stores()
    )
