"""Configuration checks for each store's integrations."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import setup_checks
from tillbook.operators.relational import union_by_name
from tillbook.sources import pages
from tillbook.sources.warehouse import Warehouse


def api_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify API failures as auth errors, rate limits, outages or malformed responses, per store and resource."""
    return setup_checks.api_diagnostics(
        pages.validate_pages(Warehouse(spark, data_dir).inputs.read("api_pages"))
    )


def ad_account_check(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Find stores that are charged with spend from an ad account they do not own."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return setup_checks.check_ad_account_ownership(
        warehouse.ad_spend(), warehouse.store_feeds()
    )


def unlisted_scan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the courier codes in stored or landed scans that are not yet mapped to a status."""
    inputs = Warehouse(spark, data_dir).inputs
    api_scans = pages.to_raw_scans(
        pages.extract_records(inputs.read("api_pages"), "tracking")
    )
    scans = union_by_name([inputs.read("tracking_scans"), api_scans])
    return setup_checks.find_unmapped_scan_codes(scans, inputs.read("courier_codes"))
