"""Trial runs of the streaming views: each streams all its input into new scratch tables and returns the final state."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import (
    daily_finance,
    dedup,
    failure_alerts,
    payment_match,
    sales_windows,
    silence_alerts,
)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the webhook delivery stream without dropping late events."""
    return _run_stream_to_completion(spark, data_dir, dedup).select(
        "delivery_id", "store_id", "feed", "event_id", "topic", "received_at"
    )


def stream_sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a provisional count and value of newly created orders per store and hour."""
    return _run_stream_to_completion(spark, data_dir, sales_windows)


def stream_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert from the health log stream each time a feed has no successful run for two scheduled intervals."""
    return _run_stream_to_completion(spark, data_dir, silence_alerts)


def stream_daily_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales and cash metrics from the order and gateway streams, including corrections."""
    return _run_stream_to_completion(spark, data_dir, daily_finance)


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the stream of new orders with the payment stream, and report orders still unpaid after 30 minutes."""
    return _run_stream_to_completion(spark, data_dir, payment_match)


def stream_payment_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the failure rate of each payment method over sliding windows to detect gateway outages."""
    return _run_stream_to_completion(spark, data_dir, failure_alerts)


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, stream_module: ModuleType
) -> DataFrame:
    warehouse = Warehouse.for_trial(spark, data_dir)
    stream_module.start(warehouse).awaitTermination()
    return stream_module.read(warehouse)
