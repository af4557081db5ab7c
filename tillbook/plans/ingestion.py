"""Queries that parse and validate raw landing data without loading it into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import quality, state
from tillbook.operators.calendar import with_business_date
from tillbook.operators.orders import ORDER_FIELDS, explode_order_lines
from tillbook.operators.relational import union_by_name
from tillbook.operators.tracking import map_codes_to_statuses
from tillbook.sources import catalog, pages, webhooks
from tillbook.sources.schemas import EVENT_ENVELOPE, HISTORY_SCHEMAS
from tillbook.sources.warehouse import Warehouse

_ORDER_EVENT_COLUMNS = (*EVENT_ENVELOPE, "order_id", *ORDER_FIELDS, "line_items")
_PAYMENT_EVENT_COLUMNS = tuple(
    name for name in HISTORY_SCHEMAS["gateway_events"] if name != "refund_id"
)


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every webhook delivery with its entity type, since five topics share each endpoint."""
    deliveries = _read_webhook_inbox(spark, data_dir).select(
        "delivery_id", "store_id", "feed", "topic"
    )
    return webhooks.route_topics(deliveries.distinct())


def verify_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag webhook deliveries that were forged, tampered with or signed with the wrong secret."""
    verified_df = webhooks.verify_signatures(
        _read_webhook_inbox(spark, data_dir), Warehouse(spark, data_dir).store_feeds()
    )
    return verified_df.select("delivery_id", "store_id", "feed", "verdict").distinct()


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each webhook's event time (ISO string or epoch seconds) into a timestamp and the store's business date."""
    event_times = webhooks.with_event_time(_read_webhook_inbox(spark, data_dir)).select(
        "delivery_id", "store_id", "feed", "event_ts"
    )
    dated_df = with_business_date(
        event_times.distinct(), Warehouse(spark, data_dir).stores(), "event_ts"
    )
    return dated_df.select(*event_times.columns, "business_date")


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the amounts in all API feeds, whether decimal strings or minor units, to exact integers."""
    return pages.extract_amounts(_read_api_pages(spark, data_dir))


def normalize_ids(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Clean and validate manually entered shop domains, ad account IDs and waybill numbers."""
    warehouse = Warehouse(spark, data_dir, tables_dir)
    return quality.normalize_ids(
        warehouse.store_feeds(), warehouse.log("fulfillment_events")
    )


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted order webhooks into change log rows, one per delivery."""
    return _deduplicate_by_delivery(
        _read_webhook_events(spark, data_dir, "order"), *_ORDER_EVENT_COLUMNS
    )


def ingest_fulfillment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted fulfillment webhooks into change log rows, one per delivery."""
    return _deduplicate_by_delivery(
        _read_webhook_events(spark, data_dir, "fulfillment"),
        *HISTORY_SCHEMAS["fulfillment_events"],
    )


def ingest_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted payment capture and failure webhooks into change log rows, one per delivery."""
    return _deduplicate_by_delivery(
        _read_webhook_events(spark, data_dir, "payment"), *_PAYMENT_EVENT_COLUMNS
    )


def ingest_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted refund webhooks into one row per refund."""
    refunds = state.current_refunds(_read_webhook_events(spark, data_dir, "refund"))
    return refunds.select(
        "store_id", "refund_id", "payment_id", "amount_minor", "event_ts"
    )


def ingest_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted settlement webhooks into one row per payout."""
    payouts = state.current_payouts(_read_webhook_events(spark, data_dir, "payout"))
    return payouts.select("store_id", "settlement_id", "amount_minor", "event_ts")


def explode_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the line items in each order's latest webhook payload into order lines."""
    return explode_order_lines(
        state.current_orders(_read_webhook_events(spark, data_dir, "order"))
    )


def sync_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched orders into the change log rows that an order sync appends."""
    return (
        pages.to_events(_read_api_records(spark, data_dir, "orders"))
        .select(*_ORDER_EVENT_COLUMNS)
        .distinct()
    )


def sync_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched payments of any status into the change log rows that a payment sync appends."""
    return (
        pages.to_events(_read_api_records(spark, data_dir, "payments"))
        .select(*_PAYMENT_EVENT_COLUMNS)
        .distinct()
    )


def sync_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched ad reports into the distinct spend snapshots that an ad sync appends."""
    return (
        _read_api_records(spark, data_dir, "ads")
        .select(*HISTORY_SCHEMAS["ad_snapshots"])
        .distinct()
    )


def sync_shipments_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``velocity`` API records into the distinct, courier-tagged shipment versions that its sync appends."""
    return (
        pages.to_shipments(_read_api_records(spark, data_dir, "velocity"))
        .select(*HISTORY_SCHEMAS["shipments"])
        .distinct()
    )


def sync_shipments_itl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``itl`` API records into the distinct, courier-tagged shipment versions that its sync appends."""
    return (
        pages.to_shipments(_read_api_records(spark, data_dir, "itl"))
        .select(*HISTORY_SCHEMAS["shipments"])
        .distinct()
    )


def union_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both couriers' shipments in a common schema, tagged by courier, and keep each waybill's latest version."""
    fetched_shipments = pages.to_shipments(
        _read_api_records(spark, data_dir, *pages.COURIERS)
    )
    return state.current_shipments(fetched_shipments).select(
        *HISTORY_SCHEMAS["shipments"]
    )


def sync_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both couriers' fetched scan histories into deduplicated scans with canonical statuses."""
    courier_codes = Warehouse(spark, data_dir).inputs.read("courier_codes")
    mapped_scans = map_codes_to_statuses(
        pages.to_raw_scans(_read_api_records(spark, data_dir, "tracking")),
        courier_codes,
    )
    return state.distinct_scans(mapped_scans).select(*catalog.SCANS.schema)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid page and record from the bulk API fetches, with its location and rejection reason."""
    return (
        pages.rejected(pages.screen(_read_api_pages(spark, data_dir)))
        .drop("body")
        .distinct()
    )


def new_shipments(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """List the waybills fetched from either courier that are not yet in the warehouse."""
    fetched_shipments = pages.to_shipments(
        _read_api_records(spark, data_dir, *pages.COURIERS)
    )
    return quality.find_new_shipments(
        fetched_shipments, Warehouse(spark, data_dir, tables_dir).shipments()
    )


def missed_webhooks(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """List the orders and payments that appear in a bulk API fetch but in no webhook, whether loaded or pending."""
    warehouse = Warehouse(spark, data_dir, tables_dir)

    def find_missed_for_entity(entity: str, log_name: str, resource: str) -> DataFrame:
        landing_dfs = [
            _read_webhook_events(spark, data_dir, entity),
            pages.to_events(_read_api_records(spark, data_dir, resource)),
        ]
        events = union_by_name([warehouse.log(log_name), *landing_dfs])
        return quality.find_missed_webhooks(
            events, entity, f"{entity}_id", webhooks.ROUTES[entity].topics
        )

    return union_by_name(
        [
            find_missed_for_entity("order", "order_events", "orders"),
            find_missed_for_entity("payment", "gateway_events", "payments"),
        ]
    )


def _read_webhook_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).inputs.read("webhook_inbox")


def _read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).inputs.read("api_pages")


def _read_webhook_events(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return webhooks.events(
        _read_webhook_inbox(spark, data_dir),
        Warehouse(spark, data_dir).store_feeds(),
        entity,
    )


def _read_api_records(spark: SparkSession, data_dir: str, *resources: str) -> DataFrame:
    return pages.extract_records(_read_api_pages(spark, data_dir), *resources)


def _deduplicate_by_delivery(events: DataFrame, *columns: str) -> DataFrame:
    return events.select(F.col("landed_id").alias("delivery_id"), *columns).distinct()
