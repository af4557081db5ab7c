"""Data quality checks for feeds: missed webhooks, new waybills and malformed identifiers."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import identifiers
from tillbook.operators.relational import first_per_key, union_by_name
from tillbook.operators.state import SHIPMENT_KEY


def find_missed_webhooks(
    events: DataFrame, entity: str, id_column: str, webhook_topics: Collection[str]
) -> DataFrame:
    """Return ids in a change log that were pulled but never delivered on any of ``webhook_topics``."""
    is_pull = F.col("topic") == "pull"
    entity_events = events.where(
        F.col(id_column).isNotNull() & F.col("topic").isin("pull", *webhook_topics)
    )
    delivery_summary = entity_events.groupBy(id_column, "store_id").agg(
        F.bool_and(is_pull).alias("only_pulled"),
        F.min("received_at").alias("first_pulled_at"),
    )
    return delivery_summary.where("only_pulled").select(
        "store_id",
        F.lit(entity).alias("entity"),
        F.col(id_column).cast("string").alias("entity_id"),
        "first_pulled_at",
    )


def find_new_shipments(pulled_shipments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the earliest record of each pulled waybill not already in ``shipments`` for that store and courier."""
    snapshots = pulled_shipments.withColumnRenamed("fetched_at", "first_seen_at")
    first_seen = first_per_key(
        snapshots, SHIPMENT_KEY, "first_seen_at", "landed_id", "pos"
    )
    return first_seen.join(shipments, list(SHIPMENT_KEY), "left_anti").select(
        "store_id",
        "shipping_partner",
        "awb",
        "order_id",
        "order_ref",
        "shipped_at",
        "freight_minor",
        "first_seen_at",
    )


def normalize_ids(store_feeds: DataFrame, fulfillment_events: DataFrame) -> DataFrame:
    """Return each distinct raw shop domain, ad account and waybill number, with its normalized value if valid."""
    id_specs = {
        "domain": (
            store_feeds.where(F.col("feed") == "orders"),
            "account_ref",
            identifiers.valid_domain,
        ),
        "ad_account": (
            store_feeds.where(F.col("feed") == "ads"),
            "account_ref",
            identifiers.valid_ad_account,
        ),
        "awb": (fulfillment_events, "awb", identifiers.valid_waybill),
    }
    normalized = union_by_name(
        df.select(
            "store_id", F.lit(kind).alias("kind"), F.col(column).alias("raw_value")
        )
        .dropna()
        .distinct()
        .withColumn("clean_value", normalize(F.col("raw_value")))
        for kind, (df, column, normalize) in id_specs.items()
    )
    return normalized.withColumn("valid", F.col("clean_value").isNotNull())
