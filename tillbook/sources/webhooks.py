"""Route landed webhook deliveries, verify their signatures and parse them into change log rows.

All transformations are row-wise. Bodies are never shuffled, and the same code handles batch and streaming input.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.signatures import hmac_key, hmac_sha256
from tillbook.operators.relational import broadcast_join_if_small, with_pushdown_barrier
from tillbook.sources import layouts
from tillbook.sources.layouts import RecordLayout, parse_bodies, get_parsed_body
from tillbook.sources.schemas import LANDING_SCHEMAS

UNHANDLED = "unhandled"


@dataclass(frozen=True)
class Route:
    """The endpoint, topics and body layout for one entity type."""

    feed: str
    topics: tuple[str, ...]
    layout: RecordLayout


# The five storefront topics and five gateway topics, grouped by entity.
ROUTES = {
    "order": Route(
        "orders", ("orders/create", "orders/updated", "orders/cancelled"), layouts.ORDER
    ),
    "fulfillment": Route(
        "orders", ("fulfillments/create", "fulfillments/update"), layouts.FULFILLMENT
    ),
    "payment": Route(
        "payments",
        ("payment.captured", "payment.failed", "order.paid"),
        layouts.WEBHOOK_PAYMENT,
    ),
    "refund": Route("payments", ("refund.created",), layouts.REFUND),
    "payout": Route("payments", ("settlement.processed",), layouts.PAYOUT),
}


def route_topics(deliveries: DataFrame) -> DataFrame:
    """Add an ``entity`` column based on feed and topic. A known topic at the wrong endpoint is also unhandled."""
    entity_cases = [
        F.when(
            (F.col("feed") == route.feed) & F.col("topic").isin(*route.topics), entity
        )
        for entity, route in ROUTES.items()
    ]
    return deliveries.withColumn("entity", F.coalesce(*entity_cases, F.lit(UNHANDLED)))


def verify_signatures(deliveries: DataFrame, store_feeds: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: no_secret, unsigned, valid or invalid. Derived signing keys are not returned.

    If ``store_feeds`` has a ``former_secrets`` array, signatures made with any of those secrets are also valid.
    """
    secret = F.col("signing_secret")
    signature = F.col("signature")

    def signature_matches(key: Column) -> Column:
        return F.lower(signature) == hmac_sha256(key, F.col("body"))

    key_columns = {"key": hmac_key(secret)}
    is_valid = signature_matches(F.col("key"))
    if "former_secrets" in store_feeds.columns:
        key_columns["former_keys"] = F.transform("former_secrets", hmac_key)
        is_valid |= F.exists("former_keys", signature_matches)
    signing_keys = (
        store_feeds.where(secret.isNotNull())
        .withColumns(key_columns)
        .select("store_id", "feed", *key_columns)
    )
    verdict = (
        F.when(F.col("key").isNull(), "no_secret")
        .when(signature.isNull(), "unsigned")
        .when(is_valid, "valid")
        .otherwise("invalid")
    )
    return (
        broadcast_join_if_small(deliveries, signing_keys, ["store_id", "feed"])
        .withColumn("verdict", verdict)
        .drop(*key_columns)
    )


def screen(
    deliveries: DataFrame,
    store_feeds: DataFrame,
    entities: Collection[str] = tuple(ROUTES),
    keep: Collection[str] = (),
) -> DataFrame:
    """Validate the deliveries for ``entities``, plus unhandled ones unless their endpoint only serves other entities.

    Each row gets a rejection ``reason`` (null if accepted) and its typed record in a column named after its entity.
    Only rejected rows retain their body. ``keep`` lists columns outside the inbox schema to pass through.
    Split the result with ``select_accepted_events`` and ``rejected``.
    """
    routes = {entity: ROUTES[entity] for entity in entities}
    other_feeds = {route.feed for route in ROUTES.values()} - {
        route.feed for route in routes.values()
    }
    entity_col = F.col("entity")
    in_scope = entity_col.isin(*routes) | (
        (entity_col == UNHANDLED) & ~F.col("feed").isin(sorted(other_feeds))
    )

    verified = verify_signatures(route_topics(deliveries).where(in_scope), store_feeds)
    body_schemas = {entity: route.layout.shape() for entity, route in routes.items()}
    record_columns = {
        entity: F.when(
            get_parsed_body(entity).isNotNull(),
            route.layout.decode(get_parsed_body(entity)),
        )
        for entity, route in routes.items()
    }
    decoded = with_pushdown_barrier(
        parse_bodies(verified, "entity", body_schemas), record_columns
    )

    reason = F.when(F.col("verdict") != "valid", "bad_signature").when(
        entity_col == UNHANDLED, "unhandled_topic"
    )
    for entity, route in routes.items():
        record_error = (
            F.when(F.col(entity).isNull(), "malformed_body")
            .when(F.col("event_id").isNull(), "missing_key")
            .otherwise(route.layout.rejection(F.col(entity)))
        )
        reason = reason.when(entity_col == entity, record_error)
    validated = decoded.withColumn("reason", reason).withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )
    return validated.select(
        *LANDING_SCHEMAS["webhook_inbox"], *keep, "entity", "reason", *routes
    )


def select_accepted_events(validated: DataFrame, entity: str) -> DataFrame:
    """Return the accepted change log rows for one entity. Payment status is derived from the topic."""
    accepted_events = validated.where(
        (F.col("entity") == entity) & F.col("reason").isNull()
    ).select(
        F.col("delivery_id").alias("landed_id"),
        "store_id",
        "topic",
        "event_id",
        "received_at",
        f"{entity}.*",
    )
    if entity == "payment":
        return accepted_events.withColumn(
            "status",
            F.when(F.col("topic") == "payment.failed", "failed").otherwise("captured"),
        )
    return accepted_events


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected deliveries unmodified, with their rejection reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        *LANDING_SCHEMAS["webhook_inbox"], "reason"
    )


def events(deliveries: DataFrame, store_feeds: DataFrame, entity: str) -> DataFrame:
    """Validate raw deliveries and return the accepted change log rows for one entity."""
    return select_accepted_events(screen(deliveries, store_feeds, [entity]), entity)


def with_event_time(deliveries: DataFrame) -> DataFrame:
    """Add ``event_ts``, parsed from the body in its endpoint's timestamp format, regardless of topic or signature."""
    timestamp_layouts = {
        route.feed: RecordLayout(route.layout.field("event_ts"))
        for route in ROUTES.values()
    }
    parsed = parse_bodies(
        deliveries,
        "feed",
        {feed: layout.shape() for feed, layout in timestamp_layouts.items()},
    )
    timestamps = [
        layout.decode(get_parsed_body(feed))["event_ts"]
        for feed, layout in timestamp_layouts.items()
    ]
    return parsed.select(*deliveries.columns, F.coalesce(*timestamps).alias("event_ts"))
