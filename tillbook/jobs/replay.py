"""After a webhook secret rotation, load the valid events that were quarantined for being signed with a previous secret."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.jobs.webhook_loader import TARGETS
from tillbook.operators.relational import (
    first_per_key,
    skew_safe_join,
    union_by_name,
    range_pruned_semi_join,
)
from tillbook.runtime import materialize
from tillbook.sources import catalog, webhooks
from tillbook.sources.table import upsert_concurrently
from tillbook.sources.warehouse import Warehouse

_EVENT_KEY = ["event_id", "store_id"]
_ENTITIES_BY_HISTORY_TABLE = {
    "order_events": ["order"],
    "fulfillment_events": ["fulfillment"],
    "gateway_events": ["payment", "refund", "payout"],
}


def run(warehouse: Warehouse, previous_secrets: Sequence[str]) -> None:
    """Revalidate each quarantined delivery that no earlier replay accepted, and record the outcome.

    For feeds that have a secret, signatures made with any of ``previous_secrets`` are also valid. An accepted delivery
    is marked ``duplicate`` if its event already exists and ``recovered`` otherwise. All others remain ``rejected``.
    """
    quarantine = warehouse.table(catalog.QUARANTINED_DELIVERIES)
    pending = quarantine.read().where(
        F.coalesce("replay_outcome", F.lit("rejected")) == "rejected"
    )
    feeds = _with_previous_secrets(warehouse.store_feeds(), previous_secrets)
    # Validation overwrites these two columns, but the quarantine table must retain their original values.
    original_cols = {"old_reason": F.col("reason"), "old_body": F.col("body")}
    validated = materialize(
        webhooks.screen(
            pending.withColumns(original_cols), feeds, keep=original_cols
        ).drop("body")
    )
    recovered = materialize(
        _deduplicate_new_events(
            warehouse, validated.where(F.col("reason").isNull()).drop("old_body")
        )
    )

    outcome = (
        F.when(F.isnotnull("replay_reason"), "rejected")
        .when(F.col("is_new"), "recovered")
        .otherwise("duplicate")
    )
    quarantine_updates = (
        validated.where(F.isnotnull("delivery_id"))
        .withColumnRenamed("reason", "replay_reason")
        .withColumnsRenamed({"old_reason": "reason", "old_body": "body"})
        .join(
            recovered.select("delivery_id", F.lit(True).alias("is_new")),
            "delivery_id",
            "left",
        )
        .withColumn("replay_outcome", outcome)
    )
    event_writes = [
        (warehouse.table(spec), webhooks.select_accepted_events(recovered, entity))
        for entity, spec in TARGETS.items()
    ]
    # Commit the quarantine updates last, so that an interrupted run leaves its deliveries pending.
    upsert_concurrently([*event_writes, (quarantine, quarantine_updates)])


def read(warehouse: Warehouse) -> DataFrame:
    """Return each quarantined delivery with its ``old_reason`` and the ``reason`` and ``outcome`` of its latest replay."""
    aliases = {
        "reason": "old_reason",
        "replay_reason": "reason",
        "replay_outcome": "outcome",
    }
    result_cols = [F.col(name).alias(alias) for name, alias in aliases.items()]
    quarantined = warehouse.table(catalog.QUARANTINED_DELIVERIES).read()
    return quarantined.select(
        "delivery_id", "store_id", "feed", "topic", "event_id", *result_cols
    )


def _with_previous_secrets(store_feeds: DataFrame, secrets: Sequence[str]) -> DataFrame:
    """Add the secrets through a scalar subquery rather than as literals, to keep them out of query plans."""
    secrets_table = pa.table(
        {"secrets": pa.array([list(secrets)], pa.list_(pa.string()))}
    )
    return store_feeds.withColumn(
        "former_secrets",
        store_feeds.sparkSession.createDataFrame(secrets_table).scalar(),
    )


def _deduplicate_new_events(warehouse: Warehouse, accepted: DataFrame) -> DataFrame:
    """Return the first delivery of each event, excluding events in the history or loaded from another delivery."""
    history = union_by_name(
        warehouse.inputs.read(table_name).select(
            *_EVENT_KEY, F.lit(entities).alias("entities")
        )
        for table_name, entities in _ENTITIES_BY_HISTORY_TABLE.items()
    )
    loaded = union_by_name(
        warehouse.table(spec)
        .changes()
        .withColumn("entities", F.lit(_get_entities_on_same_feed(entity)))
        for entity, spec in TARGETS.items()
    )
    webhook_events = loaded.where(F.col("topic") != "pull").select(
        *_EVENT_KEY, "entities", F.col("landed_id").alias("delivery_id")
    )
    matched_events = range_pruned_semi_join(
        union_by_name([history, webhook_events]), accepted, _EVENT_KEY
    )
    # Rows that an interrupted replay loaded from these same deliveries must not count as duplicates.
    from_other_deliveries = matched_events.join(accepted, "delivery_id", "left_anti")
    existing_keys = from_other_deliveries.select(
        *_EVENT_KEY, F.explode("entities").alias("entity")
    ).distinct()
    first_deliveries = first_per_key(
        accepted, [*_EVENT_KEY, "feed"], "received_at", "delivery_id"
    )
    return skew_safe_join(
        first_deliveries, existing_keys, [*_EVENT_KEY, "entity"], "left_anti"
    )


def _get_entities_on_same_feed(entity: str) -> list[str]:
    return [
        name
        for name, route in webhooks.ROUTES.items()
        if route.feed == webhooks.ROUTES[entity].feed
    ]
