"""Feed health and ingestion latency monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import safe_divide, totals
from tillbook.functions.times import DAY, HOUR, MINUTE, SECOND, micros_between
from tillbook.operators.calendar import with_business_date
from tillbook.operators.finance import STORE_DAY_KEY
from tillbook.operators.quantiles import exact_percentiles
from tillbook.operators.relational import (
    first_per_key,
    broadcast_join_if_small,
    union_by_name,
)
from tillbook.operators.runs import collapse_runs
from tillbook.runtime import materialize

STORE_FEED_KEY = ("store_id", "feed")

# Feeds required for a store to go live.
FEEDS = ("orders", "ads", "payments", "velocity", "itl", "reconcile")

# A feed is stale after this many scheduled intervals without a successful run.
STALE_AFTER_INTERVALS = 2


def feed_health(runs: DataFrame, store_feeds: DataFrame, as_of: datetime) -> DataFrame:
    """Classify each expected feed as never_run, stale, failing or healthy, using runs finished by ``as_of``."""
    run = F.struct("finished_at", "run_id")
    latest_runs = (
        union_by_name(
            [
                store_feeds.select(*STORE_FEED_KEY, "cadence_minutes"),
                runs.where(F.col("finished_at") <= as_of),
            ]
        )
        .groupBy(*STORE_FEED_KEY)
        .agg(
            (
                F.max("cadence_minutes").cast("bigint")
                * (STALE_AFTER_INTERVALS * MINUTE)
            ).alias("allowed_silence"),
            F.max(run).alias("last_run"),
            F.max(F.when(F.col("status") == "ok", run)).alias("last_ok"),
        )
    )
    time_since_success = micros_between("last_ok.finished_at", F.lit(as_of))
    health = (
        F.when(F.col("last_run.run_id").isNull(), "never_run")
        .when(
            F.col("last_ok").isNull() | (time_since_success > F.col("allowed_silence")),
            "stale",
        )
        .when(F.col("last_run") != F.col("last_ok"), "failing")
        .otherwise("healthy")
    )
    return latest_runs.where(F.col("allowed_silence").isNotNull()).select(
        *STORE_FEED_KEY,
        health.alias("health"),
        F.col("last_run.finished_at").alias("last_run_at"),
        F.col("last_ok.finished_at").alias("last_ok_at"),
        F.col("last_ok.run_id").alias("last_ok_run_id"),
    )


def with_failure_counts(health: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``failures_since_ok``: each feed's failed runs since its last success, or all runs if none succeeded."""
    after_last_ok = F.struct("finished_at", "run_id") > F.struct(
        "last_ok_at", "last_ok_run_id"
    )
    failures = (
        broadcast_join_if_small(
            runs.where(F.col("status") != "ok"), health, STORE_FEED_KEY, "inner"
        )
        .where(
            (F.col("last_ok_at").isNull() | after_last_ok)
            & (F.col("finished_at") <= F.col("last_run_at"))
        )
        .groupBy(*STORE_FEED_KEY)
        .agg(F.count_distinct("run_id").alias("failures_since_ok"))
    )
    return health.join(failures, list(STORE_FEED_KEY), "left").fillna(
        0, ["failures_since_ok"]
    )


def store_readiness(
    stores: DataFrame, health: DataFrame, order_events: DataFrame, as_of: datetime
) -> DataFrame:
    """Flag each registered store as ready to go live if it has a webhook order and all its feeds are healthy."""
    webhook_events = order_events.where(
        (F.col("topic") != "pull") & (F.col("received_at") <= as_of)
    )
    webhook_stats = webhook_events.groupBy("store_id").agg(
        F.count_distinct("order_id").alias("webhook_orders"),
        F.min("received_at").alias("first_order_at"),
    )
    store_stats = (
        union_by_name(
            [stores.withColumn("registered", F.lit(True)), health, webhook_stats]
        )
        .groupBy("store_id")
        .agg(
            F.count("health").alias("expected_feeds"),
            F.count_if(F.col("health") == "healthy").alias("healthy_feeds"),
            *totals("webhook_orders"),
            F.min("first_order_at").alias("first_order_at"),
            F.bool_or("registered").alias("registered"),
        )
    )
    all_healthy = (F.col("expected_feeds") == len(FEEDS)) & (
        F.col("healthy_feeds") == len(FEEDS)
    )
    is_ready = all_healthy & (F.col("webhook_orders") > 0)
    return (
        store_stats.where("registered").drop("registered").withColumn("ready", is_ready)
    )


def feed_incidents(runs: DataFrame) -> DataFrame:
    """Group each feed's consecutive failed runs into incidents, with the first error message and time to recovery."""
    is_failed = F.col("status") != "ok"
    outcomes = runs.select(
        *STORE_FEED_KEY,
        "finished_at",
        "run_id",
        is_failed.alias("failed"),
        F.when(is_failed, F.col("message")).alias("message"),
    )
    streaks = collapse_runs(
        outcomes.distinct(), STORE_FEED_KEY, ["finished_at", "run_id"], ["failed"], DAY
    )
    return streaks.where("failed").select(
        *STORE_FEED_KEY,
        F.col("run_id").alias("first_run_id"),
        F.col("finished_at").alias("started_at"),
        F.col("message").alias("first_message"),
        F.col("run_length").alias("failed_runs"),
        F.col("next_run_at").alias("recovered_at"),
        (micros_between("finished_at", "next_run_at") / MINUTE).alias(
            "minutes_to_recover"
        ),
    )


def ingest_latency(events: DataFrame, target_seconds: int = 10) -> DataFrame:
    """Compute webhook latency per store and topic. Redelivered events count once, using the first delivery."""
    group_keys = ["store_id", "topic"]
    webhook_events = events.where(F.col("topic") != "pull")
    delay = F.min(micros_between("event_ts", "received_at")).alias("delay")
    delays = materialize(
        webhook_events.groupBy("event_id", *group_keys).agg(delay).drop("event_id")
    )
    stats = delays.groupBy(group_keys).agg(
        F.count("*").alias("events"),
        (F.max("delay") / SECOND).alias("max_seconds"),
        safe_divide(
            F.count_if(F.col("delay") <= target_seconds * SECOND), F.count("*")
        ).alias("within_target_rate"),
    )
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    delay_percentiles = exact_percentiles(
        delays, group_keys, "delay", quantiles, bucket=SECOND, unit=SECOND
    )
    return stats.join(delay_percentiles, group_keys).select(
        *group_keys, "events", *quantiles, "max_seconds", "within_target_rate"
    )


def late_arrivals(
    order_events: DataFrame, stores: DataFrame, lateness_hours: int = 2
) -> DataFrame:
    """Summarize order events first received more than ``lateness_hours`` late, by store and order business date."""
    delay = micros_between("event_ts", "received_at")
    late_events = first_per_key(
        order_events, ["event_id", "store_id"], "received_at"
    ).where(delay > lateness_hours * HOUR)
    return (
        with_business_date(late_events, stores, "created_at")
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.count("*").alias("late_events"),
            F.count_distinct("order_id").alias("orders"),
            (F.max(delay) / HOUR).alias("max_delay_hours"),
            F.max("received_at").alias("last_received_at"),
        )
    )
