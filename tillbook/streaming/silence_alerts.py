"""Raise one alert each time a feed has no successful run for two cadence intervals, without waiting for recovery.

The only state is each feed's last success and the latest timestamp in the log, which is used as the current time.
Runs from all stores advance that time, so this job cannot detect a total outage or a feed that has never succeeded.
The scheduled watchdog covers both cases.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.times import MINUTE, add_micros
from tillbook.operators.health import STALE_AFTER_INTERVALS, STORE_FEED_KEY
from tillbook.operators.relational import broadcast_join_if_small, union_by_name
from tillbook.runtime import materialize
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.intake import Intake

_FEED_KEY_SCHEMA = {"store_id": "string", "feed": "string"}

SILENCE_ALERTS = TableSpec(
    "silence_alerts",
    {**_FEED_KEY_SCHEMA, "last_ok_at": "timestamp", "alert_at": "timestamp"},
    (*STORE_FEED_KEY, "last_ok_at"),
    per_store=False,
)
LAST_RUNS = TableSpec(
    "silence_alerts_last_runs",
    {**_FEED_KEY_SCHEMA, "last_ok_at": "timestamp", "last_run_at": "timestamp"},
    STORE_FEED_KEY,
    lambda df: df.groupBy(*STORE_FEED_KEY).agg(
        *[F.max(name).alias(name) for name in ("last_ok_at", "last_run_at")]
    ),
    per_store=False,
)
TABLES = (SILENCE_ALERTS, LAST_RUNS)


def start(warehouse: Warehouse, source_config: Intake = Intake()) -> StreamingQuery:
    """Stream the feed health log, assuming that runs arrive in time order.

    A backlog is always processed as one batch, which is safe because it is only aggregated and never cached. If it
    were split, newly logged runs would be processed before older history files, advancing the current time and
    raising false alerts.
    """

    def process_batch(batch: DataFrame, _run_id: str) -> None:
        last_runs = warehouse.table(LAST_RUNS)
        buckets = materialize(
            _bucket_successful_runs(batch, last_runs.read(), warehouse.store_feeds())
        )
        # Write alerts first: once a later success is stored, a replay could not detect the gap before it.
        warehouse.table(SILENCE_ALERTS).insert_missing(_detect_silences(buckets))
        last_runs.upsert(LAST_RUNS.pruned(buckets))

    runs = replace(source_config, files_per_batch=None).stream(
        warehouse, "feed_health_log"
    )
    return source_config.start(
        warehouse,
        SILENCE_ALERTS.name,
        runs.select(*STORE_FEED_KEY, "finished_at", "status"),
        process_batch,
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return all alerts raised so far."""
    return warehouse.table(SILENCE_ALERTS).read()


def _bucket_successful_runs(
    runs: DataFrame, stored_state: DataFrame, store_feeds: DataFrame
) -> DataFrame:
    """Return each feed's first and last success per time bucket, starting from its last stored success.

    The bucket width equals the ``allowed`` gap, so a longer gap cannot fall within a single bucket. The number of
    buckets is bounded by the time range rather than by the number of runs.
    """
    finished_at = F.col("finished_at")
    last_ok_at = F.col("last_ok_at")
    is_new_success = (F.col("status") == "ok") & (
        last_ok_at.isNull() | (finished_at > last_ok_at)
    )
    incoming = broadcast_join_if_small(runs, stored_state, STORE_FEED_KEY).select(
        *STORE_FEED_KEY,
        F.when(is_new_success, finished_at).alias("last_ok_at"),
        finished_at.alias("last_run_at")
    )
    allowed_gap = (
        F.col("cadence_minutes").cast("long") * STALE_AFTER_INTERVALS * MINUTE
    ).alias("allowed")
    with_threshold = broadcast_join_if_small(
        union_by_name([stored_state, incoming]),
        store_feeds.select(*STORE_FEED_KEY, allowed_gap),
        STORE_FEED_KEY,
    )
    micros = F.unix_micros(last_ok_at)
    bucket_start = F.when(
        F.col("allowed") > 0, micros - F.pmod(micros, F.col("allowed"))
    ).when(F.col("allowed") <= 0, micros)
    return with_threshold.groupBy(
        *STORE_FEED_KEY, "allowed", bucket_start.alias("slot")
    ).agg(
        F.min(last_ok_at).alias("first_ok_at"),
        F.max(last_ok_at).alias("last_ok_at"),
        F.max("last_run_at").alias("last_run_at"),
    )


def _detect_silences(buckets: DataFrame) -> DataFrame:
    latest_run_at = buckets.agg(F.max("last_run_at")).scalar()
    next_ok_at = F.lead("first_ok_at").over(
        Window.partitionBy(*STORE_FEED_KEY).orderBy("slot")
    )
    deadline = F.col("alert_at")
    return (
        buckets.dropna(subset="slot")
        .withColumns(
            {
                "alert_at": add_micros("last_ok_at", F.col("allowed")),
                "next_ok_at": next_ok_at,
            }
        )
        .where(deadline < F.coalesce("next_ok_at", latest_run_at))
    )
