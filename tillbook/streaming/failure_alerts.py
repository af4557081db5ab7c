"""Sliding-window failure rates per payment method across all stores, used to detect gateway outages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.aggregates import safe_divide
from tillbook.functions.times import MINUTE, period_start
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse
from tillbook.sources.webhooks import ROUTES
from tillbook.streaming.intake import Intake
from tillbook.streaming.summaries import (
    FactSource,
    apply_batch,
    read_summary,
    summary_spec,
)

WINDOW_MINUTES = 120
SLIDE_MINUTES = 30

_ATTEMPT_KEY = ("payment_id", "store_id", "pay_method")

FAILURE_WINDOWS = summary_spec(
    "live_payment_failures",
    {"pay_method": "string", "window_start": "timestamp"},
    ["attempts", "failures"],
)
# Events in the same slide interval fall into the same windows, so one row per payment and interval is sufficient.
COUNTED_ATTEMPTS = TableSpec(
    "live_payment_failures_attempts",
    {
        **dict.fromkeys(_ATTEMPT_KEY, "string"),
        "slide": "timestamp",
        "failed": "boolean",
    },
    (*_ATTEMPT_KEY, "slide"),
    lambda attempts: attempts.groupBy(*_ATTEMPT_KEY, "slide").agg(
        F.bool_and("failed").alias("failed")
    ),
    per_store=False,
    indexed=True,
)
TABLES = (FAILURE_WINDOWS, COUNTED_ATTEMPTS)


def start(warehouse: Warehouse, source_config: Intake = Intake()) -> StreamingQuery:
    """Stream the gateway log. A payment counts as failed in a window if all its events in that window are failures."""
    fact_source = FactSource(COUNTED_ATTEMPTS, _to_window_measures, entity=_ATTEMPT_KEY)
    process_batch = partial(apply_batch, warehouse, FAILURE_WINDOWS, [fact_source])
    return source_config.start(
        warehouse,
        FAILURE_WINDOWS.name,
        _extract_attempts(source_config.stream(warehouse, "gateway_events")),
        process_batch,
    )


def read(
    warehouse: Warehouse, min_failures: int = 5, max_rate: float = 0.5
) -> DataFrame:
    """Return all windows, setting ``alert`` where failures reach ``min_failures`` and the rate exceeds ``max_rate``."""
    failure_rate = safe_divide("failures", "attempts")
    should_alert = (F.col("failures") >= min_failures) & (failure_rate > max_rate)
    return read_summary(warehouse.table(FAILURE_WINDOWS)).withColumns(
        {"failure_rate": failure_rate, "alert": should_alert}
    )


def _extract_attempts(events: DataFrame) -> DataFrame:
    payment_events = events.where(
        F.col("topic").isin(*ROUTES["payment"].topics)
    ).dropna(subset=list(_ATTEMPT_KEY))
    slide_start = period_start("event_ts", SLIDE_MINUTES * MINUTE)
    return payment_events.select(
        *_ATTEMPT_KEY,
        slide_start.alias("slide"),
        (F.col("topic") == "payment.failed").alias("failed"),
    )


def _to_window_measures(slides: DataFrame) -> DataFrame:
    window = F.window("slide", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes")
    attempts = slides.groupBy(*_ATTEMPT_KEY, window).agg(
        F.bool_and("failed").cast("int").alias("failures")
    )
    return attempts.withColumns(
        {"window_start": F.col("window.start"), "attempts": F.lit(1)}
    )
