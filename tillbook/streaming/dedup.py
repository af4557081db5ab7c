"""Deduplicate webhook inbox deliveries.

Spark's streaming deduplication either evicts keys past a watermark or keeps them in state indefinitely, and it retains
whichever duplicate it processes first. A keyed table avoids both problems: the earliest delivery is retained
regardless of processing order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.relational import first_per_key, union_by_name
from tillbook.sources.schemas import LANDING_SCHEMAS
from tillbook.sources.table import TableSpec
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.intake import Intake

_EVENT_KEY = ("event_key", "store_id", "feed")
_ARRIVAL_ORDER = ("received_at", "delivery_id")

FIRST_DELIVERIES = TableSpec(
    "first_deliveries",
    {**LANDING_SCHEMAS["webhook_inbox"], "event_key": "string"},
    _EVENT_KEY,
    lambda deliveries: first_per_key(deliveries, _EVENT_KEY, *_ARRIVAL_ORDER),
    per_store=False,
    indexed=True,
)
TABLES = (FIRST_DELIVERIES,)


def start(warehouse: Warehouse, source_config: Intake = Intake()) -> StreamingQuery:
    """Stream the inbox and upsert a delivery only if its event is new or it was received before the stored one.

    Deliveries without an event ID cannot be deduplicated, so each is treated as a distinct event.
    """
    event_key = F.coalesce(
        F.concat(F.lit("event "), "event_id"),
        F.format_string("delivery %d", "delivery_id"),
    )
    inbox = source_config.stream(warehouse, "webhook_inbox").withColumn(
        "event_key", event_key
    )

    def upsert_earliest(batch: DataFrame, _run_id: str) -> None:
        table = warehouse.table(FIRST_DELIVERIES)
        stored = table.versions_of(batch).select(*_EVENT_KEY, *_ARRIVAL_ORDER, "load")
        earliest = first_per_key(
            union_by_name([stored, batch]),
            _EVENT_KEY,
            *_ARRIVAL_ORDER,
            F.asc_nulls_last("load")
        )
        table.upsert(earliest.where(F.col("load").isNull()))

    return source_config.start(warehouse, FIRST_DELIVERIES.name, inbox, upsert_earliest)


def read(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated deliveries, including their bodies."""
    return warehouse.table(FIRST_DELIVERIES).read().drop("event_key")
