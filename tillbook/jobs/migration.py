"""Migrate historical data into tables partitioned by store, so that one store can be read without scanning the others."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources import schemas
from tillbook.sources.table import Table, TableSpec, upsert_concurrently
from tillbook.sources.warehouse import Warehouse


def import_store(
    warehouse: Warehouse, specs: Sequence[TableSpec], store_id: str | None
) -> None:
    """Copy one store's rows into its partition of each of the given tables."""
    tables = [warehouse.table(spec) for spec in specs]
    store_filter = F.col("store_id") == store_id
    upsert_concurrently(
        [
            (table, table.spec.pruned(table.versions().where(store_filter)))
            for table in tables
        ]
    )


def replay_log(table: Table, events: DataFrame, num_batches: int) -> None:
    """Upsert a full change log in ``num_batches`` equal ranges of arrival time. Each batch is idempotent."""
    received_micros = F.unix_micros("received_at")
    min_micros, max_micros = events.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return
    batch_micros = (max_micros - min_micros) // num_batches + 1
    versions = schemas.conform_to_schema(events, table.spec.schema)

    def get_batch(start: int) -> DataFrame:
        bounds = [
            F.timestamp_micros(F.lit(bound))
            for bound in (start, start + batch_micros - 1)
        ]
        return table.spec.pruned(versions.where(F.col("received_at").between(*bounds)))

    upsert_concurrently(
        [
            (table, get_batch(start))
            for start in range(min_micros, max_micros + 1, batch_micros)
        ]
    )
