"""Record job run outcomes in the health log."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import total
from tillbook.operators.relational import union_by_name
from tillbook.sources import catalog, schemas
from tillbook.sources.table import Table
from tillbook.sources.warehouse import Warehouse

OUTCOME_SCHEMA = {
    "store_id": "string",
    "feed": "string",
    "status": "string",
    "rows_written": "bigint",
    "message": "string",
}


def generate_run_id() -> str:
    """Generate a unique ID for a run that is not a streaming micro-batch."""
    return uuid.uuid4().hex


def entries(
    warehouse: Warehouse,
    run_name: str,
    outcomes: DataFrame | None = None,
    feeds_of_all_stores: Collection[str] = (),
) -> tuple[Table, DataFrame]:
    """Return the health log table and one entry per store and feed, to be committed after the run's other writes.

    ``outcomes`` follows ``OUTCOME_SCHEMA``. Every registered store also gets an entry for each feed in
    ``feeds_of_all_stores``, since a run with nothing to write counts as a success. A replayed run overwrites its entries.
    """
    outcome_dfs = [schemas.empty(warehouse.spark, OUTCOME_SCHEMA)]
    if outcomes is not None:
        outcome_dfs.append(schemas.conform_to_schema(outcomes, OUTCOME_SCHEMA))
    if feeds_of_all_stores:
        outcome_dfs.append(_get_all_store_feeds(warehouse, feeds_of_all_stores))
    log_entries = (
        union_by_name(outcome_dfs)
        .groupBy("store_id", "feed")
        .agg(
            F.shiftrightunsigned(
                F.xxhash64(F.lit(run_name), "store_id", "feed"), 1
            ).alias("run_id"),
            F.lit(datetime.now(UTC)).alias("finished_at"),
            F.when(F.bool_or(F.col("status") != "ok"), "error")
            .otherwise("ok")
            .alias("status"),
            total("rows_written").alias("rows_written"),
            F.max("message").alias("message"),
        )
    )
    return warehouse.table(catalog.HEALTH_LOG), log_entries


def record(
    warehouse: Warehouse,
    run_name: str,
    outcomes: DataFrame | None = None,
    feeds_of_all_stores: Collection[str] = (),
) -> None:
    """Upsert the ``entries`` of a completed run into the health log."""
    health_log, log_entries = entries(
        warehouse, run_name, outcomes, feeds_of_all_stores
    )
    health_log.upsert(log_entries)


@contextmanager
def failure_recorded(warehouse: Warehouse, feeds: Collection[str]) -> Iterator[None]:
    """If the block raises, log a failure for ``feeds`` of every registered store, then re-raise.

    Only the exception type is logged, because the message may contain one store's data.
    """
    try:
        yield
    except Exception as error:
        error_cols = {
            "status": F.lit("error"),
            "message": F.lit(f"run aborted by {type(error).__name__}"),
        }
        record(
            warehouse,
            generate_run_id(),
            _get_all_store_feeds(warehouse, feeds).withColumns(error_cols),
        )
        raise


def _get_all_store_feeds(warehouse: Warehouse, feeds: Collection[str]) -> DataFrame:
    """Return one row per registered store and feed. The store registry may be missing, as loading does not require it."""
    if not warehouse.inputs.has("stores"):
        return schemas.empty(warehouse.spark, OUTCOME_SCHEMA)
    return warehouse.stores().select(
        "store_id", F.explode(F.lit(list(feeds))).alias("feed")
    )
