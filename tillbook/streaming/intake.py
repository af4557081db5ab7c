"""Streaming file ingestion, checkpointed so that a job consumes each landed file once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.relational import union_by_name
from tillbook.sources.inputs import InputFolder
from tillbook.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], None]

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Intake:
    """Input location, checkpoint location, batch size and trigger interval for a streaming job.

    By default a job reads the warehouse's input folder, checkpoints alongside the tables, processes all new files in
    batches of up to 1,000, and stops. Set ``every_seconds`` to keep it running on a processing-time trigger.
    """

    input_dir: str | None = None
    checkpoint_dir: str | None = None
    files_per_batch: int | None = FILES_PER_BATCH
    every_seconds: int | None = None

    def stream(self, warehouse: Warehouse, table: str) -> DataFrame:
        """Read an input table's files as a stream. History tables also include the rows that other jobs load."""
        folder = (
            InputFolder(warehouse.spark, self.input_dir)
            if self.input_dir
            else warehouse.inputs
        )
        return union_by_name(
            [
                folder.stream(table, self.files_per_batch),
                *warehouse.follow_loads(table, self.files_per_batch),
            ]
        )

    def streams(self, warehouse: Warehouse, *tables: str) -> DataFrame:
        """Union several input tables into one stream, with each row's source table in the ``log`` column."""
        return union_by_name(
            self.stream(warehouse, table).withColumn("log", F.lit(table))
            for table in tables
        )

    def start(
        self,
        warehouse: Warehouse,
        job_name: str,
        stream: DataFrame,
        handler: BatchHandler,
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and a run ID that is stable across restarts."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch, f"{query_id}/{batch_id}")

        checkpoint_root = self.checkpoint_dir or f"{warehouse.tables_dir}/checkpoints"
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{checkpoint_root}/{job_name}"
        )
        if self.every_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.every_seconds} seconds").start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
