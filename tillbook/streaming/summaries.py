"""Incrementally maintained summary tables that stay exact with late data, duplicates and corrections.

A watermark would drop late rows, and streaming state without one would grow without bound, so facts are stored in
narrow, indexed tables instead. Each batch looks up only the entities it contains, computes their contributions before
and after the batch, then looks up the affected summary rows and applies the deltas.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null, total
from tillbook.operators.relational import union_by_name
from tillbook.runtime import cached, materialize, run_concurrently
from tillbook.sources import schemas
from tillbook.sources.table import Table, TableSpec, Transform, upsert_concurrently
from tillbook.sources.warehouse import Warehouse

# Columns of each table that are not needed to resolve the current version or to compute a measure.
_EXCLUDED_COLUMNS = {
    "orders": ("order_ref", "customer_id", "line_items"),
    "payments": ("order_id", "order_ref", "pay_method", "settlement_id"),
    "refunds": ("payment_id",),
    "shipments": ("order_ref", "dest_zone", "weight_grams"),
    "ad_spend": ("campaign_name",),
    "remittances": ("shipping_partner", "remittance_id", "awb"),
}


@dataclass(frozen=True)
class FactSource:
    """An entity type that contributes to a summary.

    ``facts`` defines how its rows are stored and merged, and ``figures`` maps merged rows to the summary's key and
    any of its measures. In a multi-source batch, ``log`` names the input table its rows come from. Rows with the same
    ``entity`` key, which defaults to the key of ``facts``, affect each other's measures.
    """

    facts: TableSpec
    figures: Transform
    log: str | None = None
    entity: tuple[str, ...] | None = None

    def rows_in(self, batch: DataFrame) -> DataFrame:
        """Return this source's rows from a batch, conformed to the fact table's schema."""
        return schemas.conform_to_schema(
            batch.where(F.col("log") == self.log) if self.log else batch,
            self.facts.schema,
        )


def summary_spec(
    name: str, key: Mapping[str, str], measures: Sequence[str], per_store: bool = False
) -> TableSpec:
    """Build the spec for a table of integer sums, indexed by the last column of ``key`` (a date or timestamp).

    Each row also stores its fact count in ``facts`` and the ID of the run that last updated it in ``run``.
    """
    schema = {**key, **dict.fromkeys([*measures, "facts"], "bigint"), "run": "string"}
    return TableSpec(
        name, schema, tuple(reversed(key)), per_store=per_store, indexed=True
    )


def counted_facts_spec(summary: TableSpec, shared_spec: TableSpec) -> TableSpec:
    """Build the spec for a summary's own copy of a shared fact table.

    Other jobs load the shared tables independently, so each summary tracks the facts it has already aggregated.
    """
    excluded_columns = _EXCLUDED_COLUMNS.get(shared_spec.name, ())

    def merge_versions(versions: DataFrame) -> DataFrame:
        return shared_spec.current(
            schemas.conform_to_schema(
                versions, {**shared_spec.schema, "load": "string"}
            )
        ).drop(*excluded_columns)

    schema = {
        name: data_type
        for name, data_type in shared_spec.schema.items()
        if name not in excluded_columns
    }
    name = f"{summary.name}_{shared_spec.name}"
    return replace(
        shared_spec,
        name=name,
        schema=schema,
        fold=merge_versions,
        per_store=False,
        logged=False,
        indexed=True,
    )


def read_summary(summary: Table) -> DataFrame:
    """Return the summary rows with a positive fact count, without the bookkeeping columns."""
    return summary.read().where(F.col("facts") > 0).drop("facts", "run")


def lookup_stored_versions(
    table: Table, incoming: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Return the stored versions of the entities in a batch, materialized so that the lookup runs only once."""
    stored = table.versions_of(incoming, key)
    return materialize(stored) if table.live_loads() else stored


def compute_summary_updates(
    summary: Table, before: DataFrame, after: DataFrame, run: str
) -> DataFrame:
    """Return the affected summary rows, with the ``before`` measures subtracted and the ``after`` measures added.

    Rows already updated by ``run`` are skipped, which makes replays idempotent.
    """
    key = list(summary.spec.key)
    measures = [name for name in summary.spec.schema if name not in (*key, "run")]
    signed_measures = union_by_name(
        schemas.conform_to_schema(df, summary.spec.schema).withColumns(
            {"facts": F.lit(1), "sign": F.lit(sign)}
        )
        for df, sign in ((before, -1), (after, 1))
    )
    deltas = signed_measures.groupBy(key).agg(
        *[total(F.col("sign") * F.col(name)).alias(name) for name in measures]
    )
    if not summary.live_loads():
        return deltas.withColumn("run", F.lit(run))
    deltas = materialize(deltas.where(F.greatest(*map(F.abs, measures)) > 0))
    stored = summary.spec.current(summary.versions_of(deltas)).select(
        *key, F.struct(*measures, "run").alias("was")
    )
    pending = deltas.join(stored, key, "left").where(~F.col("was.run").eqNullSafe(run))
    updated_totals = [
        (zero_if_null(f"was.{name}") + F.col(name)).alias(name) for name in measures
    ]
    return pending.select(*key, *updated_totals, F.lit(run).alias("run"))


def apply_batch(
    warehouse: Warehouse,
    spec: TableSpec,
    contributions: Sequence[FactSource],
    batch: DataFrame,
    run: str,
    afterwards: Callable[[DataFrame, str], None] | None = None,
) -> None:
    """Apply one micro-batch to a summary and its fact tables.

    The optional ``afterwards`` callback is then called with the batch and ``run``. The batch is still cached at that
    point, and contains only ``log`` and the fact tables' columns.
    """

    def compute_changes(
        source: FactSource,
    ) -> tuple[DataFrame, DataFrame, tuple[Table, DataFrame]]:
        table = warehouse.table(source.facts)
        # Materialize the pruned batch once for the lookup, the measures and both passes of the sorted write.
        incoming = materialize(source.facts.pruned(source.rows_in(batch)))
        stored = lookup_stored_versions(table, incoming, source.entity)
        needs_merge = table.live_loads() or source.facts.prune
        merged = (
            source.facts.current(union_by_name([stored, incoming]))
            if needs_merge
            else incoming
        )
        return (
            source.figures(source.facts.current(stored)),
            source.figures(merged),
            (table, incoming),
        )

    required_columns = {"log"}.union(*[source.facts.schema for source in contributions])
    batch = batch.select([name for name in batch.columns if name in required_columns])
    with cached(batch):
        logs_in_batch = (
            {row["log"] for row in batch.select("log").distinct().collect()}
            if "log" in batch.columns
            else {None}
        )
        tasks = [
            partial(compute_changes, source)
            for source in contributions
            if source.log in logs_in_batch
        ]
        if tasks:
            before, after, fact_upserts = zip(*run_concurrently(warehouse.spark, tasks))
            summary = warehouse.table(spec)
            # Commit the summary first: once the facts are stored, a replay would find no delta left to apply.
            upsert_concurrently(
                [
                    (
                        summary,
                        compute_summary_updates(
                            summary, union_by_name(before), union_by_name(after), run
                        ),
                    ),
                    *fact_upserts,
                ]
            )
        if afterwards:
            afterwards(batch, run)
