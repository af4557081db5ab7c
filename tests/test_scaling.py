"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

import json
import re
from collections.abc import Iterator
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.metering import metered
from tests.samples import SHOP
from tillbook import runtime
from tillbook.functions.times import HOUR
from tillbook.operators.baskets import products_bought_together
from tillbook.operators.linking import link_to_orders
from tillbook.operators.matching import match_nearest
from tillbook.operators.relational import broadcast_join_if_small, skew_safe_join
from tillbook.plans import finance, ingestion, products, reconciliation

MARCH = (date(2024, 3, 1), date(2024, 3, 31))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cluster_like(spark) -> Iterator[SparkSession]:
    """Yield a session with automatic broadcast joins disabled, so queries are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield session


def test_order_deduplication_drops_rows_before_shuffle_and_prunes_columns(
    cluster_like, awkward_dir
):
    plan = get_executed_plan(finance.finance_trend(cluster_like, awkward_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "line_items" not in plan


def test_finance_summary_joins_only_store_registry(cluster_like, awkward_dir):
    plan = get_executed_plan(finance.finance_summary(cluster_like, awkward_dir))
    assert set(re.findall(r"\w+Join|CartesianProduct", plan)) == {"BroadcastHashJoin"}


def test_fact_tables_are_never_broadcast(cluster_like, awkward_dir):
    assert "Broadcast" not in get_executed_plan(
        reconciliation.order_ledger(cluster_like, awkward_dir)
    )


def test_settings_tables_over_size_limit_are_not_broadcast(
    cluster_like, awkward_dir, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.relational.BROADCAST_LIMIT_BYTES", 1)
    assert "Broadcast" not in get_executed_plan(
        finance.finance_trend(cluster_like, awkward_dir)
    )


def test_aggregate_is_broadcast_based_on_measured_size(cluster_like, monkeypatch):
    monkeypatch.setattr("tillbook.operators.relational.BROADCAST_LIMIT_BYTES", 1_000)
    df = cluster_like.range(10_000).withColumn("half", F.col("id") < 5_000)
    assert "Broadcast" in get_executed_plan(
        broadcast_join_if_small(df, df.groupBy("half").count(), ["half"])
    )
    assert "Broadcast" not in get_executed_plan(
        broadcast_join_if_small(df, df.groupBy("id").count(), ["id"])
    )


@pytest.mark.parametrize(
    "query", [ingestion.explode_order_items, ingestion.sync_orders]
)
def test_bodies_are_parsed_in_jvm_and_not_reparsed_per_filter(
    cluster_like, awkward_dir, query
):
    plan = get_executed_plan(query(cluster_like, awkward_dir))
    initial_and_repair_parse_count = 2
    assert plan.count("from_json(") == initial_and_repair_parse_count
    assert "Python" not in plan and "made-up" not in plan


@pytest.mark.parametrize(
    "query", [reconciliation.reconcile_payments, reconciliation.order_ledger]
)
def test_reconciliations_materialize_deduplicated_orders_once(
    cluster_like, awkward_dir, query
):
    assert "order_events" not in get_executed_plan(query(cluster_like, awkward_dir))


@pytest.mark.parametrize("hot", ["price", "null reference", "product"])
def test_hot_key_does_not_cause_task_skew(cluster_like, tmp_path, hot):
    """The AQE skew join threshold is scaled down to match the test data. AQE never splits window partitions."""
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    cluster_like.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    cluster_like.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_id, is_hot = F.col("id"), F.col("id") % 3 == 0
    product_ids = F.when(row_id % 2 == 0, F.array(row_id % 997 + 1)).otherwise(
        F.array(-row_id, -row_id - 1, row_id % 997)
    )
    df = cluster_like.range(0, 30_000, 1, 32).withColumns(
        {
            "store_id": F.lit(SHOP),
            "order_id": row_id,
            "order_ref": F.when(~is_hot, row_id.cast("string")),
            "payment_id": row_id.cast("string"),
            **dict.fromkeys(
                ["total_minor", "amount_minor"], F.when(is_hot, 0).otherwise(row_id)
            ),
            **dict.fromkeys(
                ["created_at", "event_ts"], F.timestamp_seconds(row_id * 5)
            ),
            "cancelled_at": F.lit(None).cast("timestamp"),
            "line_items": F.transform(
                F.array_append(product_ids, 0),
                lambda item: F.struct(item.alias("product_id")),
            ),
        }
    )
    build_query = {
        "price": lambda: match_nearest(df, df, 48 * HOUR),
        "null reference": lambda: link_to_orders(
            df.withColumn("order_id", F.nullif(row_id, row_id)), df
        ),
        "product": lambda: products_bought_together(df, long_above=2),
    }[hot]
    with metered(cluster_like, tmp_path / "log") as tasks:
        build_query().write.format("noop").mode("append").save()
    stages = [
        [task.rows_received for task in tasks if task.stage == stage]
        for stage in {task.stage for task in tasks}
    ]
    large_stages = [
        rows_per_task for rows_per_task in stages if sum(rows_per_task) >= 10_000
    ]
    assert large_stages and all(
        max(rows_per_task) < 0.27 * sum(rows_per_task) for rows_per_task in large_stages
    )


def test_skew_safe_join_lets_aqe_split_hot_key(cluster_like):
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = cluster_like.range(0, 50_000, 1, 8).withColumn(
        "key", F.greatest(F.col("id") - 49_000, F.lit(0))
    )
    joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
