"""Tests for table upserts, idempotent inserts, overwrites, compaction and read isolation."""

import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, collect_sorted_rows
from tests.samples import make_df
from tillbook import Warehouse
from tillbook.runtime import run_concurrently
from tillbook.sources import catalog
from tillbook.sources.files import Location
from tillbook.sources.table import Table, TableSpec

NOTES = TableSpec(
    "notes",
    {"store_id": "string", "id": "bigint", "text": "string"},
    ("id", "store_id"),
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(NOTES, Location(spark, str(tmp_path / "notes")))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, "store_id string, id bigint, text string", rows)


def content(table: Table) -> list[tuple]:
    return collect_sorted_rows(table.read(), *NOTES.schema)


def test_unwritten_table_is_empty(table):
    assert content(table) == []


def test_upsert_keeps_latest_row_and_preserves_unusual_store_ids(table, notes):
    table.upsert(notes(("007", 1, "old"), ("a/b c=%", 1, "other")))
    snapshot_df = table.read()
    table.upsert(notes(("007", 1, None)))
    assert content(table) == [("007", 1, None), ("a/b c=%", 1, "other")]
    assert collect_sorted_rows(snapshot_df, "text") == [("old",), ("other",)]


def test_failed_write_leaves_table_unchanged(table, notes):
    table.upsert(notes(("a", 1, "kept")))
    with pytest.raises(PySparkException):
        table.replace(
            notes(("a", 2, "x")).withColumn("text", F.raise_error("lost executor"))
        )
    assert content(table) == [("a", 1, "kept")]


def test_replace_drops_stores_missing_from_new_data(table, notes):
    table.replace(notes(("a", 1, "x"), ("b", 1, "x")))
    table.replace(notes(("b", 2, "y")))
    assert content(table) == [("b", 2, "y")]
    table.replace(notes())
    assert content(table) == []


def test_insert_missing_is_idempotent(table, notes):
    for _ in range(2):
        table.insert_missing(notes(("a", 1, "x"), ("a", 1, "x")))
    assert table.changes().count() == 1


def test_concurrent_upserts_preserve_all_rows(spark, table, notes):
    run_concurrently(
        spark,
        [partial(table.upsert, notes(("a", note_id, "x"))) for note_id in range(4)],
    )
    assert collect_sorted_rows(table.read(), "id") == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize("compact", [Table.compact, Table.bundle])
def test_upsert_during_compaction_is_preserved(table, notes, monkeypatch, compact):
    table.upsert(notes(("a", 1, "old")))
    original_write_text = Location.write_text

    def upsert_then_write_text(location: Location, text: str) -> None:
        table.upsert(notes(("a", 1, "new"), ("a", 2, "new")))
        original_write_text(location, text)

    monkeypatch.setattr(Location, "write_text", upsert_then_write_text)
    compact(table)
    assert content(table) == [("a", 1, "new"), ("a", 2, "new")]


def test_new_store_partition_is_readable_as_plain_parquet(spark, table):
    table.create_stores(["a/b"])
    (partition_dir,) = Path(table.location.path).glob("**/load=*/store_id=*")
    assert spark.read.parquet(str(partition_dir)).dtypes == [
        ("id", "bigint"),
        ("text", "string"),
    ]
    assert content(table) == []


@pytest.mark.parametrize(
    "spec",
    [catalog.ORDERS, catalog.PAYMENTS, catalog.SCANS],
    ids=lambda spec: spec.name,
)
def test_compaction_between_upserts_does_not_change_result(
    spark, awkward_dir, tmp_path, spec
):
    warehouse = Warehouse(spark, awkward_dir, tmp_path)
    versions_df = warehouse.table(spec).versions()
    expected_df = warehouse.table(spec).read()
    in_first_batch = F.xxhash64(*spec.schema) > 0
    table = warehouse.without_history().table(spec)
    table.upsert(versions_df.where(in_first_batch))
    table.compact()
    table.upsert(versions_df.where(~in_first_batch))
    assert_tables_equal(table.read().drop("line_items"), expected_df.drop("line_items"))


def test_compaction_merges_history_and_preserves_audit_trail(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir, tmp_path)
    refunds_df = warehouse.refunds()
    event_count = warehouse.log("gateway_events").count()
    warehouse.table(catalog.REFUNDS).compact()
    assert all(str(tmp_path) in file for file in warehouse.refunds().inputFiles())
    assert_tables_equal(warehouse.refunds(), refunds_df)
    assert warehouse.log("gateway_events").count() == event_count
