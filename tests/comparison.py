"""Helpers for running the library's SQL in DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.plans import sql
from tillbook.sources.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run ``query`` against the tables in ``data_dir``. The query may reference the shared CTEs."""
    return _execute(data_dir, sql.prepend_ctes(query))


def expected(data_dir: str | Path, name: str) -> pa.Table:
    """Return the expected result of the query ``name`` by running its reference SQL."""
    return _execute(data_dir, sql.load_query(name))


def assert_tables_equal(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles are compared with a small tolerance."""
    actual = _normalize_types(actual)
    reference = _normalize_types(reference)
    assert actual.schema == reference.schema
    assert actual.num_rows == reference.num_rows
    for got, want in zip(_sorted_rows(actual), _sorted_rows(reference)):
        assert got == want or all(
            map(_approx_equal, got, want)
        ), f"{actual.column_names}: {got} instead of {want}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls first. Timestamps are in UTC."""
    table = df.select(*columns).toArrow()
    return _sort_nulls_first(zip(*[column.to_pylist() for column in table.columns]))


def _execute(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def _normalize_types(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us", "UTC")
        if pa.types.is_list(dtype):
            return pa.list_(dtype.value_type)
        return (
            pa.string()
            if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
            else dtype
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return _sort_nulls_first(zip(*[column.to_pylist() for column in columns]))


def _sort_nulls_first(rows: Iterable[Sequence]) -> list:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _approx_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
