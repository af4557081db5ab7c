"""Generic DataFrame operations that tolerate data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.runtime import estimate_size_bytes, materialize, measure_size_bytes

BROADCAST_LIMIT_BYTES = 16 * 2**20


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark plans this as a window group limit before and after the shuffle, so each task emits at most one row per
    key, and unused columns are pruned from the scan.
    """
    row_num = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_num).where(F.col("_place") == 1).drop("_place")


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which is not
    true of a side just grouped by the same key. Adding the key's hash to the join keys forces a new shuffle on that
    side. Rows with null keys never match, so left and anti joins salt them by input partition to keep them distributed.
    """
    key_hash = left_hash = F.xxhash64(*join_keys)
    if how in ("left", "left_anti"):
        left_hash = F.when(
            reduce(or_, map(F.isnull, join_keys)), F.spark_partition_id()
        ).otherwise(key_hash)
    return (
        df.withColumn("_hash", left_hash)
        .join(lookup_df.withColumn("_hash", key_hash), ["_hash", *join_keys], how)
        .drop("_hash")
    )


def broadcast_join_if_small(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key, using a broadcast join if it is small enough, else a shuffle join.

    Spark estimates an aggregate to be as large as its input, so a table whose estimate exceeds the limit is
    materialized and measured first.
    """
    if estimate_size_bytes(lookup_df) > BROADCAST_LIMIT_BYTES:
        lookup_df = materialize(lookup_df)
        if measure_size_bytes(lookup_df) > BROADCAST_LIMIT_BYTES:
            return skew_safe_join(df, lookup_df, join_keys, how)
    return df.join(F.broadcast(lookup_df), list(join_keys), how)


def semi_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other_df``. Both sides may be skewed."""
    return skew_safe_join(
        df, other_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def range_pruned_semi_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Like ``semi_join``, for when ``df`` is a large history table and ``other_df`` is cheap to read twice.

    IDs mostly increase over time, so a range filter on the first key column lets the scan skip files. If the keys
    are small enough to broadcast, the history table is not shuffled at all.
    """
    keys_df = other_df.select(*join_keys)
    key_stats = keys_df.agg(
        F.min(join_keys[0]),
        F.max(join_keys[0]),
        F.sum(F.octet_length(F.to_json(F.struct("*")))),
    ).toArrow()
    min_key, max_key, size_bytes = (column[0].as_py() for column in key_stats.columns)
    pruned_df = df.where(F.col(join_keys[0]).between(min_key, max_key))
    if (size_bytes or 0) > BROADCAST_LIMIT_BYTES:
        return semi_join(pruned_df, keys_df, join_keys)
    return pruned_df.join(F.broadcast(keys_df), list(join_keys), "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def mark_new(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``is_new``, which is true where the key is absent from ``existing_df``. Keys in ``df`` must be unique."""
    existing_keys = (
        existing_df.select(*key_cols).distinct().withColumn("is_new", F.lit(False))
    )
    return df.join(existing_keys, list(key_cols), "left").fillna({"is_new": True})


def mark_changes(
    df: DataFrame, previous_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compare each row with a previous snapshot of the table and add its ``outcome``: inserted, updated or kept."""
    value_struct = F.struct(*[name for name in df.columns if name not in key_cols])
    joined_df = df.join(
        previous_df.select(*key_cols, value_struct.alias("_was")),
        list(key_cols),
        "left",
    )
    outcome = (
        F.when(F.col("_was").isNull(), "inserted")
        .when(F.col("_was") == value_struct, "kept")
        .otherwise("updated")
    )
    return joined_df.select(*df.columns, outcome.alias("outcome"))


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a one-row generator so that predicate pushdown does not inline them into filters."""
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
