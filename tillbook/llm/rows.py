"""Helpers for joining results back to input rows, which are wrapped in a struct to avoid column name collisions."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bloom import bloom_join


def row_key(*extra_cols: Column) -> Column:
    """Build a join key that tolerates null or duplicate ids: the id plus a hash of the text and ``extra_cols``."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text", *extra_cols).alias("content"),
    )


def unpack_row(joined_df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding ``columns`` or replacing fields of the same name."""
    row = reduce(
        lambda struct, name: struct.withField(name, columns[name]),
        columns,
        F.col("row"),
    )
    return joined_df.select(row.alias("row")).select("row.*")


def drop_rejected(docs: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` has ``kept`` false in ``results_df``, using a Bloom join to limit the shuffle."""
    rejected_df = results_df.where(~F.col("kept")).select("key").distinct()
    return (
        bloom_join(docs, key, rejected_df)
        .where(F.col("partner").isNull())
        .select("row.*")
    )
