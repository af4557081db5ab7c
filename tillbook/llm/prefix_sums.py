"""Distributed prefix sums (running totals) over groups of any size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_prefix_sum(
    df: DataFrame, group_col: str, order_col: str, value: Column, range_bucket: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each non-null ``group_col``.

    ``range_bucket`` splits each group into ranges and must be non-decreasing in ``order_col``. Each range is sorted
    independently and offset by the totals of the preceding ranges, so no task has to process a whole group. ``df`` is
    scanned twice.
    """
    bucketed = df.withColumn("range", range_bucket)
    range_totals = bucketed.groupBy(group_col, "range").agg(F.sum(value).alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("range")
    ) - F.col("total")
    with_offsets = bucketed.join(
        range_totals.select(group_col, "range", range_offset.alias("before")),
        [group_col, "range"],
    )
    running_window = (
        Window.partitionBy(group_col, "range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_offsets.withColumn(
        "before", F.col("before") + F.sum(value).over(running_window) - value
    ).drop("range")


def hash_bucket(spark: SparkSession, hash_col: str) -> Column:
    """Bucket a 64-bit hash by its leading bits, giving a few evenly sized ranges per shuffle partition."""
    return F.shiftright(hash_col, 63 - get_shuffle_partitions(spark).bit_length())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
