"""Store-local calendar operations: business dates, period filters and gap filling."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.times import local_date
from tillbook.operators.relational import broadcast_join_if_small


def with_business_date(
    df: DataFrame,
    stores: DataFrame,
    timestamp_col: str,
    output_col: str = "business_date",
) -> DataFrame:
    """Add the date of ``timestamp_col`` in the store's time zone, or in UTC for an unregistered store."""
    with_tz = broadcast_join_if_small(df, stores.select("store_id", "tz"), ["store_id"])
    return with_tz.withColumn(output_col, local_date(timestamp_col, F.col("tz"))).drop(
        "tz"
    )


def coarse_period_predicate(
    timestamp_col: str, start_date: date, end_date: date
) -> Column:
    """Build a predicate covering the period in any time zone. Unlike the exact filter, it can skip files and row groups."""
    start_ts, end_ts = (
        datetime.combine(day, time(), UTC)
        for day in (start_date - timedelta(days=1), end_date + timedelta(days=2))
    )
    return F.col(timestamp_col).between(start_ts, end_ts)


def filter_period(
    df: DataFrame,
    stores: DataFrame,
    timestamp_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Add the store-local business date and keep rows from ``start_date`` through ``end_date``."""
    with_date = with_business_date(
        df.where(coarse_period_predicate(timestamp_col, start_date, end_date)),
        stores,
        timestamp_col,
    )
    return with_date.where(F.col("business_date").between(start_date, end_date))


def fill_gaps(
    series: DataFrame, key_cols: Sequence[str], step_col: str, end: Column | None = None
) -> DataFrame:
    """Add a row of nulls for each missing date or integer in ``step_col`` per series, through ``end`` if given.

    ``series`` must have one row per key and step, so the date range bounds the size of each window partition.
    """
    current_step = F.col(step_col)
    gap_end = F.lead(step_col).over(Window.partitionBy(*key_cols).orderBy(step_col)) - 1
    spans = series.withColumn(
        "_until", F.coalesce(gap_end, current_step if end is None else end)
    )
    exploded = spans.withColumn("_step", F.explode(F.sequence(current_step, "_until")))
    value_cols = [name for name in series.columns if name not in (*key_cols, step_col)]
    return exploded.select(
        *key_cols,
        F.col("_step").alias(step_col),
        *[
            F.when(F.col("_step") == current_step, F.col(name)).alias(name)
            for name in value_cols
        ],
    )


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Zero-fill the missing dates between each store's first and last date."""
    return fill_gaps(daily, ["store_id"], "business_date").fillna(0)


def expand_date_range(keys: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Repeat each row of ``keys`` for every ``business_date`` from ``start_date`` through ``end_date``."""
    if end_date < start_date:
        raise ValueError(
            f"The period ends on {end_date}, before it starts on {start_date}."
        )
    return keys.withColumn(
        "business_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
