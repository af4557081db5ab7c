"""Gaps-and-islands detection: runs of consecutive rows with the same state in large history tables.

A window partitioned by key alone would sort all rows of a skewed key in one task. Instead, each time slice is
sorted independently, and only the first row of each slice is compared across slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.times import HOUR, period_index


def collapse_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    state_cols: Sequence[str],
    slice_length: int = HOUR,
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with equal ``state_cols``, using null-safe equality.

    ``order_cols`` must start with a timestamp and have no ties within a key. Adds ``run_no`` (1-based per key),
    ``run_length`` (row count) and ``next_run_at`` (start time of the next run).
    """
    sliced_df = df.withColumns(
        {
            "_slice": period_index(order_cols[0], slice_length),
            "_state": F.struct(*state_cols),
        }
    )
    segments_df = _with_adjacent_slices(
        _collapse_within_slices(sliced_df, key_cols, order_cols), key_cols
    )

    slice_context = F.first("_around").over(
        Window.partitionBy(*key_cols, "_slice").orderBy("_piece")
    )
    runs_df = segments_df.withColumn("_around", slice_context).where(
        (F.col("_piece") > 1) | ~F.col("_around.continues")
    )
    next_run_row = F.coalesce(
        F.col("_next.row"), F.col("_around.next.row") - F.col("_around.rows_before")
    )
    return runs_df.select(
        *df.columns,
        (F.col("_around.runs_before") + F.col("_piece")).alias("run_no"),
        (next_run_row - F.col("_start.row")).alias("run_length"),
        F.coalesce("_next.at", "_around.next.at").alias("next_run_at"),
    )


def _collapse_within_slices(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row of each segment, which is the part of a run that falls within one time slice."""
    slice_window = Window.partitionBy(*key_cols, "_slice").orderBy(*order_cols)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = df.withColumns(
        {
            "_start": F.struct(
                F.row_number().over(slice_window).cast("bigint").alias("row"),
                F.col(order_cols[0]).alias("at"),
            ),
            "_rows": F.count("*").over(full_slice_window),
            "_opens": ~F.col("_state").eqNullSafe(F.lag("_state").over(slice_window)),
        }
    )
    return flagged_df.where("_opens").withColumns(
        {
            "_piece": F.row_number().over(slice_window),
            "_next": F.lead("_start").over(slice_window),
            "_pieces": F.count("*").over(full_slice_window),
            "_last_state": F.last("_state").over(full_slice_window),
        }
    )


def _with_adjacent_slices(segments_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add context from preceding and following slices to each slice's first segment. Other segments pass through."""
    first_segments_window = Window.partitionBy(*key_cols, "_lane")
    ordered_window = first_segments_window.orderBy("_slice")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    following_window = first_segments_window.orderBy(F.desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    offsets_df = segments_df.withColumn(
        "_lane", F.when(F.col("_piece") > 1, F.col("_slice"))
    ).withColumns(
        {
            "continues": F.col("_state").eqNullSafe(
                F.lag("_last_state").over(ordered_window)
            ),
            "rows_before": F.sum("_rows").over(cumulative_window) - F.col("_rows"),
            "_end": F.sum("_rows").over(
                ordered_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            + 1,
        }
    )
    run_start = F.when(F.col("continues"), F.col("_next")).otherwise(F.col("_start"))
    next_run_start = F.last(
        run_start.withField("row", run_start["row"] + F.col("rows_before")),
        ignorenulls=True,
    ).over(following_window)
    end_sentinel = F.struct(
        F.col("_end").alias("row"), F.lit(None).cast("timestamp").alias("at")
    )
    cumulative_runs = F.sum(F.col("_pieces") - F.col("continues").cast("int")).over(
        cumulative_window
    )
    slice_context = F.struct(
        "continues",
        "rows_before",
        (cumulative_runs - F.col("_pieces")).alias("runs_before"),
        F.coalesce(next_run_start, end_sentinel).alias("next"),
    )
    return offsets_df.select(*segments_df.columns, slice_context.alias("_around"))
