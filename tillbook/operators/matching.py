"""Suggest an order for each orphan capture by matching on amount and time.

Matching is greedy: repeatedly take the candidate pair closest in time whose order and capture are both unmatched.
Candidate pairs are never enumerated. Within the timeline for one amount, the closest unmatched pair is always an order
immediately followed by a capture, so the problem reduces to bracket matching, with orders opening and captures closing.
The running nesting depth identifies each capture's order. Common amounts cause skew, so each timeline is sorted in
short time slices, and each slice's running counts are offset by the totals of the preceding slices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null
from tillbook.functions.times import HOUR, SECOND
from tillbook.operators.linking import link_to_orders
from tillbook.operators.relational import semi_join, union_by_name
from tillbook.operators.state import ORDER_KEY, live
from tillbook.runtime import materialize

_MATCH_KEY = ("amount_minor", "store_id")
# Event types, in tie-break order for equal timestamps. _REACH starts a capture's lookback window, max_gap before it.
_REACH, _ORDER, _CAPTURE = range(3)


def match_orphan_payments(
    orders: DataFrame, captures: DataFrame, max_gap_hours: int = 48
) -> DataFrame:
    """Return one row per orphan capture, with its candidate order count and matched unpaid live order, if any."""
    linked_captures = materialize(
        link_to_orders(captures, orders).select(
            *ORDER_KEY, "payment_id", "amount_minor", "event_ts"
        )
    )
    orphan_captures = linked_captures.where(F.col("order_id").isNull())
    unpaid_orders = live(orders).join(
        linked_captures.select(*ORDER_KEY).distinct(), list(ORDER_KEY), "left_anti"
    )
    return match_nearest(unpaid_orders, orphan_captures, max_gap_hours * HOUR)


def match_nearest(
    orders: DataFrame, captures: DataFrame, max_gap: int, slice_length: int = HOUR
) -> DataFrame:
    """Match captures one to one with earlier orders of the same amount, at most ``max_gap`` microseconds apart.

    Ties are broken by the lower payment id, then the lower order id. ``slice_length`` affects only performance.
    """
    event_type = F.col("role")
    event_time = F.col("at")
    sort_cols = [event_time, event_type, F.col("payment_id"), F.desc("order_id")]
    timeline = materialize(
        _build_timeline(orders, captures, max_gap).withColumn(
            "slice", F.floor(event_time / slice_length)
        )
    )

    increments = {
        "opened": (event_type == _ORDER).cast("int"),
        "closed": (event_type == _CAPTURE).cast("int"),
    }
    prior_slices_window = (
        Window.partitionBy(*_MATCH_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = timeline.groupBy(*_MATCH_KEY, "slice").agg(
        *[F.sum(increment).alias(name) for name, increment in increments.items()]
    )
    offsets = slice_totals.withColumns(
        {name: F.sum(name).over(prior_slices_window) for name in increments}
    )
    running_window = (
        Window.partitionBy(*_MATCH_KEY, "slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_counts = timeline.join(offsets, [*_MATCH_KEY, "slice"], "left").withColumns(
        {
            name: zero_if_null(name) + F.sum(increment).over(running_window)
            for name, increment in increments.items()
        }
    )
    with_depth = with_counts.withColumn(
        "level",
        F.when(
            event_type != _REACH,
            F.col("opened") - F.col("closed") + increments["closed"],
        ),
    )

    # Orders and captures alternate at each depth, so the row before a capture is its matching order. Only the first
    # and last rows at a depth can match outside their slice, so only those move to a shared null-slice partition.
    slice_window = Window.partitionBy(*_MATCH_KEY, "slice", "level").orderBy(*sort_cols)
    neighbour_time = F.when(
        event_type == _ORDER, F.lead(event_time).over(slice_window)
    ).when(event_type == _CAPTURE, F.lag(event_time).over(slice_window))
    regrouped = with_depth.withColumn(
        "slice",
        F.when(neighbour_time.otherwise(event_time).isNotNull(), F.col("slice")),
    )
    match_window = Window.partitionBy(*_MATCH_KEY, "slice", "level").orderBy(*sort_cols)
    gap = event_time - F.lag(event_time).over(match_window)
    is_match = (
        (event_type == _CAPTURE)
        & (gap <= max_gap)
        & (F.lag(event_type).over(match_window) == _ORDER)
    )
    with_matches = regrouped.withColumns(
        {
            "partner": F.when(is_match, F.lag("order_id").over(match_window)),
            "gap": F.when(is_match, gap),
        }
    )
    return (
        with_matches.where(event_type != _ORDER)
        .groupBy("store_id", "payment_id", "amount_minor")
        .agg(
            (F.max("opened") - F.min("opened")).alias("candidates"),
            F.max("partner").alias("order_id"),
            (F.max("gap") / SECOND).alias("gap_seconds"),
        )
    )


def _build_timeline(orders: DataFrame, captures: DataFrame, max_gap: int) -> DataFrame:
    capture_events = captures.select(
        *_MATCH_KEY, "payment_id", F.unix_micros("event_ts").alias("at")
    )
    order_events = orders.select(
        "store_id",
        "order_id",
        F.col("total_minor").alias("amount_minor"),
        F.unix_micros("created_at").alias("at"),
    )
    return union_by_name(
        [
            semi_join(order_events, capture_events, _MATCH_KEY).withColumn(
                "role", F.lit(_ORDER)
            ),
            capture_events.withColumn("role", F.lit(_CAPTURE)),
            capture_events.withColumns(
                {"role": F.lit(_REACH), "at": F.col("at") - max_gap}
            ),
        ]
    )
