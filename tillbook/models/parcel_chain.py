"""Delivery probability of open shipments, from a per-courier absorbing Markov chain over tracking statuses.

A shipment's path starts at ``booked``, follows its scans with a known status and ends at the first terminal status.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.aggregates import totals
from tillbook.functions.times import DAY, period_index
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.operators.state import SHIPMENT_KEY
from tillbook.operators.tracking import (
    BOOKED,
    TERMINAL_STATUSES,
    STATUSES,
    decode_status_rank,
    encode_scan_sort_key,
    decode_status,
    decode_scan_time,
)

Transition = tuple[str, str]

_TRANSIENT_STATUSES = [
    status for status in STATUSES[1:] if status not in TERMINAL_STATUSES
]
_PROBABILITY_SCHEMA = pa.schema(
    {
        "shipping_partner": pa.string(),
        "status": pa.string(),
        "delivery_chance": pa.float64(),
    }
)


def predict_delivery_probability(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Return each open shipment with its latest status and the probability of delivery from that status."""
    known_scans = scans.where(F.col("status") != "unknown").select(
        *SHIPMENT_KEY, encode_scan_sort_key().alias("position")
    )
    rows = [
        {"shipping_partner": courier, "status": status, "delivery_chance": probability}
        for courier, counts in _count_transitions(shipments, known_scans).items()
        for status, probability in solve_absorption_probabilities(counts).items()
    ]
    probabilities = shipments.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _PROBABILITY_SCHEMA)
    )

    latest_scans = known_scans.groupBy(*SHIPMENT_KEY).agg(
        F.max("position").alias("last"),
        F.bool_or(decode_status(F.col("position")).isin(*TERMINAL_STATUSES)).alias(
            "closed"
        ),
    )
    open_shipments = shipments.join(latest_scans, list(SHIPMENT_KEY), "left").where(
        ~F.col("closed").eqNullSafe(True)
    )
    with_status = open_shipments.withColumn("status", decode_status(F.col("last")))
    scored = broadcast_join_if_small(
        with_status, probabilities, ["shipping_partner", "status"]
    )
    return scored.select(
        "store_id", "shipping_partner", "awb", "status", "delivery_chance"
    ).fillna(0.0)


def solve_absorption_probabilities(
    transition_counts: Mapping[Transition, int],
) -> dict[str, float]:
    """Solve for the probability of absorption in ``delivered`` from each status that can reach it."""
    can_reach_delivered = {"delivered"}
    while (
        predecessors := {
            source
            for source, target in transition_counts
            if target in can_reach_delivered
        }
        - can_reach_delivered
    ):
        can_reach_delivered |= predecessors
    statuses = sorted(can_reach_delivered - {"delivered"})
    if not statuses:
        return {}
    outgoing_counts = [
        sum(
            count
            for (source, _), count in transition_counts.items()
            if source == status
        )
        for status in statuses
    ]
    transient_counts = np.array(
        [
            [transition_counts.get((source, target), 0) for target in statuses]
            for source in statuses
        ]
    )
    delivered_counts = [
        transition_counts.get((source, "delivered"), 0) for source in statuses
    ]
    return dict(
        zip(
            statuses,
            np.clip(
                np.linalg.solve(
                    np.diag(outgoing_counts) - transient_counts, delivered_counts
                ),
                0,
                1,
            ).tolist(),
        )
    )


def _count_transitions(
    shipments: DataFrame, scans: DataFrame
) -> dict[str, Counter[Transition]]:
    """Count each courier's status transitions within weeks, then across weeks, to limit skew from hot waybills."""
    sort_key = F.col("position")
    is_terminal = decode_status(F.col("position")).isin(*TERMINAL_STATUSES)
    intra_week_transitions = {
        f"{source}_to_{target}": (source, target)
        for source in _TRANSIENT_STATUSES
        for target in STATUSES[1:]
    }

    week_window = Window.partitionBy("week", *SHIPMENT_KEY).orderBy("position")
    distinct_scans = scans.distinct().withColumn(
        "week", period_index(decode_scan_time(sort_key), 7 * DAY)
    )
    transitions = distinct_scans.withColumns(
        {
            "source": F.lag(decode_status_rank(sort_key)).over(week_window),
            "target": decode_status_rank(sort_key),
        }
    )
    weekly = (
        _truncate_after_close(transitions, is_terminal, week_window)
        .groupBy("week", *SHIPMENT_KEY)
        .agg(
            decode_status(F.min(sort_key)).alias("first"),
            decode_status(F.max(sort_key)).alias("last"),
            *[
                F.count_if(_is_transition(*transition)).alias(name)
                for name, transition in intra_week_transitions.items()
            ],
        )
    )
    shipment_window = Window.partitionBy(*SHIPMENT_KEY).orderBy("week")
    matched = weekly.join(shipments, list(SHIPMENT_KEY), "left_semi")
    with_previous_status = matched.withColumn(
        "before", F.lag("last", default=BOOKED).over(shipment_window)
    )
    paths = _truncate_after_close(
        with_previous_status, F.col("last").isin(*TERMINAL_STATUSES), shipment_window
    )

    # Safe to collect: one row per status pair and courier with mapped status codes, regardless of scan volume.
    grouped = paths.groupBy("shipping_partner", "before", "first")
    counts: dict[str, Counter[Transition]] = defaultdict(Counter)
    for row in grouped.agg(
        F.count("*").alias("weeks"), *totals(*intra_week_transitions)
    ).collect():
        counts[row.shipping_partner] += Counter(
            {
                transition: row[name]
                for name, transition in intra_week_transitions.items()
            }
        )
        counts[row.shipping_partner][row.before, row.first] += row.weeks
    return counts


def _truncate_after_close(
    df: DataFrame, is_terminal: Column, window: WindowSpec
) -> DataFrame:
    prior_terminal_count = F.count_if(is_terminal).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("closings", prior_terminal_count).where(F.col("closings") == 0)


def _is_transition(source: str, target: str) -> Column:
    return (F.col("source") == STATUSES.index(source)) & (
        F.col("target") == STATUSES.index(target)
    )
