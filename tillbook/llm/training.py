"""Shared training utilities: label aggregation, bounded sampling, and threshold tuning on all labelled rows."""

from collections import defaultdict
from collections.abc import Hashable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import skew_safe_join

_SCORE_BINS = 1000


def majority_vote(labels: DataFrame, **columns: str) -> DataFrame:
    """Aggregate each label column by ``doc_id``: true if at least half the non-null labels are 1, null if all are null."""
    majorities = [
        (F.avg(F.col(column).cast("int")) >= 0.5).alias(name)
        for name, column in columns.items()
    ]
    return labels.groupBy("doc_id").agg(*majorities)


def with_labels(
    df: DataFrame, labels: DataFrame, good: str, **extra_labels: str
) -> DataFrame:
    """Join the ``majority_vote`` labels on ``doc_id``, as ``good`` plus one column per key of ``extra_labels``."""
    return skew_safe_join(
        df, majority_vote(labels, good=good, **extra_labels), ["doc_id"]
    )


def base_log_odds(outcomes: np.ndarray) -> float:
    """Return the log-odds of a positive outcome, with add-one smoothing to keep the result finite."""
    return float(np.log((outcomes.sum() + 1) / (len(outcomes) - outcomes.sum() + 1)))


def bounded_sample(df: DataFrame, size: int, seed: int = 0) -> pa.Table:
    """Collect the ``size`` rows with the lowest hashes, independent of partitioning. ``df`` is scanned twice."""
    num_buckets = 2**53
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(num_buckets)) / num_buckets
    )
    # Pre-filter so that each task does not send its own top ``size`` rows.
    candidates = df.where(uniform_hash <= (1.2 * size + 100) / max(df.count(), 1))
    return candidates.orderBy(uniform_hash).limit(size).toArrow()


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length numeric lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(-1, width)


def find_best_thresholds(
    df: DataFrame,
    score: Column,
    is_positive: Column,
    group: Column,
    false_negative_cost: float = 1.0,
) -> dict[Hashable, float]:
    """Return, per group, the threshold at which ``score >= threshold`` predicts ``is_positive`` at the lowest cost.

    Scores lie between 0 and 1 and are bucketed into 1,000 bins, which bounds the rows collected per group. A false
    positive costs 1. Ties resolve to the middle threshold. Groups that lack either class are omitted.
    """
    bin_counts = df.groupBy(
        group.alias("group"), F.floor(score * _SCORE_BINS).alias("step")
    ).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    histograms = defaultdict(lambda: np.zeros((_SCORE_BINS + 2, 2)))
    for row in bin_counts.collect():
        histograms[row["group"]][row["step"] + 1] = row["positives"], row["negatives"]

    thresholds = {}
    for group_key, histogram in histograms.items():
        false_negatives, true_negatives = histogram.cumsum(axis=0).T
        if false_negatives[-1] and true_negatives[-1]:
            cost = false_negative_cost * false_negatives + (
                true_negatives[-1] - true_negatives
            )
            best_bins = np.flatnonzero(cost == cost.min())
            thresholds[group_key] = float(best_bins[len(best_bins) // 2] / _SCORE_BINS)
    return thresholds
