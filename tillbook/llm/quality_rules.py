"""Rule-based quality filtering: two fixed thresholds, plus isolation forest outlier detection on text statistics.

Texts are read once and never shuffled. Only their counts are materialized, sampled, scored and joined to the labels.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.rows import row_key, drop_rejected
from tillbook.llm.text_stats import text_ratios, text_counts
from tillbook.llm.training import (
    to_matrix,
    find_best_thresholds,
    bounded_sample,
    with_labels,
)
from tillbook.llm.trees import IsolationForest
from tillbook.runtime import materialize


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    trees: int = 100,
    rows_per_tree: int = 256,
    max_training_rows: int = 25_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``key``, text counts, ``base_failed``, ``anomaly`` and ``kept`` for each row of ``docs``.

    A document fails the base rules if it has fewer than ``min_words`` words (including null and empty texts) or more
    than ``max_repeat_percent`` of its words are in repeated passages. Other documents are kept if their anomaly score
    is below the threshold that minimizes misclassifications on all labelled documents that pass the base rules.

    The forest is fitted, unsupervised, on at most ``max_training_rows`` of those documents. If they do not include
    both good and bad examples, no threshold can be fitted and only the base rules apply.

    Long texts are not truncated, duplicate rows get the same result, and rows with a null id are treated as
    unlabelled. Empty input gives empty output, and extra columns are ignored.
    """
    counts = F.col("counts")
    is_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    stats_df = materialize(
        docs.select("doc_id", row_key().alias("key"), text_counts().alias("counts"))
    ).withColumn("base_failed", (counts["n_words"] < min_words) | is_repetitive)
    features = list(text_ratios(counts).values())
    n_features = len(features)

    passed_df = stats_df.where(~F.col("base_failed")).select(
        "doc_id", F.array(*features).alias("features")
    )
    labelled_df = materialize(
        with_labels(passed_df, labels, label).dropna(subset="good")
    )
    sample = bounded_sample(
        labelled_df.select("doc_id", "features"), max_training_rows, seed
    )
    forest = IsolationForest.fit(
        to_matrix(sample["features"], n_features), trees, rows_per_tree, seed
    )

    @F.arrow_udf("double")
    def anomaly_score(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.score(to_matrix(vectors, n_features)))

    threshold = _fit_anomaly_threshold(
        labelled_df.withColumn("anomaly", anomaly_score("features"))
    )
    scored_df = stats_df.select(
        "doc_id",
        "key",
        "counts.*",
        "base_failed",
        anomaly_score(F.array(*features)).alias("anomaly"),
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < threshold)
    )


def drop_rule_breakers(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter ``docs`` to the rows that ``apply_rules`` keeps, preserving all columns."""
    return drop_rejected(docs, row_key(), apply_rules(docs, labels, **options))


def _fit_anomaly_threshold(labelled_df: DataFrame) -> Column:
    thresholds = find_best_thresholds(
        labelled_df, F.col("anomaly"), ~F.col("good"), F.lit("all")
    )
    return F.lit(thresholds.get("all", float("inf")))
