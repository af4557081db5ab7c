"""Document quality classifier with hierarchical empirical Bayes priors per host and path.

A logistic regression maps text statistics to a log-likelihood ratio (the evidence). The prior is the fraction of good
documents from the same site. Path means are shrunk towards the host mean, and host means towards the corpus mean.
Shrinkage strength is estimated from the between-site variance, so small sites have little influence and large sites
have a lot. Priors are leave-one-out: no document contributes to its own prior.

Text statistics cannot distinguish toxic text from good prose. If toxicity labels are available, the same model is
applied a second time using word features as the evidence.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.rows import row_key, drop_rejected
from tillbook.llm.text_stats import text_ratios, text_counts
from tillbook.llm.training import (
    to_matrix,
    base_log_odds,
    bounded_sample,
    majority_vote,
    with_labels,
)
from tillbook.llm.trees import sigmoid
from tillbook.llm.urls import extract_host, extract_path
from tillbook.llm.word_cues import WordCues, with_duplicate_weights
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.runtime import materialize

_L2_PENALTY = 1.0
_NEWTON_STEPS = 30
_MAX_PRIOR_STRENGTH = 1e9
_MIN_PRIOR = 0.001


def extract_site_columns(url: Column | str) -> dict[str, Column]:
    """Derive the ``host`` and ``path`` options from a URL column: its host and top-level directory."""
    return {
        "host": extract_host(url),
        "path": F.regexp_extract(extract_path(url), "^/([^/]*)/", 1),
    }


def classify(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column | str = "source",
    path: Column | str = "lang",
    label: str = "quality",
    toxic_label: str | None = "toxic",
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score each row of ``docs`` for quality and toxicity.

    Returns ``doc_id``, ``key``, ``evidence``, ``host_prior``, ``path_prior``, ``probability``, ``toxicity`` and
    ``kept``.

    The regressions are fitted on at most ``max_training_rows`` labelled documents. The priors are estimated from all
    documents, using the label where available and the regression's prediction otherwise. A null host or path is
    treated as a separate site. A document is kept if it has at least one word and both ``probability`` (of being good)
    and ``1 - toxicity`` are at least ``threshold``. With no labels, every probability is 0.5. Toxicity is 0 if
    ``labels`` has no ``toxic_label`` column or no word discriminates the toxic examples.

    Long texts are not truncated, duplicate rows get the same result, and rows with a null id are treated as
    unlabelled. Empty input gives empty output, and extra columns are ignored.
    """
    site_keys = _site_keys(host, path)
    toxic_labels = {"flagged": toxic_label} if toxic_label in labels.columns else {}
    train_df = (
        _select_training_texts(
            docs, majority_vote(labels, **toxic_labels), max_training_rows
        )
        if toxic_labels
        else None
    )
    cues = WordCues.screen(train_df) if toxic_labels else WordCues()
    stats_df = docs.select(
        "doc_id",
        row_key(site_keys["path"]).alias("key"),
        text_counts().alias("counts"),
        cues.found_in().alias("cues"),
        *site_keys.values(),
    )
    stats_df = materialize(with_labels(stats_df, labels, label, **toxic_labels))

    toxicity_df = stats_df.withColumn("toxicity", F.lit(0.0))
    if cues.terms:
        toxicity_model = cues.fit(
            train_df.withColumn("cues", cues.found_in()), max_training_rows
        )
        posterior_df = _with_posterior(stats_df, stats_df, "flagged", *toxicity_model)
        toxicity_df = posterior_df.select(
            *stats_df.columns, F.col("probability").alias("toxicity")
        )

    counts = F.col("counts")
    features = [
        *text_ratios(counts).values(),
        F.log1p(counts["n_words"]),
        F.log1p(counts["n_distinct_words"]),
    ]
    quality_model = _fit_regression(
        stats_df.dropna(subset="good"), features, max_training_rows
    )
    is_kept = (counts["n_words"] > 0) & (
        F.least("probability", 1 - F.col("toxicity")) >= threshold
    )
    return _with_posterior(toxicity_df, stats_df, "good", *quality_model).select(
        "doc_id",
        "key",
        "evidence",
        "host_prior",
        "path_prior",
        "probability",
        "toxicity",
        is_kept.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column | str = "source",
    path: Column | str = "lang",
    **options,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``classify`` keeps, preserving all columns."""
    predictions_df = classify(docs, labels, host=host, path=path, **options)
    return drop_rejected(docs, row_key(_site_keys(host, path)["path"]), predictions_df)


def _site_keys(host: Column | str, path: Column | str) -> dict[str, Column]:
    return {
        "host": F.xxhash64(host).alias("host"),
        "path": F.xxhash64(F.xxhash64(host), F.xxhash64(path)).alias("path"),
    }


def _select_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Select training texts for the word model, broadcasting at most ``max_rows`` labels to avoid a shuffle join."""
    valid_labels_df = labels.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_df = docs.sparkSession.createDataFrame(
        bounded_sample(valid_labels_df, max_rows)
    )
    return with_duplicate_weights(
        docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    )


def _fit_regression(
    labelled_df: DataFrame, features: Sequence[Column], max_rows: int
) -> tuple[Column, float]:
    """Fit a logistic regression and return a column of log-odds of being good, plus the base-rate log-odds."""
    sample = bounded_sample(
        labelled_df.select("doc_id", "good", F.array(*features).alias("features")),
        max_rows,
    )
    if not sample.num_rows:
        return F.lit(0.0), 0.0
    x = to_matrix(sample["features"], len(features))
    y = sample["good"].to_numpy()
    mean = x.mean(axis=0)
    std = np.maximum(x.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(x)), (x - mean) / std])

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (y - probs) - _L2_PENALTY * weights)
        weights += step / max(1.0, np.abs(step).max())

    coefs = weights[1:] / std
    terms = [feature * coef for feature, coef in zip(features, coefs.tolist())]
    return sum(terms, F.lit(float(weights[0] - coefs @ mean))), base_log_odds(y)


def _with_posterior(
    df: DataFrame, corpus_df: DataFrame, label: str, log_odds: Column, baseline: float
) -> DataFrame:
    """Add the regression's ``evidence`` for ``label``, the site priors, and the posterior ``probability``."""
    soft_label = F.coalesce(F.col(label).cast("double"), _sigmoid(log_odds))
    prior = F.least(F.greatest("path_prior", F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    evidence_df = df.withColumns(
        {"evidence": log_odds - baseline, "belief": soft_label}
    )
    priors_df = _with_site_priors(
        evidence_df, corpus_df.withColumn("belief", soft_label)
    )
    return priors_df.withColumn(
        "probability", _sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))
    )


def _with_site_priors(df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior mean of ``belief`` in the corpus for each row's host and path."""
    soft_label = F.col("belief")
    paths_df = materialize(
        corpus_df.groupBy("host", "path").agg(
            F.count("*").alias("path_n"),
            F.sum(soft_label).alias("path_sum"),
            F.sum(soft_label**2).alias("squares"),
        )
    )
    hosts_df = materialize(
        paths_df.groupBy("host").agg(
            F.sum("path_n").alias("host_n"),
            F.sum("path_sum").alias("host_sum"),
            F.sum("squares").alias("squares"),
        )
    )
    global_mean = hosts_df.agg(
        F.coalesce(F.sum("host_sum") / F.sum("host_n"), F.lit(0.5))
    ).first()[0]
    host_strength = _estimate_prior_strength(hosts_df, "host", F.lit(global_mean))
    sites_df = broadcast_join_if_small(paths_df, hosts_df.drop("squares"), ["host"])
    host_mean = (F.col("host_sum") + host_strength * global_mean) / (
        F.col("host_n") + host_strength
    )
    path_strength = _estimate_prior_strength(sites_df, "path", host_mean)

    def leave_one_out_mean(level: str, parent_mean: Column, strength: float) -> Column:
        return (F.col(f"{level}_sum") - soft_label + strength * parent_mean) / (
            F.col(f"{level}_n") - 1 + strength
        )

    return (
        broadcast_join_if_small(df, sites_df, ["host", "path"])
        .withColumn(
            "host_prior", leave_one_out_mean("host", F.lit(global_mean), host_strength)
        )
        .withColumn(
            "path_prior", leave_one_out_mean("path", F.col("host_prior"), path_strength)
        )
    )


def _estimate_prior_strength(
    sites_df: DataFrame, level: str, parent_mean: Column
) -> float:
    """Estimate the parent mean's pseudo-count as within-site over between-site variance (method of moments)."""
    size = F.col(f"{level}_n")
    total = F.col(f"{level}_sum")
    n_sites, n_documents, ss_within, ss_between = sites_df.agg(
        F.count("*"),
        F.sum(size),
        F.sum(F.col("squares") - total**2 / size),
        F.sum(size * (total / size - parent_mean) ** 2),
    ).first()
    if not n_sites or n_documents == n_sites:
        return _MAX_PRIOR_STRENGTH
    within_var = ss_within / (n_documents - n_sites)
    between_var = (ss_between - n_sites * within_var) / n_documents
    return (
        min(max(within_var / between_var, 1.0), _MAX_PRIOR_STRENGTH)
        if between_var > 0
        else _MAX_PRIOR_STRENGTH
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)
