"""Lexical features for the quality classifier: a few words can mark a text as low quality despite normal statistics.

A term is a lowercased word stripped of surrounding punctuation, or a prefix of one, which generalizes to word forms
not seen in the labelled texts. Candidate terms (cues) are selected by aggregating counts over the labelled texts, and
a logistic regression then learns a weight for each. In both steps, a group of near-duplicates counts as one text.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.minhash import SYMBOL_TYPE, MinHash
from tillbook.llm.text import (
    Ragged,
    shingle_sets,
    iter_slices,
    split_words,
    apply_text_udf,
)
from tillbook.llm.training import bounded_sample
from tillbook.llm.trees import sigmoid
from tillbook.runtime import materialize

STEM_LENGTHS = range(4, 8)
# Among thousands of rare terms, some occur in three flagged texts and no others by chance alone.
_MIN_DOC_FREQUENCY = 4
_DEDUP_MINHASH = MinHash()
_L2_PENALTY = 0.1
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class WordCues:
    """Terms that indicate a quality issue. Whole-word terms end with a space."""

    terms: tuple[str, ...] = ()

    @classmethod
    def screen(cls, examples: DataFrame) -> "WordCues":
        """Select the terms in ``text`` that are strongly associated with ``flagged`` rows in the ``examples`` sample."""
        weighted_examples = with_duplicate_weights(examples).where(F.isnotnull("text"))
        vote = F.when(F.col("flagged"), 1).otherwise(-2) * F.col("copy_weight")
        selected_terms = (
            weighted_examples.select("text", vote.alias("vote"))
            .mapInArrow(_count_terms, "term string, lead double")
            .groupBy("term")
            .agg(F.sum("lead").alias("lead"))
            .where(F.col("lead") >= _MIN_DOC_FREQUENCY - _TOLERANCE)
        )
        return cls(
            tuple(sorted(selected_terms.select("term").toArrow()["term"].to_pylist()))
        )

    def found_in(self, text: Column | str = "text") -> Column:
        """Return the indices of the terms that occur in a text, or an empty array for a null or blank text."""
        if not self.terms:
            return F.array().cast("array<int>")

        def find_terms(texts: pa.Array) -> pa.Array:
            words, forms = _word_forms(texts)
            return _term_sets(words, forms, pa.array(self.terms, forms.type)).as_lists()

        return apply_text_udf(find_terms, "array<int>", text)

    def fit(self, labelled: DataFrame, max_rows: int) -> tuple[Column, float]:
        """Fit the term weights. Return the log-odds of ``flagged`` given a row's ``cues``, and the prior log-odds."""
        training_df = materialize(
            with_duplicate_weights(labelled).select(
                "doc_id", "flagged", "copy_weight", "cues"
            )
        )
        sample = bounded_sample(training_df, max_rows)
        cue_lists = sample["cues"].combine_chunks()
        flagged = sample["flagged"].to_numpy()
        cues = Ragged.of_sizes(
            cue_lists.flatten().to_numpy(), cue_lists.value_lengths().to_numpy()
        )
        sample_weights = sample["copy_weight"].to_numpy()
        prior_log_odds = float(
            np.log(
                (sample_weights[flagged].sum() + 1)
                / (sample_weights[~flagged].sum() + 1)
            )
        )
        weights, bias = _fit_logistic_regression(
            cues, flagged, sample_weights, prior_log_odds, len(self.terms)
        )
        log_odds = F.aggregate(
            "cues", F.lit(bias), lambda acc, cue: acc + F.lit(weights)[cue]
        )
        return log_odds, prior_log_odds


def with_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add ``copy_weight`` if it is missing. Near-duplicates with the same ``flagged`` label share a total weight of 1.

    ``examples`` should be a training sample, because a MinHash signature of every text is collected to the driver.
    """
    if "copy_weight" in examples.columns:
        return examples
    hashed_df = examples.dropna(subset="flagged").withColumn(
        "text_hash", F.xxhash64("text")
    )
    join_keys = ["text_hash", "flagged"]
    signature_table = (
        hashed_df.select(
            *join_keys, apply_text_udf(_compute_signatures, "binary").alias("signature")
        )
        .toArrow()
        .sort_by("text_hash")
    )
    signatures = np.frombuffer(
        b"".join(signature_table["signature"].to_pylist()), SYMBOL_TYPE
    ).reshape(-1, _DEDUP_MINHASH.symbols)
    group_ids = (
        2 * _group_duplicates(signatures) + signature_table["flagged"].to_numpy()
    )
    weights = signature_table.select(join_keys).append_column(
        "copy_weight", pa.array(1 / np.bincount(group_ids)[group_ids])
    )
    distinct_weights = examples.sparkSession.createDataFrame(
        weights.group_by(weights.column_names).aggregate([])
    )
    return hashed_df.join(F.broadcast(distinct_weights), join_keys).drop("text_hash")


def _compute_signatures(texts: pa.Array) -> pa.Array:
    signatures = _DEDUP_MINHASH.signatures(
        shingle_sets(texts, _DEDUP_MINHASH.shingle_words)
    )
    return pa.array((row.tobytes() for row in signatures), pa.binary())


def _group_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Return each row's group id. Per four-symbol LSH band, a row merges with the first in its bucket if similar."""
    group_ids = np.arange(len(signatures))
    for band in signatures.view(np.uint64).T:
        _, first_rows, buckets = np.unique(band, return_index=True, return_inverse=True)
        rows = np.flatnonzero(group_ids != group_ids[first_rows[buckets]])
        pairs = np.stack([rows, first_rows[buckets[rows]]])
        pairs = pairs[
            :, 100 * np.equal(*signatures[pairs]).mean(axis=1) >= _DEDUP_MINHASH.percent
        ]
        while np.not_equal(*group_ids[pairs]).any():
            np.minimum.at(
                group_ids, group_ids[pairs].max(axis=0), group_ids[pairs].min(axis=0)
            )
            while (group_ids != group_ids[group_ids]).any():
                group_ids = group_ids[group_ids]
    return group_ids


def _word_forms(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return the words as vocabulary indices, and the normalized vocabulary followed by its prefixes per stem length."""
    words, vocabulary = split_words(texts)
    normalized = pc.utf8_lower(
        pc.ascii_trim(vocabulary.cast(pa.string()), string.punctuation)
    )
    whole_words = pc.binary_join_element_wise(normalized, "", " ")
    return words, pa.concat_arrays(
        [
            whole_words,
            *[
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in STEM_LENGTHS
            ],
        ]
    )


def _term_sets(words: Ragged, forms: pa.Array, terms: pa.Array) -> Ragged:
    """Return, for each text, the distinct indices of the ``terms`` that match its word forms."""
    form_term_ids = pc.index_in(forms, value_set=terms).fill_null(-1).to_numpy()
    term_ids = np.stack(np.split(form_term_ids, len(STEM_LENGTHS) + 1))[:, words.values]
    doc_term_keys = np.sort((words.owners() << 32 | term_ids)[term_ids >= 0])
    doc_indices, distinct_term_ids = np.divmod(
        doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], 2**32
    )
    return Ragged.of_sizes(
        distinct_term_ids.astype(np.int32),
        np.bincount(doc_indices, minlength=len(words)),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words, forms = _word_forms(batch["text"][row_slice])
            terms = forms.unique()
            term_sets = _term_sets(words, forms, terms)
            vote_totals = np.bincount(
                term_sets.values,
                batch["vote"][row_slice].to_numpy()[term_sets.owners()],
                len(terms),
            )
            yield pa.record_batch(
                {"term": terms, "lead": pa.array(vote_totals, pa.float64())}
            )


def _fit_logistic_regression(
    cues: Ragged,
    flagged: np.ndarray,
    sample_weights: np.ndarray,
    prior_log_odds: float,
    n_terms: int,
) -> tuple[np.ndarray, float]:
    """Fit the term weights and bias with Newton's method. Row ``i`` is weighted by ``sample_weights[i]``.

    The solver is matrix-free, so memory grows only with the number of matched cues. The bias is ``prior_log_odds``
    plus the last weight.
    """
    row_indices = np.concatenate([cues.owners(), np.arange(len(cues))])
    term_indices = np.concatenate([cues.values, np.full(len(cues), n_terms)])

    def sum_by_row(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, weights[term_indices], len(cues))

    def sum_by_term(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            term_indices, (sample_weights * row_values)[row_indices], n_terms + 1
        )

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = prior_log_odds + sum_by_row(weights)
        return (
            sample_weights @ np.logaddexp(0, np.where(flagged, -log_odds, log_odds))
            + _L2_PENALTY * weights @ weights / 2
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probability = sigmoid(prior_log_odds + sum_by_row(weights))
        neg_gradient = sum_by_term(flagged - probability) - _L2_PENALTY * weights
        variance = probability * (1 - probability)
        return _conjugate_gradients(
            lambda step: sum_by_term(variance * sum_by_row(step)) + _L2_PENALTY * step,
            neg_gradient,
        )

    weights, improvement = np.zeros(n_terms + 1), np.inf
    while improvement > _TOLERANCE:
        previous_loss, step = compute_loss(weights), compute_newton_step(weights)
        while (improvement := previous_loss - compute_loss(weights + step)) < 0:
            step /= 2
        weights += step
    return weights[:-1], prior_log_odds + float(weights[-1])


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``A @ x = rhs`` for a positive definite matrix ``A``, where ``matvec(v)`` computes ``A @ v``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > _TOLERANCE * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
