"""Detect and redact personally identifiable information (PII).

Valid emails, IP addresses, card numbers and international phone numbers are always detected by rule. For other
formats, loose generators produce many overlapping candidate spans, boosted trees score each on its format and
context, and a per-kind threshold calibrated on held-out annotations selects which to redact. Inference is a single
pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.pii_candidates import (
    BASE_GENERATORS,
    GENERATORS,
    LOOSE_GENERATORS,
    features,
    prefilter_texts,
)
from tillbook.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, redact_spans
from tillbook.llm.text import apply_text_udf
from tillbook.llm.training import to_matrix, find_best_thresholds, bounded_sample
from tillbook.llm.trees import BoostedTrees
from tillbook.runtime import materialize

BASE_KINDS = tuple(generator.kind for generator in BASE_GENERATORS)
_KINDS = tuple(generator.kind for generator in GENERATORS)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class PersonalDataDetector:
    """PII detector that scores loose candidates with boosted trees and accepts those at or above a per-kind threshold."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated_docs: DataFrame,
        *,
        miss_cost: float = 3.0,
        max_training_rows: int = 20_000,
    ) -> "PersonalDataDetector":
        """Train on rows with ``text`` and ground-truth ``spans``. A candidate is positive if its bounds match a span.

        The trees are trained on at most ``max_training_rows`` candidates from three quarters of the texts. All
        candidates from the held-out quarter are used to calibrate the thresholds, with one false negative costing as
        much as ``miss_cost`` false positives.
        """
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
        texts = annotated_docs.dropna(subset="text").select(
            "text", "spans", is_held_out.alias("held_out")
        )
        candidates = materialize(
            texts.mapInArrow(
                _label_candidates,
                "kind string, features array<int>, right boolean, held_out boolean",
            )
        )
        train_sample = bounded_sample(
            candidates.where(~F.col("held_out")), max_training_rows
        )
        if not train_sample.num_rows:
            raise ValueError("The annotated texts hold no proposal to learn from.")
        num_features = len(train_sample["features"][0])
        trees = BoostedTrees.fit(
            to_matrix(train_sample["features"], num_features),
            train_sample["right"].to_numpy(),
        )

        @F.arrow_udf("double")
        def score_candidates(feature_vectors: pa.Array) -> pa.Array:
            return pa.array(trees.score(to_matrix(feature_vectors, num_features)))

        scored = candidates.where("held_out").withColumn(
            "score", score_candidates("features")
        )
        thresholds = find_best_thresholds(
            scored, F.col("score"), F.col("right"), F.col("kind"), miss_cost
        )
        return cls(
            trees,
            {
                generator.kind: thresholds.get(generator.kind, 1 / (1 + miss_cost))
                for generator in LOOSE_GENERATORS
            },
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the detected ``spans``, ordered by start and then by kind. Null or empty text has no spans."""
        return docs.withColumn("spans", apply_text_udf(self._spans, SPANS_TYPE))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each run of PII in ``text`` with a placeholder. All rows are kept, and null text stays null."""
        return docs.withColumn(
            "text", redact_spans(F.col("text"), apply_text_udf(self._spans, SPANS_TYPE))
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        rule_spans = defaultdict(list)
        candidates = []
        feature_vectors = []
        for row_index, text, generators in prefilter_texts(texts):
            for generator in generators:
                for start, end in generator.propose(text):
                    if generator.kind not in BASE_KINDS:
                        candidates.append((row_index, (generator.kind, start, end)))
                        feature_vectors.append(
                            bytes(features(generator, text, start, end))
                        )
                    elif generator.is_valid(text[start:end]):
                        rule_spans[row_index].append((generator.kind, start, end))

        model_spans = defaultdict(list)
        if candidates:
            scores = self.trees.score(
                np.frombuffer(b"".join(feature_vectors), np.uint8).reshape(
                    len(candidates), -1
                )
            )
            for (row_index, span), score in zip(candidates, scores):
                if score >= self.thresholds[span[0]]:
                    model_spans[row_index].append(span)
        spans_by_row = {
            row_index: _merge_spans(rule_spans[row_index], model_spans[row_index])
            for row_index in {*rule_spans, *model_spans}
        }
        return pa.array(
            [spans_by_row.get(row_index, []) for row_index in range(len(texts))],
            ARROW_SPANS_TYPE,
        )


def _merge_spans(rule_spans: list[Span], model_spans: list[Span]) -> list[Span]:
    """Keep all rule-based spans, then add model spans, longest first, unless they are already fully covered."""
    covered = np.zeros(max(end for _, _, end in [*rule_spans, *model_spans]), bool)
    selected = []
    for kind, start, end in [
        *rule_spans,
        *sorted(model_spans, key=lambda span: span[1] - span[2]),
    ]:
        if kind in BASE_KINDS or not covered[start:end].all():
            covered[start:end] = True
            selected.append((kind, start, end))
    return sorted(selected, key=lambda span: (span[1], _KINDS.index(span[0])))


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "kind": pa.string(),
            "features": pa.list_(pa.int32()),
            "right": "bool",
            "held_out": "bool",
        }
    )
    for batch in batches:
        rows = []
        for row_index, text, generators in prefilter_texts(batch["text"]):
            true_bounds = {
                (span["start"], span["end"])
                for span in batch["spans"][row_index].as_py() or []
            }
            is_held_out = batch["held_out"][row_index].as_py()
            rows += [
                (
                    generator.kind,
                    list(map(int, features(generator, text, *bounds))),
                    bounds in true_bounds,
                    is_held_out,
                )
                for generator in generators
                if generator.kind not in BASE_KINDS
                for bounds in generator.propose(text)
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
