"""Helpers for text spans, each with a kind, a start offset and an exclusive end offset, measured in code points."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
PLACEHOLDER = "[REDACTED]"


def redact_spans(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping spans with one placeholder. ``spans`` must be sorted by start offset."""

    def redact_text(original: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [original[cursor : span["start"]], placeholder]
            cursor = max(cursor, span["end"])
        return "".join([*parts, original[cursor:]])

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                original and redact_text(original, text_spans)
                for original, text_spans in pairs
            ],
            pa.string(),
        )

    # Most texts have no spans; pass null to the UDF for those so they never leave the JVM.
    return F.coalesce(redact_batch(F.when(F.size(spans) > 0, text), spans), text)


def span_audit_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build flat audit columns: ``n_<kind>`` and ``base_sha256`` for the base kinds, and all ``spans`` as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(serialize(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
