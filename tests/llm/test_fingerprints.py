"""Tests for bottom-k sketches, validated against exact shingle sets."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    build_shingles,
)
from tests.samples import make_df
from tillbook.llm.fingerprints import (
    SKETCH_SIZE,
    sketch_to_hex,
    estimate_containment,
    estimate_distinct_shingles,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
)


def test_estimates_are_exact_for_small_sets_and_within_tolerance_for_large_sets(spark):
    rng = Random(1)
    texts = [prose(rng, num_words) for num_words in (6, 40, 60, 500, 3_000, 20_000)]
    pairs = [
        (text, replace_random_words(rng, text, len(text.split()) // 15))
        for text in texts
    ]
    pairs += [(text[: len(text) // 2], text) for text in texts] + [
        (a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS
    ]
    sketch_a = F.col("first")
    sketch_b = F.col("second")
    sketches_df = make_df(spark, "a string, b string", pairs).withColumns(
        {"first": sketch("a"), "second": sketch("b")}
    )
    estimates = [
        estimate_jaccard(sketch_a, sketch_b),
        estimate_containment(sketch_a, sketch_b),
        estimate_distinct_shingles(sketch_a),
        sketch_to_hex(sketch_a),
    ]
    for a, b, jaccard, containment, distinct_count, sketch_hex in sketches_df.select(
        "a", "b", *estimates
    ).collect():
        set_a = build_shingles(a, 5)
        set_b = build_shingles(b, 5)
        error = 0 if len(set_a | set_b) < SKETCH_SIZE else SKETCH_SIZE**-0.5
        assert jaccard == pytest.approx(
            len(set_a & set_b) / len(set_a | set_b) if set_a | set_b else 1,
            abs=1.5 * error,
        )
        assert containment == pytest.approx(
            len(set_a & set_b) / len(set_a) if set_a else 1, abs=1.5 * error
        )
        assert distinct_count == pytest.approx(len(set_a), rel=3 * error)
        assert len(bytes.fromhex(sketch_hex)) == 8 * min(len(set_a), SKETCH_SIZE)


def test_merged_sketches_of_overlapping_chunks_equal_full_document_sketch(spark):
    words = prose(Random(2), 2_004).split()
    chunks = [
        ("book", " ".join(words[start : start + 104])) for start in range(0, 2_000, 100)
    ]
    rows = [*chunks, *chunks, (None, " ".join(words)), ("book", None), ("blank", "")]
    sketches_df = make_df(spark, "hash string, text string", rows).withColumn(
        "sketch", sketch()
    )
    merged = dict(
        collect_sorted_rows(
            merge_sketches_by_key(sketches_df, ["hash"]), "hash", "sketch"
        )
    )
    assert (
        merged["book"] == merged[None]
        and len(merged["book"]) == SKETCH_SIZE
        and merged["blank"] == []
    )


def test_merge_sketches_returns_no_rows_for_empty_input(spark):
    assert (
        merge_sketches_by_key(
            make_df(spark, "id int, text string", []).withColumn("sketch", sketch()),
            ["id"],
        ).count()
        == 0
    )
