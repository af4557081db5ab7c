"""Tests for word counts, shingling, the Bloom filter, prefix sums, sampling and threshold selection."""

from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import build_shingles, tokenize_words
from tests.samples import make_df
from tillbook.llm.bloom import BloomFilter
from tillbook.llm.prefix_sums import hash_bucket, with_prefix_sum
from tillbook.llm.text import count_words, shingle_sets, iter_slices
from tillbook.llm.training import find_best_thresholds, bounded_sample

TEXTS = st.lists(
    st.text("aAbéÉ😀 \t\n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=6
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashed_shingle_overlaps_and_word_counts_match_reference(texts, width):
    hashed = [
        set(hashes) for hashes in shingle_sets(pa.array(["skipped", *texts])[1:], width)
    ]
    reference = [build_shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]
    assert count_words(pa.array(texts)).to_pylist() == [
        len(tokenize_words(text)) for text in texts
    ]


def test_iter_slices_preserves_texts_and_order():
    texts = pa.array(["", "abc", "d" * 50, "", "ef", "ghij", "k"])
    batches = [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 5)]
    assert len(batches) > 2 and sum(batches, []) == texts.to_pylist()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hits_df, misses_df = BloomFilter(spark.range(2_000), "id").split(
        spark.range(50_000), "id"
    )
    assert misses_df.agg(F.min("id")).first()[0] >= 2_000
    assert 2_000 <= hits_df.count() < 2_000 + 0.005 * 48_000


def test_prefix_sum_spans_buckets_and_resets_per_group(spark):
    rng = Random(1)
    rows = sorted(
        (rng.choice("aaab"), rng.randrange(-(2**63), 2**63), rng.randrange(9))
        for _ in range(400)
    )
    amounts_df = make_df(spark, "name string, key bigint, amount bigint", rows)
    result = with_prefix_sum(
        amounts_df, "name", "key", F.col("amount"), hash_bucket(spark, "key")
    )
    expected = [
        list(accumulate((row[2] for row in rows if row[0] == name), initial=0))[:-1]
        for name in "ab"
    ]
    assert [
        prefix_sum
        for *_, prefix_sum in collect_sorted_rows(result, "name", "key", "before")
    ] == sum(expected, [])


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5_000, 1, n), 300) for n in (1, 7)
    )
    assert single_partition.num_rows == 300 and single_partition == multi_partition


def test_thresholds_separate_classes_and_reflect_false_negative_cost(spark):
    separable = [("apart", 0.2, False), ("apart", 0.8, True), ("one class", 1.0, True)]
    overlapping = [
        ("mixed", 0.0, False),
        ("mixed", 0.4, True),
        *[("mixed", 0.6, False)] * 2,
        ("mixed", 1.0, True),
    ]
    df = make_df(
        spark, "name string, score double, positive boolean", separable + overlapping
    )
    low_cost, high_cost = (
        find_best_thresholds(df, F.col("score"), F.col("positive"), F.col("name"), cost)
        for cost in (1, 3)
    )
    assert low_cost == pytest.approx({"apart": 0.5, "mixed": 0.8}, abs=0.01)
    assert high_cost == pytest.approx({"apart": 0.5, "mixed": 0.2}, abs=0.01)
