"""Tests for near-duplicate detection, validated against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    replace_random_words,
    prose,
    build_shingles,
)
from tests.metering import metered
from tillbook.llm.minhash import MinHash, hamming_distances
from tillbook.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tillbook.llm.text import shingle_sets


def reference_components(texts: list[str | None], minhash: MinHash) -> list[tuple]:
    sets = [build_shingles(text, minhash.shingle_words) for text in texts]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= minhash.percent * len(
            sets[i] | sets[j]
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Build a shuffled corpus of hard cases for near-duplicate detection.

    It includes a large cluster near the similarity threshold, a long transitive chain, texts with a shared passage,
    many exact duplicates, and pairs just above and below 85% similarity.
    """
    rng = Random(1)
    base_text = prose(rng, 150)
    passage = prose(rng, 120)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    unique_words = [f"n{i}" for i in range(102)]
    texts = [
        *[
            replace_random_words(rng, base_text, rng.randrange(1, 7))
            for _ in range(120)
        ],
        *[f"{passage} {prose(rng, rng.randrange(3, 60))}" for _ in range(40)],
        *[prose(rng, rng.randrange(1, 200)) for _ in range(40)],
        *[prose(Random(2), 30)] * 120,
        *chain,
        *[
            " ".join(words)
            for words in (unique_words, unique_words[:87], unique_words[16:])
        ],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("minhash", "block_shingles"), [(MinHash(3, 85), 9_000), (MinHash(), 2**19)]
)
def test_groups_match_all_pairs_reference_across_block_sizes(
    spark, minhash, block_shingles
):
    texts = make_near_duplicate_texts()
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)), minhash, block_shingles
    )
    assert collect_sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_components(texts, minhash)


def test_shuffle_scales_linearly_when_variants_match_only_the_original(spark, tmp_path):
    def count_shuffled_rows(num_variants: int) -> int:
        rng = Random(num_variants)
        original = " ".join(f"n{i}" for i in range(160))
        texts = [
            *[replace_random_words(rng, original, 4) for _ in range(num_variants)],
            original,
        ]
        with metered(spark, tmp_path / str(num_variants)) as tasks:
            groups_df = group_near_duplicates(
                documents(spark, enumerate(texts)),
                MinHash(3, 85),
                block_shingles=20_000,
            )
            assert set(collect_sorted_rows(groups_df, "component_id")) == {(0,)}
        return sum(task.rows_sent for task in tasks)

    assert count_shuffled_rows(1_500) <= 5 * count_shuffled_rows(300)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rng = Random(3)
    long_text = prose(rng, 250_000)
    short_text = prose(rng, 50)
    rows = [
        (5, long_text),
        (2, replace_random_words(rng, long_text, 9)),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (None, "alone"),
        (8, None),
    ]
    docs = documents(spark, [*rows, (9, None)])
    result = drop_near_duplicates(docs).cache()
    assert collect_sorted_rows(result, "doc_id") == [(None,), (2,), (7,), (8,), (9,)]
    assert result.columns == docs.columns
    assert_input_columns_preserved(result)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_max_distance_share_an_lsh_key(chunk_errors):
    minhash = MinHash(chunk_errors=chunk_errors)
    rng = np.random.default_rng(4)
    chunks = np.array_split(np.arange(minhash.symbols), minhash.chunks)
    spread_positions = [
        chunk[offset] for offset in range(chunk_errors + 1) for chunk in chunks
    ]
    patterns = [
        spread_positions,
        *(rng.permutation(minhash.symbols) for _ in range(200)),
    ]
    signatures = np.zeros((len(patterns) + 2, minhash.symbols), np.uint16)
    signatures[1, spread_positions] = 1
    for row, positions in enumerate(patterns, 2):
        signatures[row, positions[: minhash.max_distance]] = 1
    original_keys, distant_keys, *neighbor_keys = minhash.keys(signatures)
    assert all((keys == original_keys).any() for keys in neighbor_keys)
    assert not (distant_keys == original_keys).any()


def test_signature_mismatch_rate_matches_jaccard_distance():
    minhash, rng, z_scores = MinHash(3), Random(5), []
    for _ in range(300):
        texts = [text := prose(rng, 200), replace_random_words(rng, text, 7)]
        set_a, set_b = (build_shingles(text, 3) for text in texts)
        mismatch_prob = 1 - len(set_a & set_b) / len(set_a | set_b)
        distance = hamming_distances(
            minhash.signatures(shingle_sets(pa.array(texts), 3))
        )[0, 1]
        z_scores.append(
            (distance - minhash.symbols * mismatch_prob)
            / np.sqrt(minhash.symbols * mismatch_prob * (1 - mismatch_prob))
        )
    assert abs(np.mean(z_scores)) < 0.2 and 0.85 < np.std(z_scores) < 1.15


def test_rejects_config_with_signature_too_short_for_lsh_keys():
    with pytest.raises(ValueError, match="too short"):
        MinHash(percent=1)
