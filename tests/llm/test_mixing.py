"""Tests for source mixing: targets match an iterative redistribution reference, and word budgets are met exactly."""

from collections import Counter
from random import Random

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    prose,
    tokenize_words,
)
from tillbook.llm.mixing import allocate_word_budgets, mix

SETTINGS = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)), [5, 2, 1] * len(sizes)
        )
    )
    capped = {}
    while True:
        rate = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        over_cap = {
            name: 2 * sizes[name]
            for name in sizes
            if name not in capped and rate * weights[name] > 2 * sizes[name]
        }
        if not over_cap:
            return {name: capped.get(name, rate * weights[name]) for name in sizes}
        capped |= over_cap


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    sources = rng.choices(
        ["Z", "a", "hot", "é", "😀", None], [1, 4, 12, 5, 3, 3], k=300
    )
    texts = [
        *[(prose(rng, rng.randrange(1, 80)), source) for source in sources],
        (None, "wordless"),
    ]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*texts, *[(text, "a") for text in EDGE_CASE_TEXTS]]
        )
    ]


def test_each_source_meets_target_with_at_most_one_truncated_document(spark, rows):
    sizes = Counter()
    allocated_words = Counter()
    truncated_docs = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    targets = reference_targets(sizes)
    allocations = sorted(
        allocate_word_budgets(documents(spark, rows), **SETTINGS).collect()
    )
    assert len(allocations) == len(rows)
    for row in allocations:
        assert (row.size, row.source_size) == (
            len(tokenize_words(row.text)),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        assert (
            abs(row.taken - row.size * row.target / max(row.source_size, 1)) <= row.size
        )
        allocated_words[row.source] += row.taken
        truncated_docs[row.source] += row.taken % max(row.size, 1) > 0
    assert (
        allocated_words == pytest.approx(targets, abs=0.5)
        and max(truncated_docs.values()) == 1
    )

    mixed_df = mix(documents(spark, reversed(rows)).repartition(5), **SETTINGS).cache()
    output_words = Counter()
    for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text"):
        assert rows[doc_id][1].startswith(text)
        output_words[doc_id] += len(tokenize_words(text))
    assert output_words == {row.doc_id: row.taken for row in allocations if row.taken}
    assert_input_columns_preserved(mixed_df)


def test_allocation_handles_weights_by_source_name_and_duplicate_rows(spark):
    docs = documents(
        spark, [*[(None, "a b c d", None)] * 3, (1, "e f g h", "unlisted")]
    )
    assert collect_sorted_rows(
        allocate_word_budgets(docs, {None: 1}, volume=0.375),
        "source",
        "target",
        "taken",
    ) == [
        *[(None, 6.0, 2)] * 3,
        ("unlisted", 0.0, 0),
    ]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        allocate_word_budgets(documents(spark, []), [1, -1])
