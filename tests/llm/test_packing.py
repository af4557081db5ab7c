"""Tests for sequence packing: lossless round trips of token IDs and packing efficiency."""

import os
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.samples import make_df
from tillbook.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    build_packing_patterns,
    solve_subset_sum,
    pack_chunks,
)
from tillbook.llm.queries import vocabulary_path
from tillbook.llm.tokens import CACHE_BYTES, TokenEncoder

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4)


def decode_token_ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory_bytes", [0, 1_000, CACHE_BYTES])
def test_encoder_matches_tokenizer_across_cache_sizes(name, memory_bytes):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = Random(1)
    encoder = TokenEncoder(tokenizer.to_str(), memory_bytes)
    edge_cases = [*EDGE_CASE_TEXTS[1:], "a<|endoftext|>b it 's it's   12,5"]
    batches = ([""], edge_cases, [prose(rng, 3_000), *edge_cases], edge_cases, [""])
    for texts, text_type in product(batches, (pa.string(), pa.large_string())):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, text_type))
        ] == expected
        assert encoder.remembered_bytes <= memory_bytes


@given(HISTOGRAMS, st.integers(0, 60))
@settings(deadline=None, database=None)
def test_subset_sum_minimizes_unused_capacity(counts, capacity):
    sums = {
        np.dot(quantities, list(counts))
        for quantities in product(*(range(count + 1) for count in counts.values()))
    }
    subset = solve_subset_sum(counts, capacity)
    assert subset <= Counter(counts)
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)


def test_packs_all_chunks_of_large_corpus_with_bounded_pattern_count():
    rng = Random(2)
    counts = {length: rng.randrange(10**12) // length for length in range(1, 513)}
    patterns = build_packing_patterns(counts, 512)
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(length * count for length, count in pattern.uses.items()) <= 512
        packed_counts.update(
            {length: count * pattern.repeats for length, count in pattern.uses.items()}
        )
    assert packed_counts == counts and len(patterns) <= 512 * 10
    assert 512 * sum(pattern.repeats for pattern in patterns) < 1.001 * np.dot(
        list(counts), list(counts.values())
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = Random(3), 128
    rows = list(
        enumerate(
            [*[prose(rng, rng.randrange(1, 150)) for _ in range(200)], *EDGE_CASE_TEXTS]
        )
    )
    rows += [*[(999, "the same row")] * 100, (None, "no id")]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), vocabulary_path(), 1, capacity),
        capacity,
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 7, capacity).collect()
    }

    actual, sequence_lengths = Counter(), Counter()
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        ids = decode_token_ids(sequences[chunk.sequence_id].ids)[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids] += 1
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
    assert actual == expected

    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= sequence_lengths.total() / capacity + 4
    )
    for sequence in sequences.values():
        padding = (
            0 if sequence.n_tokens.bit_count() == 1 else capacity - sequence.n_tokens
        )
        assert decode_token_ids(sequence.ids)[sequence.n_tokens :] == [7] * padding


def test_rejects_chunk_longer_than_sequence_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(
            make_df(
                spark,
                "doc_id bigint, start bigint, length bigint, doc_tokens bigint",
                [(1, 0, 9, 9)],
            ),
            8,
        )
