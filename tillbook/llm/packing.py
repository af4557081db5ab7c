"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

A document is split only if it is longer than a sequence. Chunks of equal length are interchangeable, so bin packing
is solved on the length histogram, whose size is bounded by the sequence capacity rather than the corpus size. Each
chunk is then assigned a slot in the solution based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.prefix_sums import hash_bucket, with_prefix_sum
from tillbook.llm.rows import unpack_row
from tillbook.llm.text import Ragged, release_memory, iter_slices
from tillbook.llm.tokens import ID_TYPE, TokenEncoder
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.runtime import new_scratch_path

SEQUENCE_LENGTH = 2048
_PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "ids")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "uses",
    "repeats",
    "first_sequence",
    "first_offset",
)


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout: the chunk count per length (``uses``) and how many sequences follow it (``repeats``)."""

    uses: Mapping[int, int]
    repeats: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Each chunk has ``doc_id``, its ``start`` and ``length`` within the document, ``doc_tokens``, and ``ids`` encoded as
    little-endian uint32. Null or blank text yields only the EOS token, and duplicate rows are chunked separately. Text
    is never truncated, null document IDs are preserved, and other columns are ignored. The tokenizer file is broadcast
    to the executors.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TokenEncoder(tokenizer_broadcast.value)
            for row_slice in iter_slices(batch["text"]):
                yield _pieces(
                    batch["doc_id"][row_slice],
                    encoder.encode(batch["text"][row_slice]),
                    eos_id,
                    capacity,
                )
        del encoder
        release_memory()

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` within that sequence. Both are zero-based and contiguous.

    Chunks of the same length are assigned in hash order, so that a sequence mixes unrelated documents. The chunks,
    including any extra columns, are written to the shared scratch directory and shuffled once. Empty input gives
    empty output.
    """
    spark = chunks.sparkSession
    staging_path = new_scratch_path(spark, "pieces")
    chunks.write.parquet(staging_path, compression="zstd")
    staged_chunks = spark.read.schema(chunks.schema).parquet(staging_path)

    length = F.col("length")
    length_counts = dict(
        staged_chunks.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in length_counts:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    slots = spark.createDataFrame(
        _build_slot_table(build_packing_patterns(length_counts, capacity))
    )

    sort_key = F.xxhash64(F.lit(seed), "doc_id", "start", "doc_tokens")
    keyed = staged_chunks.select(
        F.struct("*").alias("row"), length, sort_key.alias("key")
    )
    ranked = with_prefix_sum(
        keyed, "length", "key", F.lit(1), hash_bucket(spark, "key")
    )
    slot_index = F.col("before") - F.col("first_rank")
    per_sequence = F.col("uses")
    assigned = broadcast_join_if_small(ranked, slots, ["length"], "inner").where(
        (slot_index >= 0) & (slot_index < per_sequence * F.col("repeats"))
    )
    return unpack_row(
        assigned,
        sequence_id=F.col("first_sequence")
        + F.call_function("div", slot_index, per_sequence),
        offset=F.col("first_offset") + slot_index % per_sequence * length,
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids``, and the ``doc_ids`` and ``offsets`` of its chunks.

    Token IDs are padded to ``capacity`` unless the token count is a power of two, which already batches well.
    """
    chunks = F.col("pieces")
    n_tokens = F.col("n_tokens")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    token_ids = F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        n_tokens,
        F.rpad(
            token_ids,
            padded_bytes.cast("int"),
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def build_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Cover a length histogram with patterns, each filling around the longest remaining chunk with minimum slack.

    Each pattern is repeated as often as the counts allow. That leaves one of its lengths with fewer chunks than fit in
    a sequence and at most half its previous count, so the number of patterns is bounded by the capacity alone.
    """
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        pattern_counts = Counter({longest: 1}) + solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        repeats = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        patterns.append(PackingPattern(pattern_counts, repeats))
        for length, count in pattern_counts.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
    return patterns


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk counts per length with the largest total up to ``capacity``, preferring lengths listed first.

    Solves bounded subset sum with a bitset: bit ``s`` of ``reachable`` is set if some selection sums to ``s``. The
    chunks of each length are added in groups of 1, 2, 4 and so on (binary splitting), which can represent any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        available = min(count, capacity // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            available = available - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _pieces(
    doc_ids: pa.Array, encoded: Ragged, eos_id: int, capacity: int
) -> pa.RecordBatch:
    token_ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
    doc_tokens = encoded.sizes() + 1
    num_chunks = -(-doc_tokens // capacity)
    doc_index = np.repeat(np.arange(len(encoded)), num_chunks)
    start = (
        np.arange(len(doc_index)) - (np.cumsum(num_chunks) - num_chunks)[doc_index]
    ) * capacity
    length = np.minimum(doc_tokens[doc_index] - start, capacity)
    columns = [
        doc_ids.take(doc_index),
        start,
        length,
        doc_tokens[doc_index],
        Ragged.of_sizes(token_ids, length).as_binary(),
    ]
    return pa.record_batch(columns, names=_PIECE_COLUMNS)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with the rank range it covers and its first sequence ID and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.uses.items():
            rows.append(
                (length, next_rank[length], count, pattern.repeats, sequence_id, offset)
            )
            next_rank[length] += count * pattern.repeats
            offset += count * length
        sequence_id += pattern.repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
