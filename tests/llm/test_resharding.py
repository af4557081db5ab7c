"""Tests for resharding: min-cost flow against brute force, and a round trip through the shard files."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    prose,
    write_documents,
)
from tillbook.llm.resharding import ShardSet, plan_transfers
from tillbook.llm.transport import min_cost_flow


def test_min_cost_flow_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        supply, demand, cost = *rng.multinomial(6, [1 / 3] * 3, 2), rng.integers(
            0, 9, (3, 3)
        )
        splits = [
            [row for row in product(range(7), repeat=3) if sum(row) == amount]
            for amount in supply
        ]
        feasible_flows = [
            flow
            for flow in map(np.array, product(*splits))
            if (flow.sum(axis=0) == demand).all()
        ]
        actual = min_cost_flow(supply, demand, cost)
        assert any((actual == flow).all() for flow in feasible_flows)
        assert (actual * cost).sum() == min(
            (flow * cost).sum() for flow in feasible_flows
        )


def test_plan_transfers_moves_only_surplus_at_minimum_cost():
    rack_aware_plan = plan_transfers(
        np.array([70, 50]),
        4,
        lambda source, target: 1 if source % 2 == target % 2 else 5,
    )
    assert rack_aware_plan.tolist() == [[30, 0, 30, 10], [0, 30, 0, 20]]
    assert plan_transfers(np.array([10, 50, 30]), [2, 1]).tolist() == [
        [10, 0],
        [20, 30],
        [30, 0],
    ]


def test_scaling_up_and_down_preserves_rows_and_rewrites_only_affected_files(
    spark, tmp_path
):
    rng = Random(2)
    source_dir = tmp_path / "old [1] folder"
    shard_texts = [
        [prose(rng, rng.randrange(30)) for _ in range(num_rows)]
        for num_rows in (900, 20, 0, 300)
    ]
    shard_texts[1] += EDGE_CASE_TEXTS[:-1]
    for file_index, texts in enumerate(shard_texts):
        write_documents(source_dir / f"{file_index}.parquet", texts)
    original = ShardSet.adopt(
        spark, str(source_dir).replace("[", r"\[").replace("]", r"\]")
    )
    original_rows = Counter(
        collect_sorted_rows(original.read(), "doc_id", "text", "shard")
    )
    assert original_rows.total() == sum(map(len, shard_texts))

    original.reshard(5, str(tmp_path / "grown"))
    scaled_up = ShardSet.load(spark, str(tmp_path / "grown"))
    resharded_rows = collect_sorted_rows(
        scaled_up.read(), "shard", "slot", "doc_id", "text"
    )
    target_size = original.sizes().sum() / 5
    tolerance = 400
    shard_sizes, row_counts = Counter(), Counter()
    for shard, slot, _, text in resharded_rows:
        assert slot == row_counts[shard]
        row_counts[shard] += 1
        shard_sizes[shard] += len((text or "").encode()) + 16
    assert (
        [shard_sizes[shard] for shard in range(5)]
        == scaled_up.sizes().tolist()
        == pytest.approx([target_size] * 5, abs=tolerance)
    )
    moved_rows = (
        Counter((doc_id, text, shard) for shard, _, doc_id, text in resharded_rows)
        - original_rows
    )
    moved_bytes = sum(len(text.encode()) + 16 for _, text, _ in moved_rows.elements())
    assert moved_bytes == pytest.approx(
        np.maximum(original.sizes() - target_size, 0).sum(), abs=tolerance
    )
    assert [
        file.uri.split("/")[-1] for file in set(original.files) & set(scaled_up.files)
    ] == ["1.parquet"]

    scaled_down = scaled_up.reshard([3, 1], str(tmp_path / "shrunk"))
    assert scaled_down.sizes().tolist() == pytest.approx(
        [3.75 * target_size, 1.25 * target_size], abs=tolerance
    )
    assert {file for file in scaled_up.files if file.shard < 2} <= set(
        scaled_down.files
    )
    assert Counter(
        collect_sorted_rows(scaled_down.read(), "doc_id", "text")
    ) == Counter(row[:2] for row in original_rows.elements())
    with pytest.raises(FileExistsError):
        original.reshard(2, str(tmp_path / "grown"))


def test_distributes_duplicate_rows_evenly_and_preserves_input_columns(spark, tmp_path):
    documents(spark, [(None, None)] * 30).coalesce(1).write.parquet(
        str(tmp_path / "old")
    )
    result = (
        ShardSet.adopt(spark, str(tmp_path / "old"))
        .reshard(3, str(tmp_path / "new"))
        .read()
    )
    assert collect_sorted_rows(result, "shard", "slot") == list(
        product(range(3), range(10))
    )
    assert_input_columns_preserved(result)
