"""Multi-index Hamming self-join of MinHash signatures, producing a spanning forest of the verified matches.

Signatures within the distance threshold share an index key, so only nodes in the same bucket need to be compared.
Comparisons run in tiles of one or two bounded-size blocks. Each tile computes Hamming distances, verifies candidate
pairs against their full shingle sets, and emits only connectivity. The pair list is never materialized, regardless of
bucket size.

1. Local pass: every node with a shared key is assigned to a neighbourhood, identified by the lowest node ID in its
   buckets. Each block of a neighbourhood is a tile. If there are several blocks, the most central nodes (anchors) are
   replicated to all of them, so that many variants of one text get the same label at linear cost, even if each is
   similar only to the original.
2. Exact pass: wherever a bucket still holds nodes that have been neither compared nor connected, their blocks form a
   tile. Tiles are filtered on signatures first, and shingle sets are joined only for nodes in a candidate pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.bloom import BloomFilter, bloom_join
from tillbook.llm.minhash import SYMBOL_TYPE, MinHash, hamming_distances
from tillbook.llm.text import Ragged, shingle_sets, apply_text_udf
from tillbook.operators.components import connected_components
from tillbook.operators.relational import skew_safe_join
from tillbook.runtime import materialize

BLOCK_SHINGLES = 2**19
# Fixed overhead added to each node's shingle count, which bounds the number of short texts in a block.
NODE_WEIGHT = 2**10
_NUM_ANCHORS = 8
_LABEL_UPPER_BOUND = 2**62
_MIXED_SENTINEL = -(2**63)


@dataclass(frozen=True)
class HammingJoin:
    """Finds connected components of near-duplicates. ``block_shingles`` affects task size, never the result."""

    minhash: MinHash
    block_shingles: int = BLOCK_SHINGLES

    def components(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the rows of ``nodes`` that share an index key with another row, adding their ``component``.

        ``nodes`` must be materialized and have a unique non-negative ``node``, a ``signature``, ``n_shingles`` and
        the join ``key`` used to look up its ``text`` in ``texts``.
        """
        buckets = self._shared_buckets(nodes)
        assignments = buckets.groupBy("node").agg(
            F.min("leader").alias("neighbourhood"), F.sum("members").alias("company")
        )
        blocked_nodes = materialize(
            self._in_blocks(assignments.join(nodes, "node"), F.col("neighbourhood"))
        )
        node_shingles = self._shingle_sets(blocked_nodes, texts)

        local_edges = materialize(
            self._confirm(_build_local_tiles(blocked_nodes), node_shingles)
        )
        labelled_nodes = materialize(
            self._in_blocks(
                _with_component_labels(blocked_nodes, local_edges), F.col("party")
            )
        )
        remaining_edges = self._confirm(
            self._screen(_build_unresolved_tiles(buckets, labelled_nodes)),
            node_shingles,
        )

        edges = (
            local_edges.where("anchor")
            .unionByName(remaining_edges)
            .where(F.col("label") != F.col("root"))
        )
        label_components = connected_components(
            edges.select(F.col("label").alias("left"), F.col("root").alias("right"))
        )
        joined = skew_safe_join(
            labelled_nodes,
            label_components.withColumnRenamed("node", "label"),
            ["label"],
        )
        return joined.select(
            *nodes.columns, F.coalesce("component", "label").alias("component")
        )

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return ``(bucket, node)`` for each shared key, with its lowest node (``leader``) and size (``members``)."""

        @F.arrow_udf("array<bigint>")
        def compute_index_keys(signatures: pa.Array) -> pa.Array:
            key_matrix = self.minhash.keys(self._symbols(signatures))
            return Ragged.of_sizes(
                key_matrix.ravel(), np.full(len(key_matrix), key_matrix.shape[1])
            ).as_lists()

        index_entries = nodes.select(
            "node", F.explode(compute_index_keys("signature")).alias("key")
        )
        bucket_stats = index_entries.groupBy("key").agg(
            F.min("node").alias("leader"), F.count("*").alias("members")
        )
        shared_entries = bloom_join(
            index_entries,
            F.col("key"),
            bucket_stats.where(F.col("members") > 1),
            "inner",
        )
        return materialize(
            shared_entries.select("row.node", "partner.*").withColumnRenamed(
                "key", "bucket"
            )
        )

    def _in_blocks(self, nodes: DataFrame, group_key: Column) -> DataFrame:
        """Hash-partition each group into as many ``blocks`` as its weight requires, and add each node's ``block``."""
        grouped = materialize(nodes.drop("blocks").withColumn("group", group_key))
        num_blocks = F.ceil(
            F.sum(F.col("n_shingles") + NODE_WEIGHT) / self.block_shingles
        )
        with_block_counts = skew_safe_join(
            grouped, grouped.groupBy("group").agg(num_blocks.alias("blocks")), ["group"]
        )
        return with_block_counts.withColumn(
            "block", F.xxhash64("group", F.pmod(F.xxhash64("node"), F.col("blocks")))
        )

    def _shingle_sets(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute full shingle sets for ``nodes`` only, using a Bloom filter to avoid shuffling the other texts."""
        node_texts = (
            BloomFilter(nodes, "key")
            .possible_hits(texts, "key")
            .dropDuplicates(["key"])
            .join(nodes, "key")
        )
        shingles = apply_text_udf(
            lambda batch: shingle_sets(batch, self.minhash.shingle_words).as_binary(),
            "binary",
        )
        return materialize(
            node_texts.select("node", "signature", shingles.alias("shingles"))
        )

    def _screen(self, tiles: DataFrame) -> DataFrame:
        """Filter each tile to the nodes that are in at least one candidate pair within the distance threshold."""

        def filter_tile(tile: pa.Table) -> pa.Table:
            return tile.drop_columns("signature").filter(
                self._close_pairs(tile).any(axis=1)
            )

        return tiles.groupBy("tile").applyInArrow(
            filter_tile, tiles.drop("signature").schema
        )

    def _confirm(self, tiles: DataFrame, node_shingles: DataFrame) -> DataFrame:
        """Verify candidate pairs and map each ``label`` in each tile to the ``root`` of its component in that tile.

        The root is the component's lowest anchor, or its lowest label if it has no anchor.
        """

        def verify_tile(tile: pa.Table) -> pa.Table:
            shingles = Ragged.of_binary(
                tile["shingles"].to_pylist(), np.dtype(np.uint64)
            )
            anchors_first = (
                tile["label"].to_numpy()
                - _LABEL_UPPER_BOUND * tile["anchor"].to_numpy()
            )
            roots = (
                _union_similar_pairs(
                    shingles,
                    self._close_pairs(tile),
                    anchors_first,
                    self.minhash.percent,
                )
                % _LABEL_UPPER_BOUND
            )
            edges = tile.select(["label", "anchor"]).append_column(
                "root", pa.array(roots)
            )
            return edges.group_by(edges.column_names, use_threads=False).aggregate([])

        return (
            tiles.join(node_shingles, "node")
            .groupBy("tile")
            .applyInArrow(verify_tile, "label long, anchor boolean, root long")
        )

    def _close_pairs(self, tile: pa.Table) -> np.ndarray:
        """Return a boolean matrix of the pairs this tile must compare that are within the distance threshold."""
        circles = tile["circle"].to_numpy()
        blocks = tile["block"].to_numpy()
        is_cross_block = blocks[:, None] != blocks
        should_compare = (circles[:, None] != circles) & (
            is_cross_block | ~is_cross_block.any()
        )
        return should_compare & (
            hamming_distances(self._symbols(tile["signature"]))
            <= self.minhash.max_distance
        )

    def _symbols(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), SYMBOL_TYPE).reshape(
            -1, self.minhash.symbols
        )


def _build_local_tiles(blocked_nodes: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the anchors of a multi-block neighbourhood to all of its blocks.

    Anchors are the nodes with the highest ``company``, the total size of the buckets that a node is in.
    """
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("company"), "node")
    )
    anchors = (
        blocked_nodes.where(F.col("blocks") > 1)
        .withColumn("place", rank)
        .where(F.col("place") <= _NUM_ANCHORS)
    )
    anchor_replicas = anchors.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "node",
        F.xxhash64("group", "number").alias("block"),
        F.lit(True).alias("anchor"),
    )
    non_anchors = blocked_nodes.join(anchors, "node", "left_anti").select(
        "node", "block", F.lit(False).alias("anchor")
    )
    tile_nodes = non_anchors.unionByName(anchor_replicas)
    return tile_nodes.withColumns(
        {"tile": F.col("block"), "label": F.col("node"), "circle": F.col("node")}
    )


def _with_component_labels(
    blocked_nodes: DataFrame, local_edges: DataFrame
) -> DataFrame:
    """Add the ``label``, ``circle`` and ``party`` columns from the results of the local pass.

    Nodes with the same ``label`` are connected. Nodes with the same ``circle`` need no further comparison: they share
    a label, or their neighbourhood fit in a single tile. ``party`` is the grouping key for the next block assignment:
    either all nodes connected to an anchor, or the remainder of a neighbourhood. Neighbourhoods are encoded as
    negative numbers so that they cannot collide with labels.
    """
    node_roots = local_edges.groupBy(F.col("label").alias("node")).agg(
        F.min("root").alias("root")
    )
    anchor_roots = (
        local_edges.where("anchor")
        .groupBy("label")
        .agg(F.min("root").alias("lowest_anchor"))
    )
    joined = skew_safe_join(
        blocked_nodes.join(node_roots, "node"),
        anchor_roots.withColumnRenamed("label", "root"),
        ["root"],
    )
    label = F.coalesce("lowest_anchor", "root")
    neighbourhood_id = -F.col("neighbourhood") - 1
    return joined.withColumns(
        {
            "label": label,
            "circle": F.when(F.col("blocks") == 1, neighbourhood_id).otherwise(label),
            "party": F.coalesce("lowest_anchor", neighbourhood_id),
        }
    )


def _build_unresolved_tiles(buckets: DataFrame, labelled_nodes: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in which nodes with different ``circle`` values share a bucket.

    A cell holds the nodes of one bucket within one block. Cells are joined to the bucket's other circles first and
    only then to their blocks, so the many cells of one large circle are never paired with each other.
    """
    cell_circle = F.when(F.min("circle") == F.max("circle"), F.min("circle")).otherwise(
        _MIXED_SENTINEL
    )
    cells = materialize(
        buckets.join(labelled_nodes, "node")
        .groupBy("bucket", "block")
        .agg(
            cell_circle.alias("circle"),
            F.sort_array(F.collect_list("node")).alias("nodes"),
        )
    )
    other_cells = cells.select(
        "bucket",
        F.col("circle").alias("other_circle"),
        F.col("block").alias("other_block"),
    )
    unresolved_cells = skew_safe_join(
        cells, other_cells.drop("other_block").distinct(), ["bucket"], "inner"
    ).where(
        (F.col("circle") != F.col("other_circle"))
        | (F.col("circle") == _MIXED_SENTINEL)
    )
    block_pairs = (
        unresolved_cells.join(other_cells, ["bucket", "other_circle"])
        .groupBy("block", "other_block")
        .agg(F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"))
    )
    tile_id = F.xxhash64(
        F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    tile_nodes = block_pairs.select(
        tile_id.alias("tile"),
        F.explode("nodes").alias("node"),
        F.lit(False).alias("anchor"),
    )
    return tile_nodes.join(
        labelled_nodes.select("node", "label", "circle", "block", "signature"), "node"
    )


def _union_similar_pairs(
    shingles: Ragged, is_close: np.ndarray, labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Union the labels of candidate pairs that meet the Jaccard threshold, skipping already connected pairs."""
    _, shingle_ids, shingle_counts = np.unique(
        shingles.values, return_inverse=True, return_counts=True
    )
    shared_shingles = Ragged(shingle_ids, shingles.offsets).where(
        shingle_counts[shingle_ids] > 1
    )
    min_overlap = -(
        -threshold_pct
        * np.add.outer(shingles.sizes(), shingles.sizes())
        // (100 + threshold_pct)
    )
    is_candidate = np.triu(
        is_close
        & (
            np.minimum.outer(shared_shingles.sizes(), shared_shingles.sizes())
            >= min_overlap
        )
    )

    roots = labels.copy()
    shingle_mask = np.zeros(len(shingle_counts), bool)
    for node, node_shingles in enumerate(shared_shingles):
        candidates = np.flatnonzero(is_candidate[node] & (roots != roots[node]))
        if len(candidates):
            candidate_shingles = shared_shingles.take(candidates)
            shingle_mask[node_shingles] = True
            matches = candidates[
                candidate_shingles.totals(shingle_mask[candidate_shingles.values])
                >= min_overlap[node, candidates]
            ]
            shingle_mask[node_shingles] = False
            roots_to_merge = np.append(roots[matches], roots[node])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots
