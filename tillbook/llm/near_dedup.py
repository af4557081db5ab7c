"""Near-duplicate detection: group documents that are transitively connected by similar shingle sets.

Documents with identical shingle sets are collapsed into one node before any comparison, so exact duplicates cost only
one row each, however many there are. The nodes are then clustered with the multi-index Hamming join.
"""

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bloom import BloomFilter
from tillbook.llm.hamming_join import BLOCK_SHINGLES, HammingJoin
from tillbook.llm.minhash import MinHash
from tillbook.llm.prefix_sums import get_shuffle_partitions
from tillbook.llm.rows import row_key
from tillbook.llm.text import shingle_sets, apply_text_udf
from tillbook.operators.relational import skew_safe_join
from tillbook.runtime import materialize


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` for each input row.

    ``component_id`` is the lowest ID in the document's group, and the document with that ID is marked ``kept``. Null
    IDs sort last. A text with fewer words than the shingle size yields a single shingle. Null or blank text has no
    shingles and forms its own group. Long texts are compared in full, duplicate rows get identical results, empty
    input gives empty output, and other columns are ignored.
    """
    texts = docs.select(row_key().alias("key"), "text")
    features = apply_text_udf(
        partial(_compute_minhash_features, minhash),
        "struct<set_id: binary, n_shingles: bigint, signature: binary>",
    )
    doc_features = materialize(
        texts.select("key", features.alias("summary")).select(
            "key", "key.doc_id", "summary.*"
        )
    )
    nodes = materialize(
        doc_features.where(F.col("n_shingles") > 0)
        .groupBy("set_id", "n_shingles", "signature")
        .agg(
            F.min("key").alias("key"),
            F.min("doc_id").alias("component_id"),
            F.count("*").alias("group_size"),
        )
        # Each node explodes into about a hundred index keys, so prevent AQE from coalescing these small partitions.
        .repartition(get_shuffle_partitions(docs.sparkSession), "set_id")
        .withColumn("node", F.monotonically_increasing_id())
    )

    group_cols = ["set_id", "component_id", "group_size"]
    node_components = materialize(
        HammingJoin(minhash, block_shingles)
        .components(nodes, texts)
        .select("component", *group_cols)
    )
    min_component_id = F.min("component_id").alias("component_id")
    groups = node_components.groupBy("component").agg(
        min_component_id, F.sum("group_size").alias("group_size")
    )
    groups_by_set = (
        skew_safe_join(
            node_components.select("set_id", "component"), groups, ["component"]
        )
        .select(group_cols)
        .unionByName(nodes.select(group_cols))
        .groupBy("set_id")
        .agg(min_component_id, F.max("group_size").alias("group_size"))
    )
    component_id = F.coalesce("component_id", "doc_id")
    return skew_safe_join(doc_features, groups_by_set, ["set_id"]).select(
        "doc_id",
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return the ``kept`` document of each group with all its columns, deduplicating repeated rows.

    Documents in singleton groups pass through without a shuffle.
    """
    duplicate_groups = materialize(
        group_near_duplicates(docs, minhash, block_shingles).where(
            F.col("group_size") > 1
        )
    )
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    possible_duplicates, unique_docs = BloomFilter(duplicate_groups, "key").split(
        keyed_docs, "key"
    )
    deduplicated = possible_duplicates.dropDuplicates(["key"]).join(
        duplicate_groups.where(~F.col("kept")).distinct(), "key", "left_anti"
    )
    return unique_docs.unionByName(deduplicated).select("row.*")


def _compute_minhash_features(minhash: MinHash, texts: pa.Array) -> pa.Array:
    shingles = shingle_sets(texts, minhash.shingle_words)
    columns = {
        "set_id": pa.array(map(xxhash.xxh3_128_digest, shingles), pa.binary()),
        "n_shingles": pa.array(shingles.sizes()),
        "signature": pa.array(
            (signature.tobytes() for signature in minhash.signatures(shingles)),
            pa.binary(),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
