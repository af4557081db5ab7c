"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of the ``k`` smallest hashes of a text's shingles, as non-negative 63-bit integers. The
smallest hashes of a union are among the smallest of its inputs, so merging is lossless. For a set with fewer than
``k`` shingles the sketch holds the full set and estimates are exact; otherwise the error is about ``1 / sqrt(k)``.
Sketches can be compared or merged only if they use the same ``k`` and shingle size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.text import Ragged, shingle_sets, apply_text_udf

SKETCH_SIZE = 128


def sketch(
    text: Column | str = "text", k: int = SKETCH_SIZE, shingle_size: int = 5
) -> Column:
    """Compute the bottom-k sketch of a full text, ignoring ASCII case.

    A text with fewer than ``shingle_size`` words forms a single shingle. A null or blank text returns an empty sketch.
    """

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, shingle_size)
        bottom_k = shingles.where(
            np.arange(len(shingles.values))
            - np.repeat(shingles.offsets[:-1], shingles.sizes())
            < k
        )
        return Ragged(
            (bottom_k.values >> np.uint64(1)).astype(np.int64), bottom_k.offsets
        ).as_lists()

    return apply_text_udf(compute_bottom_k, "array<bigint>", text)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    sketch_col: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge sketches grouped by ``key_cols``, such as chapters into a book or documents into a source.

    Each task keeps only its ``k`` smallest distinct hashes per key before the shuffle, so groups can be of any size.
    Chunks that overlap by one word less than the shingle size merge to exactly the sketch of the full text.
    """
    hashes = df.select(
        F.struct(*key_cols).alias("whole"), F.explode_outer(sketch_col).alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("whole").orderBy(F.col("hash").asc_nulls_last())
    )
    bottom_k = hashes.withColumn("place", rank).where(F.col("place") <= k)
    merged = bottom_k.groupBy("whole").agg(
        F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    return merged.select("whole.*", F.col("hashes").alias(sketch_col))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two empty sketches return 1.0."""
    sample = merge_sketches(left, right, k)
    return _hit_ratio(
        F.array_intersect(sample, F.array_intersect(left, right)), sample, F.lit(1.0)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``. An empty ``query`` returns 1.0.

    If the ``reference`` sketch is full, only hashes up to its maximum can be checked. The estimate is null if ``query``
    has no hashes in that range, which can happen when its text is much shorter.
    """
    sample = F.filter(
        query,
        lambda value: (F.size(reference) < k) | (value <= F.get(reference, k - 1)),
    )
    return _hit_ratio(
        F.array_intersect(sample, reference), sample, F.when(F.size(query) == 0, 1.0)
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
    return F.when(F.size(hashes) < k, F.size(hashes).cast("double")).otherwise(
        (k - 1) * 2.0**63 / F.get(hashes, k - 1)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _hit_ratio(hits: Column, sample: Column, default: Column) -> Column:
    return F.when(F.size(sample) == 0, default).otherwise(F.size(hits) / F.size(sample))
