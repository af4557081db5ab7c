"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), and joins that use it to shuffle only candidate matches.

All bits for a key fall in one 256-bit block, so the filter is a DataFrame with one row per block: it is built with a
grouped ``bit_or`` and probed with a single broadcast join. The block count is capped. Exceeding the filter's capacity
only raises the false positive rate, which sends more rows to the exact join.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.runtime import materialize

BITS_PER_KEY = 16
MAX_BLOCKS = 2**19
_WORDS_PER_BLOCK = 4


class BloomFilter:
    """A Bloom filter over the ``key`` values in ``listed``, which is scanned twice. Each block takes 32 bytes."""

    def __init__(
        self, listed: DataFrame, key: Column | str, max_blocks: int = MAX_BLOCKS
    ) -> None:
        self.blocks = min(
            listed.count() * BITS_PER_KEY // (64 * _WORDS_PER_BLOCK) + 1, max_blocks
        )
        key_hash = F.col("hash")
        bits = F.struct(
            *[
                F.bit_or(_bit_mask(key_hash, word)).alias(f"w{word}")
                for word in range(_WORDS_PER_BLOCK)
            ]
        )
        by_block = listed.select(F.xxhash64(key).alias("hash")).groupBy(
            F.pmod(key_hash, self.blocks).alias("block")
        )
        self._table = materialize(by_block.agg(bits.alias("bits")))

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is definitely not."""
        key_hash = F.col("hash")
        probed = df.select(
            F.struct("*").alias("row"), F.xxhash64(key).alias("hash")
        ).join(
            F.broadcast(self._table),
            F.pmod(key_hash, self.blocks) == F.col("block"),
            "left",
        )
        word_matches = [
            F.col(f"bits.w{word}")
            .bitwiseAND(_bit_mask(key_hash, word))
            .eqNullSafe(_bit_mask(key_hash, word))
            for word in range(_WORDS_PER_BLOCK)
        ]
        might_contain = reduce(and_, word_matches)
        return probed.where(might_contain).select("row.*"), probed.where(
            ~might_contain
        ).select("row.*")

    def possible_hits(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self.split(df, key)[0]


def bloom_join(
    df: DataFrame,
    key: Column,
    listed: DataFrame,
    how: str = "left",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Run a left or inner join optimized for a low match rate, returning ``(row, partner)`` structs.

    ``listed`` must be unique on its ``key`` column. Rows rejected by the Bloom filter are never shuffled. The rest
    are joined to ``listed`` with an exact shuffle hash join, whose skewed partitions adaptive query execution can split.
    """
    listed = materialize(listed)
    candidates, unmatched = BloomFilter(listed, "key", max_blocks).split(
        df.select(F.struct("*").alias("row"), key.alias("key")), "key"
    )
    lookup = listed.select("key", F.struct("*").alias("partner"))
    joined = candidates.join(lookup.hint("shuffle_hash"), "key", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    ).drop("key")


def _bit_mask(key_hash: Column, word: int) -> Column:
    """Return the mask of the two bits that a key sets in one 64-bit word of its block."""
    positions = F.xxhash64(key_hash)
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(positions, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (12 * word, 12 * word + 6)
    )
    return first_bit.bitwiseOR(second_bit)
