"""b-bit MinHash signatures (Li and König, 2010) and multi-index hashing keys (Norouzi et al., 2012)."""

from dataclasses import dataclass
from itertools import accumulate, combinations
from math import comb

import numpy as np

from tillbook.llm.text import Ragged, splitmix64

SYMBOL_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and signature parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. A signature has ``symbols`` symbols of ``bits`` bits each. A pair exactly at the threshold
    differs in more than ``max_distance`` symbols with probability at most ``miss_rate``; the false negative rate is
    far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    symbols: int = 128
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 < self.percent <= 100 and 1 <= self.bits <= 16
        ):
            raise ValueError(
                "Shingles need a word, the percentage must be from 1 to 100, and the bits from 1 to 16."
            )
        if self.symbols // self.chunks <= self.chunk_errors:
            raise ValueError(
                "At so low a similarity the chunks are too short for their errors. Allow fewer."
            )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance of a candidate pair, derived from the binomial tail."""
        p_match, n = self.percent / 100, self.symbols
        cdf = accumulate(
            comb(n, k) * (1 - p_match) ** k * p_match ** (n - k) for k in range(n)
        )
        return sum(1 - probability > self.miss_rate for probability in cdf)

    @property
    def chunks(self) -> int:
        """The minimum chunk count such that ``max_distance`` mismatches leave one with at most ``chunk_errors``."""
        return self.max_distance // (self.chunk_errors + 1) + 1

    def signatures(self, shingles: Ragged) -> np.ndarray:
        """Compute one signature row per set of shingle hashes. The signature of an empty set is meaningless."""
        non_empty = shingles.sizes() > 0
        starts = shingles.offsets[:-1][non_empty]
        hashes = shingles.values.astype(np.uint32)
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((len(shingles), self.symbols), np.uint64)
        for i, multiplier in enumerate(
            self._odd_numbers(self.symbols).astype(np.uint32)
        ):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        return (splitmix64(min_hashes) >> np.uint64(64 - self.bits)).astype(SYMBOL_TYPE)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of index keys per signature.

        By the pigeonhole principle, any two signatures within ``max_distance`` share a key. There is one key for each
        chunk and each combination of positions allowed to mismatch: a hash of the chunk's remaining symbols.
        """
        key_positions = [
            list(positions)
            for chunk in np.array_split(np.arange(self.symbols), self.chunks)
            for positions in combinations(chunk, len(chunk) - self.chunk_errors)
        ]
        symbol_hashes = splitmix64(signatures + self._odd_numbers(self.symbols))
        return np.stack(
            [symbol_hashes[:, positions].sum(axis=1) for positions in key_positions],
            axis=1,
        ).view(np.int64)

    def _odd_numbers(self, count: int) -> np.ndarray:
        return splitmix64(
            np.arange(1, count + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        ) | np.uint64(1)


def hamming_distances(signatures: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise Hamming distances between rows, counted in symbols."""
    batches = np.array_split(signatures, len(signatures) // 32 + 1)
    return np.concatenate(
        [
            (batch[:, None] != signatures).sum(axis=2, dtype=np.int16)
            for batch in batches
        ]
    )
