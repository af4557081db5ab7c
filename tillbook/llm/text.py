"""Vectorized word tokenization and shingling on flat arrays. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to one slice of whole texts at a time, with nulls replaced by empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return F.arrow_udf(process_batch, result_type)(text)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes each, so that memory usage does not depend on Spark's batch size."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = (
        np.flatnonzero(np.diff((np.cumsum(lengths, dtype=np.int64) - lengths) // size))
        + 1
    )
    return map(slice, [0, *starts], [*starts, len(texts)])


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark keeps workers alive between tasks, and idle ones never release it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one list of numbers per text: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive lists, where list ``i`` has length ``sizes[i]``."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, buffers: list[bytes], dtype: np.dtype) -> "Ragged":
        """Deserialize each list from its raw bytes."""
        sizes = np.fromiter(map(len, buffers), np.int64, len(buffers)) // dtype.itemsize
        return cls.of_sizes(np.frombuffer(b"".join(buffers), dtype), sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-list sum of ``weights``, which holds one integer per value."""
        return np.diff(
            np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])[self.offsets]
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at ``indices``, in the given order."""
        sizes = self.sizes()[indices]
        shifts = np.repeat(self.offsets[indices] - (np.cumsum(sizes) - sizes), sizes)
        return Ragged.of_sizes(self.values[shifts + np.arange(len(shifts))], sizes)

    def first(self, count: int) -> "Ragged":
        """Return the first ``count`` lists."""
        return Ragged(self.values[: self.offsets[count]], self.offsets[: count + 1])

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate these lists with those of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each list to the values where ``mask`` is true."""
        return Ragged.of_sizes(self.values[mask], self.totals(mask))

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per text."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def dictionary_encode_lists(string_lists: pa.Array) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode lists of strings, returning the lists of indices and the dictionary."""
    encoded = string_lists.flatten().dictionary_encode()
    return (
        Ragged.of_sizes(
            encoded.indices.to_numpy(), string_lists.value_lengths().to_numpy()
        ),
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split each text into words, returning their vocabulary indices and the vocabulary."""
    word_ids, vocabulary = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    empty_id = vocabulary.index("").as_py()
    return (
        word_ids if empty_id < 0 else word_ids.where(word_ids.values != empty_id)
    ), vocabulary


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.if_else(
        pc.equal(trimmed, ""), 0, pc.ascii_split_whitespace(trimmed).value_lengths()
    ).cast(pa.int64())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` words, in text order. A shorter, non-empty text yields a single n-gram."""
    sizes = word_hashes.sizes()
    # Zero-pad each text so that n-grams never cross into the next one.
    positions = np.arange(len(word_hashes.values)) + word_hashes.owners() * (width - 1)
    n_windows = len(positions) + len(sizes) * (width - 1)
    padded = np.zeros(n_windows + width, np.uint64)
    padded[positions] = word_hashes.values
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += padded[shift : shift + n_windows]
    last_start = word_hashes.offsets[:-1] + np.maximum(sizes - width, 0)
    is_ngram_start = np.arange(len(positions)) <= np.repeat(last_start, sizes)
    return Ragged(splitmix64(combined[positions]), word_hashes.offsets).where(
        is_ngram_start
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing."""
    word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    shingles = ngram_hashes(Ragged(hashes[word_ids.values], word_ids.offsets), width)
    for text_shingles in shingles:
        text_shingles.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])
