"""Encode texts as token ids, using a tokenizer definition from the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tillbook.llm.text import Ragged, split_words

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 2**24
_WORDS_PER_CALL = 500
_PROBE_TEXT = " Two  words,\tit's 12 o'clock \r\n\nÉté <b> end. "


class TokenEncoder:
    """Encode texts without adding special tokens. Create one instance per task.

    Most words in a corpus are repeats. If the tokenizer discards whitespace, a text's ids are the concatenated ids of
    its words, so each distinct word is encoded once and cached. Any other tokenizer encodes the full texts.

    The cache uses flat arrays, because a worker never reclaims the memory used by millions of small objects. When it
    exceeds ``cache_bytes``, the newer half is evicted, since common words appear early. Eviction never changes the ids.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES) -> None:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = cache_bytes
        self._known = pa.array([], pa.string())
        self._known_ids = Ragged.of_binary([], ID_TYPE)
        self._by_word = self._ids(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if not self._by_word:
            encoded_texts = [
                np.array(self._ids(text), ID_TYPE).tobytes()
                for text in texts.to_pylist()
            ]
            return Ragged.of_binary(encoded_texts, ID_TYPE)
        words, vocabulary = split_words(texts)
        ids_per_word = self._encode_words(vocabulary.cast(pa.string())).take(
            words.values
        )
        return Ragged(ids_per_word.values, ids_per_word.offsets[words.offsets])

    @property
    def remembered_bytes(self) -> int:
        """The size in bytes of the cached words and their token ids."""
        return (
            self._known.nbytes
            + self._known_ids.values.nbytes
            + self._known_ids.offsets[1:].nbytes
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        # Build the hash table on the small side (the input words) and probe it with the large side (the cache).
        matches = pc.index_in(self._known, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(words.take(cache_misses))
        encoded = self._known_ids.take(cache_indices)
        while len(self._known) and self.remembered_bytes > self._memory_bytes:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids.first(
                half
            )
        return encoded

    def _learn(self, words: pa.Array) -> None:
        # Words never contain a line feed, so the added line feed token can delimit them.
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        joined_batches = (
            "\n".join([*batch.to_numpy(zero_copy_only=False), ""]) for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, joined_batches)), ID_TYPE)
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        ids_per_word = Ragged.of_sizes(
            ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        )
        if len(ids_per_word) != len(words):
            raise ValueError("The tokenizer puts line feeds inside words.")
        self._known, self._known_ids = pa.concat_arrays(
            [self._known, words]
        ), self._known_ids.followed_by(ids_per_word)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
