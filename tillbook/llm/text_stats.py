"""Document-level text quality counts, and the ratios derived from them as model features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillbook.llm.text import (
    Ragged,
    dictionary_encode_lists,
    splitmix64,
    split_words,
    apply_text_udf,
    ngram_hashes,
)

REPEAT_WINDOW = 8
SHORT_WORD_MAX_CHARS = 3

# The byte values included in each count. Code points are counted by skipping UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNT_FIELDS = (
    *_BYTE_CLASSES,
    *(
        "n_words",
        "n_short_words",
        "n_distinct_words",
        "n_top_word",
        "n_echoes",
        "n_repeat_words",
    ),
    *("n_dup_lines", "line_chars", "dup_line_chars"),
)


def text_counts(text: Column | str = "text") -> Column:
    """Return a struct of ``COUNT_FIELDS``. All counts are 0 for a null or blank text.

    ``n_top_word`` is the frequency of the most common word, and ``n_echoes`` counts words equal to the previous word.
    ``n_repeat_words`` counts the words covered by any 8-gram that occurs more than once. Lines are split on line
    feeds and blank lines are ignored; ``n_dup_lines`` counts the lines that duplicate an earlier one.
    """
    return apply_text_udf(
        _compute_counts,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_FIELDS)}>",
        text,
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Convert the counts to ratios between 0 and 1. Additive smoothing avoids extreme values for very short texts."""
    chars = counts["word_chars"] + 50
    words = counts["n_words"] + 10
    return {
        "symbols": counts["n_symbols"] / chars,
        "punctuation": counts["n_punctuation"] / chars,
        "capitals": counts["n_capitals"] / chars,
        "digits": counts["n_digits"] / chars,
        "word_starts": words / chars,
        "short_words": (counts["n_short_words"] + 4) / words,
        "top_word": counts["n_top_word"] / words,
        "echoes": counts["n_echoes"] / words,
        "repeat_words": counts["n_repeat_words"] / words,
        "dup_lines": counts["dup_line_chars"] / (counts["line_chars"] + 500),
    }


def _compute_counts(texts: pa.Array) -> pa.Array:
    counts = _count_characters(texts) | _count_words(texts) | _count_lines(texts)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, text in enumerate(texts):
        histograms[row] = np.bincount(
            np.frombuffer(text.as_buffer(), np.uint8), minlength=256
        )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words, vocabulary = split_words(texts)
    doc_word_keys = words.owners() << 32 | words.values
    distinct_keys, frequencies = np.unique(doc_word_keys, return_counts=True)
    max_frequencies = np.zeros(len(words), np.int64)
    np.maximum.at(max_frequencies, distinct_keys >> 32, frequencies)
    return {
        "n_words": words.sizes(),
        "n_short_words": words.totals(
            (pc.utf8_length(vocabulary).to_numpy() <= SHORT_WORD_MAX_CHARS)[
                words.values
            ]
        ),
        "n_distinct_words": np.bincount(distinct_keys >> 32, minlength=len(words)),
        "n_top_word": max_frequencies,
        "n_echoes": words.totals(np.diff(doc_word_keys, prepend=-1) == 0),
        "n_repeat_words": _count_repeated_ngram_words(
            Ragged(
                splitmix64(doc_word_keys.astype(np.uint64) + np.uint64(1)),
                words.offsets,
            )
        ),
    }


def _count_repeated_ngram_words(word_hashes: Ragged) -> np.ndarray:
    """Count the words covered by repeated n-grams. Hashes are salted per text, so n-grams never match across texts."""
    ngrams = ngram_hashes(word_hashes, REPEAT_WINDOW)
    _, inverse, frequencies = np.unique(
        ngrams.values, return_inverse=True, return_counts=True
    )
    ngram_starts = np.arange(len(inverse)) + np.repeat(
        (word_hashes.offsets - ngrams.offsets)[:-1], ngrams.sizes()
    )
    repeated_starts = ngram_starts[frequencies[inverse] > 1]
    is_covered = np.zeros(len(word_hashes.values), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return word_hashes.totals(is_covered)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, dictionary = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(
        (pc.binary_length(pc.ascii_trim_whitespace(dictionary)).to_numpy() > 0)[
            lines.values
        ]
    )
    line_lengths = pc.utf8_length(dictionary).to_numpy()[lines.values]
    is_duplicate = np.ones(len(lines.values), bool)
    is_duplicate[
        np.unique(lines.owners() << 32 | lines.values, return_index=True)[1]
    ] = False
    return {
        "n_dup_lines": lines.totals(is_duplicate),
        "line_chars": lines.totals(line_lengths),
        "dup_line_chars": lines.totals(line_lengths * is_duplicate),
    }
