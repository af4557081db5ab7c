"""Helpers for building small test corpora. All texts, including any names, numbers and secrets, are synthetic."""

import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "hash",
    "block",
    "bits",
    "partner",
    "range",
    "before",
    "origin",
    "index",
    "uri",
    "_hash",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two WORDS\n",
    "Été İstanbul ΣΊΣΥΦΟΣ 😀 no break here \x00 \x1c \x85 é ́x",
    "x" * 30_000,
)

_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ly ou".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(random: Random, words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    parts = []
    for _ in range(words):
        word = "".join(random.choices(_SYLLABLES, k=random.choice([1, 1, 2, 3, 4])))
        word = word.title() if not parts or "." in parts[-1] else word
        parts.append(word + random.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip()


def junk(random: Random, words: int) -> str:
    """Generate low-quality text with symbol noise, all caps, pipe separators or repeated words."""
    clean_words = prose(random, words).split()
    return random.choice(
        [
            " ".join(word + random.choice("#$%&*") * 3 for word in clean_words),
            "!! ".join(clean_words).upper(),
            " | ".join(clean_words),
            " ".join(word for word in clean_words for _ in range(5)),
        ]
    )


def replace_random_words(random: Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for index in random.sample(range(len(words)), num_replacements):
        words[index] = f"w{random.randrange(10**9)}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    words = tokenize_words((text or "").translate(_LOWER))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source[, lang]])`` rows and add the ``CONFLICTING_COLUMNS``."""
    docs = make_df(
        spark, "doc_id bigint, text string, source string, lang string", rows
    )
    return docs.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)


def assert_input_columns_preserved(result: DataFrame) -> None:
    assert result.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    ]


def write_documents(path: Path, texts: Sequence[str | None], first_id: int = 0) -> None:
    """Write documents to a single Parquet file, assigning them to three sources round-robin."""
    ids = range(first_id, first_id + len(texts))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en"] * len(ids), pa.string()),
        "source": pa.array(
            [("a", "b", None)[doc_id % 3] for doc_id in ids], pa.string()
        ),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
