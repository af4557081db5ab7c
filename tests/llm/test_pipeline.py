"""End-to-end tests for the corpus pipeline, and report tests on an empty corpus. The secret used here is fake."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    junk,
    prose,
    tokenize_words,
    write_documents,
)
from tillbook.llm import queries


def write_corpus(
    corpus_dir: Path, texts: list[str | None], quality_labels: list[int]
) -> str:
    write_documents(corpus_dir / "documents.parquet", texts)
    labels = {
        "doc_id": pa.array(range(len(quality_labels)), pa.int64()),
        "quality": pa.array(quality_labels, pa.int32()),
    }
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_texts = [prose(rng, rng.randrange(100, 300)) for _ in range(150)]
    text_with_secret = f"{prose(rng, 200)} password=madeUp123 {prose(rng, 20)}"
    unlabelled_texts = [
        junk(rng, 100),
        None,
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 1),
        text_with_secret,
    ]
    texts = [*clean_texts, *[junk(rng, 100) for _ in range(50)], *unlabelled_texts]
    chunks_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, texts, [1] * 150 + [0] * 50),
        str(tmp_path / "out"),
    )

    tables = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in tables
    )
    filtered, deduplicated, redacted, mixed = (
        table.to_pandas().sort_values("doc_id") for table in tables
    )
    assert list(filtered.doc_id) == [*range(150), 202, 203, 204]
    assert list(deduplicated.doc_id) == [*range(150), 204]
    assert list(redacted.text) == [
        *clean_texts,
        text_with_secret.replace("password=madeUp123", "[REDACTED]"),
    ]
    word_counts = [
        sum(len(tokenize_words(text)) for text in stage.text)
        for stage in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
    assert list(mixed.n_chars) == list(map(len, mixed.text))
    assert Counter(
        chunk.doc_id for chunk in chunks_df.where("start = 0").collect()
    ) == Counter(mixed.doc_id)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    chunks_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert chunks_df.collect() == [] and "sequence_id" in chunks_df.columns


@pytest.mark.parametrize(
    "report", [queries.secret_findings, queries.rule_verdicts, queries.shard_layout]
)
def test_reports_return_no_rows_for_empty_corpus(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path, [], [])).collect() == []
