"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage consumes the output of the previous one. Stage outputs are checkpointed to Parquet and read back, so
losing an executor never requires recomputing more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import build_session
from tillbook.llm import mixing, packing
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.quality_classifier import drop_low_quality
from tillbook.llm.queries import EOS_TOKEN_ID, MIX_CONFIG, read_table, vocabulary_path
from tillbook.llm.secret_scan import BlobScanCache
from tillbook.runtime import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    _configure_small_arrow_batches(spark)
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles)."""
    _configure_small_arrow_batches(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens with a placeholder."""
    _configure_small_arrow_batches(spark)
    return _recompute_n_chars(
        BlobScanCache(spark, new_scratch_path(spark, "ledger")).redact(docs)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their original ID."""
    _configure_small_arrow_batches(spark)
    return _recompute_n_chars(mixing.mix(docs, **MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a sequence and an offset within it."""
    _configure_small_arrow_batches(spark)
    return packing.pack_chunks(
        packing.tokenize_and_chunk(docs, vocabulary_path(), EOS_TOKEN_ID)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing to ``output_dir`` (default: a scratch directory)."""
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{base_dir}/{stage_name}")
        docs = spark.read.parquet(f"{base_dir}/{stage_name}")
    return docs


def _configure_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB. The limit stays set for the rest of the session because stages run lazily.

    JVM buffers and idle Python workers retain memory in proportion to the largest batch they have processed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2**21)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
