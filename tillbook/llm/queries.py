"""Ready-made reports on a folder that holds ``documents.parquet`` and, for the learned filters, ``labels.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import mixing, packing
from tillbook.llm.minhash import MinHash
from tillbook.llm.near_dedup import group_near_duplicates
from tillbook.llm.quality_classifier import classify
from tillbook.llm.quality_rules import apply_rules
from tillbook.llm.resharding import ShardSet, row_size_bytes
from tillbook.llm.secret_scan import BASE_RULES, BlobScanCache
from tillbook.llm.spans import span_audit_columns
from tillbook.runtime import new_scratch_path

MIX_CONFIG = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 40


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Locate passwords, keys and tokens in each document. Without ``ledger_path``, the scan cache starts empty."""
    cache = BlobScanCache(spark, ledger_path or new_scratch_path(spark, "ledger"))
    findings_df = cache.scan(read_table(spark, data_dir).select("doc_id", "text"))
    return findings_df.select(
        "doc_id",
        *span_audit_columns(F.col("spans"), [rule.kind for rule in BASE_RULES]),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    groups_df = group_near_duplicates(
        read_table(spark, data_dir), MinHash(shingle_words=3, percent=85)
    )
    return groups_df.drop("key")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed training sequences, with a checksum in place of its token ids."""
    chunks_df = packing.tokenize_and_chunk(
        read_table(spark, data_dir), vocabulary_path(tokenizer_dir), EOS_TOKEN_ID
    )
    return packing.pack_chunks(
        chunks_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix 1.5 times the size of the corpus."""
    return mixing.allocate_word_budgets(
        read_table(spark, data_dir), **MIX_CONFIG
    ).select("doc_id", "size", "source_size", "target", "taken")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    results_df = apply_rules(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def shard_layout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reshard the table's files into ``NUM_SHARDS`` equal shards and read back each document's placement."""
    source_shards = ShardSet.adopt(spark, table_path(data_dir, "documents"))
    return (
        source_shards.reshard(NUM_SHARDS, target or new_scratch_path(spark, "shards"))
        .read()
        .select(
            "doc_id",
            row_size_bytes().alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.lit("bytes").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, using its source as the host and its language as the path."""
    return classify(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    ).drop("key")
