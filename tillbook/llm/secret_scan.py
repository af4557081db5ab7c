"""Incremental secret scanning, with a cache so that no text is scanned twice by the same rule.

Each file version is content-addressed by the SHA-256 of its text, and each rule is versioned by a hash of its
definition. The cache records which rule versions have scanned which blobs and the match offsets, never the secrets
themselves. A run scans only uncached (blob, rule) pairs and joins the findings back to every path containing the blob.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bloom import BloomFilter, bloom_join
from tillbook.llm.rows import unpack_row
from tillbook.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, redact_spans
from tillbook.runtime import materialize
from tillbook.sources.files import Location

# In cached spans, `kind` holds the version of the rule that matched.
_SCAN_CACHE_SCHEMA = (
    f"blob_id binary, rule_versions array<string>, findings {SPANS_TYPE}"
)


@dataclass(frozen=True)
class SecretRule:
    """A regex valid in both ``re`` and RE2. A match counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return the spans of the leftmost non-overlapping matches that satisfy ``min_length``."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


_ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:-?[^-])*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "vendor_token",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("bearer", r"(?i:authorization: *bearer) +[\w.~+/=-]{12,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)


class BlobScanCache:
    """Cache of scan results in the Parquet directory ``path``, which is created on first use.

    The cache is append-only and each row is self-contained, so interrupted or repeated runs leave it consistent.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self._folder = Location(spark, path)
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per blob scan: ``blob_id``, the ``rule_versions`` that ran, and their ``findings``."""
        self._folder.create_folder()
        return self._folder.spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(
            self._folder.path
        )

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Scan ``versions_df`` and return every row with ``text`` dropped and ``blob_id`` and ``spans`` added.

        The remaining columns identify the file version, for example by path and commit. Spans are sorted by start
        offset, then by rule. Texts are never truncated, and null text is treated as the empty blob, which has no spans.
        Duplicate rows are preserved, empty input gives empty output, and existing ``blob_id`` or ``spans`` columns are
        overwritten.
        """
        paths_df = materialize(
            versions_df.withColumn("blob_id", _blob_id()).drop("text")
        )
        self._record_unseen(versions_df, paths_df)
        joined_df = bloom_join(paths_df, F.col("blob_id"), self._findings())
        return unpack_row(
            joined_df, spans=F.coalesce("partner.spans", F.array().cast(SPANS_TYPE))
        )

    def redact(self, versions_df: DataFrame) -> DataFrame:
        """Return ``versions_df`` with each secret in ``text`` replaced by a placeholder. Null text stays null."""
        self._record_unseen(
            versions_df, versions_df.select(_blob_id().alias("blob_id"))
        )
        joined_df = bloom_join(versions_df, _blob_id(), self._findings())
        return unpack_row(
            joined_df, text=redact_spans(F.col("row.text"), F.col("partner.spans"))
        )

    def _record_unseen(self, versions_df: DataFrame, paths_df: DataFrame) -> None:
        """Scan each blob once with the rules not yet applied to it, and append the results to the cache.

        New blobs with a single path are scanned map-side. Other blobs are shuffled only if they have pending rules,
        and are deduplicated within each task first.
        """
        all_rule_versions = F.lit(list(self._rules))
        occurrences_df = paths_df.select("blob_id").unionByName(
            self.entries().drop("findings"), allowMissingColumns=True
        )
        state_df = materialize(
            occurrences_df.groupBy("blob_id")
            .agg(
                F.count("*").alias("sightings"),
                F.bool_or(F.col("rule_versions").isNull()).alias("present"),
                F.flatten(F.collect_set("rule_versions")).alias("seen_by"),
            )
            .where("present")
        )
        seen_filter = BloomFilter(state_df.where(F.col("sightings") > 1), "blob_id")
        pending_df = state_df.select(
            "blob_id", F.array_except(all_rule_versions, "seen_by").alias("pending")
        )
        seen_pending_df = materialize(
            seen_filter.possible_hits(
                pending_df.where(F.size("pending") > 0), "blob_id"
            )
        )

        blobs_df = versions_df.select(
            _blob_id().alias("blob_id"), F.coalesce("text", F.lit("")).alias("text")
        )
        _, new_df = seen_filter.split(blobs_df, "blob_id")
        deduped_df = (
            BloomFilter(seen_pending_df, "blob_id")
            .possible_hits(blobs_df, "blob_id")
            .dropDuplicates(["blob_id"])
        )
        to_scan_df = new_df.withColumn("pending", all_rule_versions).unionByName(
            deduped_df.join(seen_pending_df, "blob_id")
        )
        to_scan_df.mapInArrow(
            partial(_scan_blobs, self._rules), _SCAN_CACHE_SCHEMA
        ).write.mode("append").parquet(self._folder.path)

    def _findings(self) -> DataFrame:
        """Return the spans matched by the current rules, with one row per blob that has matches."""
        findings_df = self.entries().select("blob_id", F.inline("findings"))
        ranked_df = findings_df.withColumn(
            "rule",
            F.array_position(F.lit(list(self._rules)), F.col("kind")).cast("int"),
        )
        kinds = F.lit([rule.kind for rule in self._rules.values()])
        spans = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
            lambda span: F.struct(
                F.element_at(kinds, span["rule"]), span["start"], span["end"]
            ),
        )
        by_blob = ranked_df.where(F.col("rule") > 0).groupBy(
            F.col("blob_id").alias("key")
        )
        return by_blob.agg(spans.cast(SPANS_TYPE).alias("spans"))


def _blob_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _scan_blobs(
    rules: dict[str, SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prefilter texts with one RE2 pass over all pending patterns, then extract spans from the few that match."""
    for batch in batches:
        rule_set_keys = pc.binary_join(
            batch["pending"].cast(pa.list_(pa.string())), "\n"
        )
        for key in rule_set_keys.unique().to_pylist():
            blobs, versions = batch.filter(pc.equal(rule_set_keys, key)), key.split(
                "\n"
            )
            combined_pattern = "|".join(
                f"(?:{rules[version].pattern})" for version in versions
            )
            findings = [[]] * len(blobs)
            for i in pc.indices_nonzero(
                pc.match_substring_regex(blobs["text"], combined_pattern)
            ).to_pylist():
                text = blobs["text"][i].as_py()
                findings[i] = [
                    (version, *span)
                    for version in versions
                    for span in rules[version].find(text)
                ]
            columns = [
                blobs["blob_id"],
                blobs["pending"],
                pa.array(findings, ARROW_SPANS_TYPE),
            ]
            yield pa.record_batch(
                columns, names=["blob_id", "rule_versions", "findings"]
            )
