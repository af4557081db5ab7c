"""Tests for secret scanning and the scan cache. All secrets are fake."""

import hashlib
import re
from random import Random

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    write_documents,
)
from tests.samples import make_df
from tillbook.llm.queries import secret_findings
from tillbook.llm.secret_scan import BASE_RULES, RULES, BlobScanCache, SecretRule

ACCESS_KEY = "AKIA" + "MADEUP01" * 2
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_scan(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_findings_match_reference_regex_scan(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    texts += [
        *texts[:30],
        *[f"é {ACCESS_KEY}"] * 150,
        "secret: token: abcdefgh",
        "ab" * 700_000,
        *EDGE_CASE_TEXTS,
    ]
    write_documents(tmp_path / "documents.parquet", texts)
    expected = []
    for doc_id, spans in enumerate(map(plain_scan, texts)):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert all(sum(row[index] for row in expected) > 3 for index in (1, 2, 3))
    assert sorted(secret_findings(spark, str(tmp_path)).collect()) == expected


def test_scans_only_uncached_blob_rule_pairs(spark, tmp_path):
    def run_scan(
        rules: tuple[SecretRule, ...], *file_versions: tuple
    ) -> tuple[list, list]:
        cache = BlobScanCache(spark, str(tmp_path / "ledger"), rules)
        findings_df = cache.scan(
            make_df(spark, "path string, commit int, text string", file_versions)
        )
        kinds = collect_sorted_rows(
            findings_df.selectExpr("path", "commit", "spans.kind"),
            "path",
            "commit",
            "kind",
        )
        return kinds, sorted(
            len(entry.rule_versions) for entry in cache.entries().collect()
        )

    history = [("a", 1, ACCESS_KEY), ("a", 2, "pin 1234"), ("copy", 1, ACCESS_KEY)]
    assert run_scan(BASE_RULES, *history) == (
        [("a", 1, ["access"]), ("a", 2, []), ("copy", 1, ["access"])],
        [3, 3],
    )
    updated_rules = (*BASE_RULES[:2], SecretRule("pin", r"\d{4}"))
    kinds, rule_counts = run_scan(updated_rules, *history[:2], (None, None, "1234"))
    assert kinds == [(None, None, ["pin"]), ("a", 1, ["access"]), ("a", 2, ["pin"])]
    assert rule_counts == [1, 1, 3, 3, 3]
    assert run_scan(BASE_RULES, history[1]) == ([("a", 2, [])], rule_counts)


def test_redact_merges_overlapping_spans_and_preserves_other_data(spark, tmp_path):
    text_with_secrets = f"😀 token={'ab' * 15} and {ACCESS_KEY}."
    docs_df = documents(
        spark,
        [
            (1, text_with_secrets),
            (1, text_with_secrets),
            (None, "a token of thanks"),
            (3, None),
            (4, ""),
        ],
    )
    result = BlobScanCache(spark, str(tmp_path)).redact(docs_df)
    redacted_row = (1, "😀 [REDACTED] and [REDACTED].")
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, "a token of thanks"),
        redacted_row,
        redacted_row,
        (3, None),
        (4, ""),
    ]
    assert result.columns == docs_df.columns
    assert_input_columns_preserved(result)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        (
            "private_key",
            "-----BEGIN EC PRIVATE KEY-----\nProc-Type: 4\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        ),
        ("web_token", "eyJtYWRlLXVw.eyJtYWRlLXVw.bWFkZS11cA"),
        ("vendor_token", "ghp_" + "madeUp" * 6),
        ("bearer", "Authorization: Bearer made.up-made.up"),
        ("url_password", "://someone:made-up@"),
    ],
)
def test_extended_rules_detect_their_secret_formats(kind, secret):
    assert [
        (rule.kind, *span) for rule in RULES for span in rule.find(f"x {secret} y")
    ] == [(kind, 2, 2 + len(secret))]
