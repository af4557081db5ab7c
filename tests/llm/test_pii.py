"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from random import Random

import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    prose,
)
from tests.samples import make_df
from tillbook.llm.pii import BASE_KINDS, PersonalDataDetector
from tillbook.llm.spans import SPANS_TYPE


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = "".join(
        str(digit * (1 + index % 2))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def make_annotated_rows(seed: int, count: int) -> list[tuple]:
    """Generate (text, spans) rows with a number whose PII label depends on its format, the preceding word, or both."""
    rng, rows = Random(seed), []
    cases = [
        ("call ", "##########", "loose_phone"),
        ("", "(###) ###-####", "loose_phone"),
        ("", "1##-1#-1###", "ssn"),
        ("invoice ", "(###) ###-####", None),
        ("part ", "1##-1#-1###", None),
        ("", "##########", None),
    ]
    for context_word, template, kind in rng.choices(cases, k=count):
        prefix = f"{prose(rng, 8)} {context_word}"
        value = re.sub("#", lambda _: str(rng.randrange(10)), template)
        spans = [(kind, len(prefix), len(prefix + value))] if kind else []
        rows.append((f"{prefix}{value} {prose(rng, 5)}", spans))
    return rows


@pytest.fixture(scope="module")
def detector(spark) -> PersonalDataDetector:
    rows = [
        *make_annotated_rows(1, 1_200),
        (None, None),
        ("", []),
        ("0000000000", None),
    ]
    return PersonalDataDetector.fit(
        make_df(spark, f"text string, spans {SPANS_TYPE}", rows)
    )


def collect_detected_spans(spark, detector, texts) -> list[list[tuple]]:
    rows = (
        detector.find(documents(spark, enumerate(texts)))
        .select("doc_id", "spans")
        .collect()
    )
    return [list(map(tuple, row.spans)) for row in sorted(rows)]


def test_base_spans_match_reference_regex_scan(spark, detector):
    rng = Random(2)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        "1.2",
        ".0255",
        ".256",
        " ",
        "-",
        "+1",
        "(555)",
        "0000",
        "4242 4242",
        "é",
        "٣",
    ]
    texts = [
        *["".join(rng.choices(fragments, k=30)) for _ in range(1_500)],
        "a@b.c_d@e.f",
        *EDGE_CASE_TEXTS[:-1],
    ]
    expected = [
        [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for text in texts
    ]
    assert {span[0] for spans in expected for span in spans} == set(BASE_KINDS)
    actual = [
        [span for span in spans if span[0] in BASE_KINDS]
        for spans in collect_detected_spans(spark, detector, texts)
    ]
    assert actual == [sorted(spans, key=lambda span: span[1]) for spans in expected]


def test_classifies_unseen_numbers_by_format_and_context(spark, detector):
    texts, expected = zip(
        *make_annotated_rows(3, 400),
        *[(prose(Random(seed), 300), []) for seed in range(50)],
    )
    is_correct = [
        actual == spans
        for actual, spans in zip(
            collect_detected_spans(spark, detector, texts), expected
        )
    ]
    assert sum(is_correct[:400]) >= 396 and all(is_correct[400:])


def test_detects_pii_after_long_character_runs_in_linear_time(spark, detector):
    texts = [f"{run * 300_000} a@b.example 10.0.0.1" for run in ("a", "7", "a.")]
    assert [
        [kind for kind, *_ in spans]
        for spans in collect_detected_spans(spark, detector, texts)
    ] == [["email", "ip"]] * 3


def test_redact_replaces_only_detected_spans(spark, detector):
    row = (None, "😀 jo@mail.example or call 2025550143 today")
    result = detector.redact(
        documents(spark, [row, row, (1, None), (2, "Version 2.0.")])
    )
    redacted_row = (None, "😀 [REDACTED] or call [REDACTED] today")
    assert collect_sorted_rows(result, "doc_id", "text") == [
        redacted_row,
        redacted_row,
        (1, None),
        (2, "Version 2.0."),
    ]
    assert_input_columns_preserved(result)
    assert detector.find(documents(spark, [])).collect() == []


def test_fit_raises_without_candidate_spans(spark):
    with pytest.raises(ValueError, match="no proposal"):
        PersonalDataDetector.fit(
            make_df(spark, f"text string, spans {SPANS_TYPE}", [("plain words", [])])
        )
