"""Candidate span generation and feature extraction for PII detection."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 40


def passes_luhn(value: str) -> bool:
    """Return whether the digits in ``value`` pass the Luhn checksum used by payment cards."""
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet := raw.lstrip("0")) < 3 or (len(octet) == 3 and octet <= "255")
        for raw in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    return (
        re.fullmatch(r"(?!000|666|9)...(?!00)..(?!0000)....", _extract_digits(value))
        is not None
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates a candidate span from capture group 1 of each match of ``pattern``.

    ``hint`` is an RE2 prefilter pattern that must match every text containing a candidate.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[str], bool] = bool
    cues: str = ""

    def propose(self, text: str) -> list[tuple[int, int]]:
        """Return candidate spans ordered by start. Spans may overlap if the pattern captures inside a lookahead."""
        return [match.span(1) for match in re.finditer(self.pattern, text, re.ASCII)]


# Formats that are always redacted when valid. To avoid quadratic matching time on very long runs, the email pattern
# also consumes runs without an @, and the IP pattern only matches from the start of a digit run.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?)",
        lambda value: "@" in value,
    ),
    CandidateGenerator(
        "ip", r"\d\.\d+\.\d+\.\d", r"(?<!\d)(\d+(?:\.\d+){3})", _is_ipv4
    ),
    CandidateGenerator(
        "card",
        r"\d(?:[ -]?\d){11}",
        r"(\d(?:[ -]?\d)++)",
        lambda value: 12 <= len(_extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        r"\+\d",
        r"(\+\d[ ().0-9-]+\d)",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
)

# Loose formats, which also match non-PII such as order numbers and dates. Each lists its context keywords.
_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
LOOSE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        rf"(?i){_AT}[a-z0-9-]+{_DOT}[a-z0-9]",
        rf"(?i)(?<![\w.+-])([\w.+-]{{1,64}}{_AT}(?:[a-z0-9-]{{1,63}}{_DOT}){{1,4}}[a-z]{{2,6}})\b",
        lambda value: value.lower().endswith(("com", "org", "net", "edu", "gov")),
        "email mail e-mail write contact correo courriel",
    ),
    CandidateGenerator(
        "loose_phone",
        r"\d[ ).-]*\d{3}[ .-]?\d{3}",
        r"(?<![\w+])(?=((?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-]?)\d{3,4}[ .-]?\d{3,4})(?!\w))",
        lambda value: 10 <= len(_extract_digits(value)) <= 13,
        "phone tel telephone telefon teléfono téléphone mobile cell call fax whatsapp",
    ),
    CandidateGenerator(
        "loose_card",
        r"\d(?:[ .-]?\d){14}",
        r"(?<!\w)(?=(\d{4}([ .-]?)(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))(?!\w))",
        passes_luhn,
        "card visa mastercard amex credit debit karte tarjeta carte",
    ),
    CandidateGenerator(
        "ssn",
        r"\d{3}[ -]?\d\d[ -]?\d{4}",
        r"(?<!\w)(?=(\d{3}([ -]?)\d\d\2\d{4})(?!\w))",
        _is_ssn,
        "ssn social",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}",
        r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d[A-Z0-9]{0,2})?)\b",
        _is_iban,
        "iban account bank transfer konto cuenta compte",
    ),
    CandidateGenerator(
        "ipv6",
        r"[0-9A-Fa-f]:[0-9A-Fa-f]*:",
        r"(?i)(?<![\w:])([0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7})(?![\w:])",
        _is_ipv6,
        "ip ipv6 address client host",
    ),
)
GENERATORS = (*BASE_GENERATORS, *LOOSE_GENERATORS)

# Context keywords suggesting that a nearby number or address is not PII.
NON_PII_KEYWORDS = (
    "order invoice tracking serial isbn sku part item build version release ticket reference ref batch total amount "
    "price timestamp checksum available online published"
)


def prefilter_texts(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[CandidateGenerator]]]:
    """Yield ``(row index, text, matching generators)`` for each text that matches at least one generator's hint."""
    combined_hint = "|".join(f"(?:{generator.hint})" for generator in GENERATORS)
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, combined_hint))
    matched_texts = texts.take(row_indices)
    hint_masks = [
        pc.match_substring_regex(matched_texts, generator.hint).to_pylist()
        for generator in GENERATORS
    ]
    for row_index, text, *hint_matches in zip(
        row_indices.to_pylist(), matched_texts.to_pylist(), *hint_masks
    ):
        yield row_index, text, [
            generator
            for generator, is_match in zip(GENERATORS, hint_matches)
            if is_match
        ]


def features(
    generator: CandidateGenerator, text: str, start: int, end: int
) -> list[int]:
    """Extract the format and context features of a loose candidate as integers from 0 to 255."""
    value = text[start:end]
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    after = text[end : end + CONTEXT_CHARS]
    digits = _extract_digits(value)
    groups = re.findall("[A-Za-z0-9]+", value)
    context_words = re.findall(r"[\w-]+", before.lower())[::-1], re.findall(
        r"[\w-]+", after.lower()
    )
    return [
        *(generator.kind == other.kind for other in LOOSE_GENERATORS),
        generator.is_valid(value),
        min(len(value), 255),
        min(len(digits), 255),
        int(digits[:1] or 10),
        len(set(digits)),
        min(len(groups), 255),
        max(map(len, groups)),
        *(
            min(value.count(separator), 255)
            for separator in (" ", "-", ".", "(", "[", "+", "@", " dot ")
        ),
        *(
            bool(re.search(pattern, before))
            for pattern in (r"\d[.,/-]\Z", r"\d \Z", r"[$€£#=/]\Z")
        ),
        *(
            bool(re.match(pattern, after))
            for pattern in (r"[.,/-]\d", r" \d", r" ?[%€/]")
        ),
        *(
            _keyword_distance(words, keywords)
            for words in context_words
            for keywords in (generator.cues, NON_PII_KEYWORDS)
        ),
    ]


def _keyword_distance(words: list[str], keywords: str) -> int:
    keyword_list = keywords.split()
    return next(
        (distance for distance, word in enumerate(words) if word in keyword_list), 255
    )
