"""Detection and redaction of personally identifiable information (PII).

A regular expression finds candidate spans, a checksum or range check validates them, and context
words adjust their score. Each text is processed whole and independently, so there is no shuffle.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.llm.tasks import as_text, decode_utf8, chunked_udf, encode_utf8

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 16

# Context words which suggest that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order release serial sku version".split()
)

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
    ]
)
_WORD = re.compile(r"[^\W\d_]+")
_NOT_DIGIT = re.compile("[^0-9]")
_DIGIT_OR_AT = re.compile("[0-9@]")
_CARD_CONTEXT_WORDS = (
    "card",
    "cards",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "karte",
    "carte",
    "tarjeta",
)
# Card numbers in their printed format: groups of 4-4-4-4 or 4-6-5 digits.
_FORMATTED_CARD_PATTERN = (
    r"(?<![0-9])[2-6][0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})\b"
)


class Recognizer(NamedTuple):
    """A recognizer for one PII type. Matches must be on one line and contain a digit or ``@``.

    A validated match scores ``score``, plus a bonus if a context word from ``cues`` is nearby. Set
    ``overruns`` if the pattern may capture adjacent words. It is then tried at every position, and
    trailing words are trimmed until the match validates, so the match length must be bounded.
    """

    kind: str
    pattern: "regex.Pattern"
    confirm: Callable[[str], bool]
    score: float
    cues: Sequence[str]
    overruns: bool = False

    def confirmed(self, text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
        for match in self.pattern.finditer(text, start, end, overlapped=self.overruns):
            candidate = match[0]
            while candidate and not self.confirm(candidate):
                candidate = candidate.rpartition(" ")[0] if self.overruns else ""
            if candidate:
                yield match.start(), match.start() + len(candidate)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in doubled)
    ) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _digits(match: str) -> str:
    return _NOT_DIGIT.sub("", match)


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_card(match: str) -> bool:
    return 12 <= len(_digits(match)) <= 19 and passes_luhn(_digits(match))


def _is_formatted_card(match: str) -> bool:
    return len(_digits(match)) >= 15 and _is_card(match)


def _is_phone(match: str) -> bool:
    return 9 <= len(_digits(match)) <= 15


def _is_iban(match: str) -> bool:
    iban = match.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod97(iban)


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(match: str) -> bool:
    return (
        sum(weight * int(digit) for weight, digit in zip((3, 7, 1) * 3, match)) % 10
        == 0
    )


# PII types identified by format alone: negative context never drops them below MIN_SCORE.
# (*SKIP) moves past a failed run, since retrying from each later position would be quadratic.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
        _is_ipv4,
        0.7,
        ("ip", "address", "host", "server", "client"),
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9]++)+"),
        _is_card,
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        ("phone", "call", "tel", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    ),
)

# Types with a base score below MIN_SCORE resemble ordinary numbers and need a nearby context word.
RECOGNIZERS = BASE_RECOGNIZERS + (
    Recognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _is_iban,
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        overruns=True,
    ),
    # Digits next to a card number, such as an expiry date, make the whole run fail the checksum.
    Recognizer(
        "card_among_digits",
        regex.compile(
            rf"(?<=[0-9][ -]){_FORMATTED_CARD_PATTERN}|{_FORMATTED_CARD_PATTERN}(?=[ -][0-9])"
        ),
        _is_formatted_card,
        0.4,
        _CARD_CONTEXT_WORDS,
        overruns=True,
    ),
    Recognizer(
        "ipv6",
        regex.compile(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!:?\w|::)"
        ),
        _is_ipv6,
        0.6,
        ("ip", "ipv", "address", "host", "server", "client"),
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.5,
        ("ssn", "social", "security"),
    ),
    Recognizer(
        "routing_number",
        regex.compile(r"\b[0-9]{9}\b"),
        _is_routing_number,
        0.3,
        ("routing", "aba", "bank"),
    ),
    Recognizer(
        "national_phone",
        regex.compile(
            r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
        ),
        _is_phone,
        0.4,
        ("phone", "call", "tel", "mobile", "cell", "fax"),
    ),
)


def detect_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text as an array of ``(kind, start, end, score)``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by
    recognizer order, and may overlap unless they have the same base type. Null and empty texts
    return an empty array.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans = [_find_spans(doc, recognizers, min_score) for doc in decode_utf8(texts)]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    return_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    return chunked_udf(detect_batch, return_type)(encode_utf8(text))


def redact_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each PII span in a text with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. Nulls and PII-free texts are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        doc_spans = (
            (doc, _find_spans(doc, recognizers, min_score))
            for doc in decode_utf8(texts)
        )
        return pa.array(
            [
                _replace_spans_with_tags(*pair) if pair[1] else None
                for pair in doc_spans
            ],
            pa.string(),
        )

    return F.coalesce(
        chunked_udf(redact_batch, "string")(encode_utf8(text)), as_text(text)
    )


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    lines = list(_iter_candidate_lines(text))
    spans = (
        Span(recognizer.kind, start, end, _score_match(recognizer, text, start, end))
        for recognizer in recognizers
        for line in lines
        for start, end in recognizer.confirmed(text, *line)
    )
    return sorted(
        (span for span in spans if span.score >= min_score), key=lambda span: span.start
    )


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of lines with a digit or ``@``. This cheap prefilter skips most prose."""
    end = 0
    while match := _DIGIT_OR_AT.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        if end < 0:
            end = len(text)
        yield start, end


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
    context_words = set(_WORD.findall(context.lower()))
    bonus = 0 if context_words.isdisjoint(recognizer.cues) else CONTEXT_BONUS
    penalty = (
        0
        if context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        else NEGATIVE_CONTEXT_PENALTY
    )
    return round(min(1.0, max(0.0, recognizer.score + bonus - penalty)), 6)


def _replace_spans_with_tags(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
