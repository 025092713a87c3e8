"""All addresses and numbers here are synthetic or published test values."""

import hashlib
import random
import re

from meterhouse.llm import queries
from meterhouse.llm.pii import passes_luhn, passes_mod97, detect_pii, redact_pii
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    read_stored_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, match):
        digits = [int(char) for char in reversed(match) if char.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        return {
            "email": lambda: True,
            "ip": lambda: all(int(octet) <= 255 for octet in match.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_spans(spark, texts, **options):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    spans_by_doc_id = dict(
        docs_df.select("doc_id", detect_pii("text", **options)).collect()
    )
    return [spans_by_doc_id[doc_id] for doc_id in range(len(texts))]


def test_checksums():
    assert passes_luhn("4111111111111111") and passes_luhn("378282246310005")
    assert not passes_luhn("4111111111111112")
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97(
        "GB83WEST12345698765432"
    )


def test_base_pii_types_match_reference_patterns_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"@..+-( )\n_aé😀٣",
        "1",
        "0255",
        "256",
        "4111 1111",
        "1.2",
        "b.co",
        "+49",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(4000)]
    expected = [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    actual = detect_pii_spans(spark, texts)
    assert [
        [s[:3] for s in spans if s.kind in REFERENCE_PATTERNS] for spans in actual
    ] == expected


def test_extended_pii_types_use_validators_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "from 2001:db8::ff00:42 at 12:30:45": [("ipv6", 0.6)],
        "SSN 078-05-1120": [("ssn", 0.8)],
        "SSN 666-05-1120": [],
        "order 078-05-1120": [],
        "call (202) 555-0143": [("national_phone", 0.7)],
        "sizes 202 555 0143": [],
        "routing 123456780": [("routing_number", 0.6)],
        "routing 123456789": [],
        "10.0.0.1": [("ip", 0.7)],
        "server 10.0.0.1": [("ip", 1.0)],
        "version 10.0.0.1": [("ip", 0.5)],
    }
    actual = detect_pii_spans(spark, list(cases))
    assert [[(s.kind, s.score) for s in spans] for spans in actual] == list(
        cases.values()
    )
    assert detect_pii_spans(spark, ["version 10.0.0.1"], min_score=0.6) == [[]]


def test_long_repetitive_text_is_fully_scanned_in_linear_time(spark):
    texts = [
        fragment * 300_000 + " @ x me@example.org"
        for fragment in ("a", "7", "1 ", "a.", "@")
    ]
    assert [spans[-1].end for spans in detect_pii_spans(spark, texts)] == list(
        map(len, texts)
    )


def test_redaction_replaces_pii_and_preserves_other_text(spark):
    rows = make_edge_case_rows() + [(1, "😀 to me@example.org or +378282246310005.")]
    redacted_df = make_documents_df(spark, rows).select("doc_id", redact_pii("text"))
    assert to_multiset(redacted_df) == to_multiset(
        make_edge_case_rows() + [(1, "😀 to [EMAIL] or [PHONE].")]
    )
    assert (
        make_documents_df(spark, [])
        .select(redact_pii("text"), detect_pii("text"))
        .collect()
        == []
    )


def test_redacts_pii_adjacent_to_words_and_numbers(spark):
    cases = {
        "AT61 1904 3002 3457 3201 BIC: ABCDATWW": "[IBAN] BIC: ABCDATWW",
        "to BE68539007547034 100 EUR": "to [IBAN] EUR",
        "AT61 1904 3002 3457 3201 GB82 WEST 1234 5698 7654 32": "[IBAN] [IBAN]",
        "card 4111 1111 1111 1111 12/27": "card [CARD_AMONG_DIGITS] 12/27",
        "card 2024 3782 822463 10005": "card 2024 [CARD_AMONG_DIGITS]",
        "card 2024 4111-1111-1111-1111": "card 2024 [CARD_AMONG_DIGITS]",
        "2001:db8::8a2e:370:7334: down": "[IPV6]: down",
    }
    for non_pii_text in (
        "AT62 1904 3002 3457 3201 BIC: ABCDATWW",
        "card 4111 1111 1111 1112 12/27",
        "readings 4111 1111 1111 1111 12",
    ):
        cases[non_pii_text] = non_pii_text
    docs_df = make_documents_df(spark, list(enumerate(cases)))
    assert dict(docs_df.select("text", redact_pii("text")).collect()) == cases


def test_report_matches_reference_on_stored_documents(spark, small_inputs):
    report_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_report(spark, small_inputs).collect()
    }
    for doc_id, text in read_stored_rows(small_inputs, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert list(report_by_doc_id[doc_id][1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
