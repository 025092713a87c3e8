import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import queries
from meterhouse.llm.repeats import remove_repeated_substrings
from meterhouse.llm.suffix_array import sort_suffixes
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    mutate_text,
    make_documents_df,
    generate_text,
    read_stored_rows,
)


def remove_repeats_brute_force(rows, length=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_substring.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def found(spark, rows, **options):
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), **options
    ).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result
    )


@settings(deadline=None)
@given(
    st.text("ab", max_size=300)
    | st.text("abcdef", max_size=40).map(lambda text: text * 7)
)
def test_full_depth_suffix_sort_matches_naive_sort(text):
    data = text.encode()
    suffixes = sort_suffixes(np.frombuffer(data, np.uint8), len(data))
    assert list(suffixes) == sorted(range(len(data)), key=lambda start: data[start:])


def test_suffixes_are_sorted_across_bucket_batches():
    data = (generate_text(1, 3000) * 4).encode()
    prefixes = [
        data[start : start + 50]
        for start in sort_suffixes(np.frombuffer(data, np.uint8), 50)
    ]
    assert prefixes == sorted(prefixes)


def test_repeat_requires_fifty_byte_match_in_single_earlier_document(spark):
    text = "".join(map(chr, range(33, 127)))
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, f"{text[:49]} "),
        (4, f" {text[:50]} "),
        (5, text),
    ]
    spans = {row[0]: row[2] for row in found(spark, rows)}
    assert spans == {1: (), 2: (), 3: (), 4: ((1, 51),), 5: ((0, 60),)}


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 6000}, {"block_bytes": 6000, "hot_count": 5}, {"length": 11}],
    ids=["one block", "many blocks", "hot anchors", "short repeats"],
)
def test_matches_brute_force(spark, options):
    passage = generate_text(1, 25)
    original = generate_text(2, 150)
    texts = [
        f"{generate_text(n, n % 9)} {passage} {generate_text(-n - 500, n % 7)}"
        for n in range(10, 90)
    ]
    texts += [mutate_text(original, n % 6, n) for n in range(40)] + [
        "ab " * 40,
        "a" * 51,
        "é" * 25,
    ] * 2
    rows = list(zip(random.Random(3).sample(range(-50, 20_000), len(texts)), texts))
    rows += make_edge_case_rows() + rows[:5]
    assert found(spark, rows, **options) == to_multiset(
        remove_repeats_brute_force(rows, options.get("length", 50))
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert found(spark, rows) == to_multiset(remove_repeats_brute_force(rows))


def test_report_matches_brute_force_on_stored_documents(spark, small_inputs):
    rows = read_stored_rows(small_inputs, "documents", "doc_id", "text")
    assert to_multiset(queries.repeated_substrings(spark, small_inputs)) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in remove_repeats_brute_force(rows)
    )
