from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import arrays
from meterhouse.llm.blocks import map_blocks, materialize_blocks
from meterhouse.llm.counting import lookup_key_counts, with_key_counts
from meterhouse.llm.words import split_words
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    generate_text,
)

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=6), max_size=6))
def test_varints_round_trip(items):
    flat_values = np.array([value for item in items for value in item], np.uint64)
    offsets = arrays.lengths_to_offsets([len(item) for item in items])
    decoded_values, decoded_offsets = arrays.from_varints(
        arrays.to_varints(flat_values, offsets)
    )
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        flat_values.tolist(),
        offsets.tolist(),
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 8)), max_size=8))
def test_merge_intervals_returns_maximal_contiguous_ranges(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    covered = set(arrays.concat_ranges(starts, lengths))
    merged_starts, merged_ends = arrays.merge_intervals(starts, starts + lengths)
    assert list(merged_starts) == sorted(
        pos for pos in covered if pos - 1 not in covered
    )
    assert list(merged_ends) == sorted(
        pos + 1 for pos in covered if pos + 1 not in covered
    )


@no_deadline
@given(
    st.lists(
        st.text(" \t\n\v\f\r\x1c\x85\xa0aBÉ").map(str.encode) | st.binary(), max_size=5
    )
)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = split_words(pa.array([b"skipped", *texts], pa.binary())[1:])
    result = arrays.to_list_array(
        words.distinct.take(words.indices), words.bounds
    ).to_pylist()
    assert result == [text.lower().split() for text in texts]


def test_blocks_respect_size_limit_and_contain_each_row_once(spark):
    rows = make_edge_case_rows() + [(n, generate_text(n, 40)) for n in range(200)]

    def unpack_block(block):
        num_docs = len(block.doc_ids)
        assert num_docs == 1 or len(block.data) <= 4000
        row_numbers = block.number + np.arange(num_docs)
        yield {"doc_id": block.doc_ids, "text": block.texts, "number": row_numbers}

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        blocks = materialize_blocks(make_documents_df(spark, rows), 4000)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    result = map_blocks(
        blocks, unpack_block, "doc_id long, text binary, number long"
    ).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (n, (text or "").encode()) for n, text in rows
    )
    assert len({row.number for row in result}) == len(rows)
    assert blocks.count() < 35


def test_each_block_receives_global_key_counts(spark):
    rows = [(n, generate_text(n % 40, 30)) for n in range(100)] + [(100, None)]

    def get_unigram_keys(block):
        return next(split_words(block.texts).ngrams(1))

    def emit_word_counts(block):
        words = split_words(block.texts)
        yield {
            "word": words.distinct.take(words.indices),
            "n": lookup_key_counts(block, get_unigram_keys(block)),
        }

    joined = with_key_counts(
        materialize_blocks(make_documents_df(spark, rows), 2000), get_unigram_keys
    )
    expected = Counter(
        word for _, text in rows for word in (text or "").encode().split()
    )
    assert set(
        to_multiset(map_blocks(joined, emit_word_counts, "word binary, n long"))
    ) == set(expected.items())
