import math
from collections import Counter

import pytest

from meterhouse.llm import queries
from meterhouse.llm.backoff import backoff_scores
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    read_stored_rows,
)


def brute_force_scores(rows, corpus=None, order=3):
    def tokenize(text):
        return tuple((text or "").encode().lower().split())

    tokenized_docs = [
        tokenize(text) for _, text in (rows if corpus is None else corpus)
    ]
    counts = Counter(
        words[start : start + n]
        for words in tokenized_docs
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    self_count = int(corpus is None)
    total_words = sum(map(len, tokenized_docs))

    def score_ngram(ngram):
        if len(ngram) == 1:
            return (counts[ngram] - self_count + 1) / (total_words - self_count + 1)
        if counts[ngram] > self_count:
            return (counts[ngram] - self_count) / (counts[ngram[:-1]] - self_count)
        return 0.4 * score_ngram(ngram[1:])

    for doc_id, text in rows:
        words = tokenize(text)
        ngrams = [words[max(0, end - order) : end] for end in range(1, len(words) + 1)]
        num_unseen = sum(counts[ngram] == self_count for ngram in ngrams)
        yield doc_id, len(words), num_unseen, sum(
            math.log10(score_ngram(ngram)) for ngram in ngrams
        )


def assert_scores(result, expected):
    def sort_rows(rows):
        return sorted(
            (tuple(row[:4]) for row in rows), key=lambda row: (str(row[:3]), row[3])
        )

    assert sort_rows(result.collect()) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_backoff_scores_match_hand_computed_values(spark):
    corpus = make_documents_df(spark, [(1, "a b c"), (2, "a b d"), (3, "c")])
    row = backoff_scores(
        make_documents_df(spark, [(9, "A b c b d new")]), corpus
    ).first()
    word_scores = [3 / 8, 2 / 2, 1 / 2, 0.16 * 3 / 8, 0.4 * 1 / 2, 0.16 * 1 / 8]
    assert row[:3] == (9, 6, 3)
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert row.perplexity == pytest.approx(math.prod(word_scores) ** (-1 / 6))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_brute_force(spark, order):
    rows = make_edge_case_rows() + [(n, generate_text(n % 50, n)) for n in range(120)]
    result = backoff_scores(
        make_documents_df(spark, rows), order=order, block_bytes=5000
    )
    assert_scores(result, brute_force_scores(rows, order=order))


@pytest.mark.parametrize("corpus_size", [0, 80])
def test_scores_against_reference_corpus_match_brute_force(spark, corpus_size):
    corpus = [(n, generate_text(n, 100)) for n in range(corpus_size)]
    rows = [(n, generate_text(n, 30)) for n in range(60, 100)] + [(None, None)]
    result = backoff_scores(
        make_documents_df(spark, rows),
        make_documents_df(spark, corpus),
        block_bytes=5000,
    )
    assert_scores(result, brute_force_scores(rows, corpus))


def test_handles_empty_input_and_null_text(spark):
    assert backoff_scores(make_documents_df(spark, [])).collect() == []
    assert backoff_scores(make_documents_df(spark, [(1, None)])).collect() == [
        (1, 0, 0, 0.0, None)
    ]


def test_trigram_scores_query_matches_brute_force(spark, small_inputs):
    rows = read_stored_rows(small_inputs, "documents", "doc_id", "text")
    assert_scores(queries.trigram_scores(spark, small_inputs), brute_force_scores(rows))
