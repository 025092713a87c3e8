import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterhouse.sources.scratch import materialize
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    mutate_text,
    make_documents_df,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def clean_texts(medium_inputs):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_stored_rows(
            medium_inputs, "labels", "doc_id", "quality"
        )
        if quality
    }
    benchmark_texts = [
        text for (text,) in read_stored_rows(medium_inputs, "benchmark", "text")
    ]
    texts_by_prefix = {
        text[:40]: text
        for doc_id, text in sorted(
            read_stored_rows(medium_inputs, "documents", "doc_id", "text")
        )
        if doc_id in high_quality_ids and len(text) > 2000
        if not any(substring in text for substring in [*benchmark_texts, *"0123456789"])
    }
    return list(texts_by_prefix.values())


def test_each_stage_handles_its_target_documents(spark, medium_inputs, clean_texts):
    first, second, third = clean_texts[:3]
    (benchmark_text,) = read_stored_rows(medium_inputs, "benchmark", "text")[0]
    # The low-quality text and the email address are synthetic test data.
    rows = [
        (1, first),
        (2, "!! ".join(second.upper().split())),
        (3, first),
        (4, mutate_text(first, 2, 1)),
        (5, f"{second} {benchmark_text}"),
        (6, f"{third} someone@example.org"),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows()).withColumn(
        "n_chars", F.length("text")
    )
    input_dtypes = docs_df.dtypes
    target_filter = "doc_id BETWEEN 1 AND 6"
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, medium_inputs)
        )
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.filter(target_filter).collect()
        )
    assert ids_by_stage == {
        "quality": [1, 3, 4, 5, 6],
        "near_duplicates": [1, 5, 6],
        "decontamination": [1, 6],
        "pii": [1, 6],
        "bpe": [1, 6],
    }
    expected_texts = [first, f"{third} [EMAIL]"]
    assert to_multiset(
        previous_df.filter(target_filter).select("text", "n_chars")
    ) == to_multiset((t, len(t)) for t in expected_texts)
    assert to_multiset(docs_df.select("doc_id")) == to_multiset(
        previous_df.select("doc_id")
    )


def test_every_stage_handles_empty_input(spark, small_inputs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), small_inputs).collect() == []


def test_pipeline_retains_and_tokenizes_most_stored_documents(spark, small_inputs):
    input_count = len(read_stored_rows(small_inputs, "documents", "doc_id"))
    rows = corpus_pipeline.run(spark, small_inputs).collect()
    assert (
        input_count / 2 < len({row.doc_id for row in rows}) == len(rows) < input_count
    )
    assert all(row.n_tokens == len(row.ids) > 0 for row in rows)
    assert len({row.decoded_sha256 for row in rows}) == len(rows)
