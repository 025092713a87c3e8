import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.llm import quality, queries
from meterhouse.llm.boosting import BoostingParams, fit_forest
from meterhouse.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    quality_score,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    read_stored_rows,
)


def make_low_quality_text(seed):
    """Generate synthetic low-quality text."""
    words = generate_text(seed, 20 + seed % 90).split()
    return ["!! ".join(words).upper(), "### ".join(words), f"{words[0]} " * len(words)][
        seed % 3
    ]


def make_labelled_documents(count):
    return [
        (n, make_low_quality_text(n) if n % 4 == 0 else generate_text(n, 20 + n % 90))
        for n in range(count)
    ]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_forest_learns_feature_interaction_and_matches_per_tree_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.2) ^ (features[:, 1] > -0.3)).astype(float)
    forest = fit_forest(features[:3000], labels[:3000], BoostingParams(feature_share=1))
    scores = forest.probability(features[3000:])
    assert np.mean((scores >= 0.5) == labels[3000:]) > 0.96

    margin = forest.bias
    nodes_per_tree = 2 ** (forest.depth + 1) - 1
    for root in range(0, len(forest.value), nodes_per_tree):
        node = 0
        while 2 * node + 1 < nodes_per_tree:
            go_left = (
                features[3000, forest.feature[root + node]]
                <= forest.threshold[root + node]
            )
            node = 2 * node + (1 if go_left else 2)
        margin += forest.value[root + node]
    assert scores[0] == pytest.approx(1 / (1 + math.exp(-margin)))


def test_document_statistics_for_short_text(spark):
    docs_df = make_documents_df(
        spark, [(1, "before it"), (2, "Go on\nGo on\nstop 42!")], partitions=1
    )
    values = docs_df.select(document_statistics("text")).collect()[1][0]
    expected = {
        "log_bytes": math.log(21),
        "upper_case_share": 2 / 20,
        "digit_share": 2 / 20,
        "mean_word_length": 15 / 6,
        "short_word_share": 5 / 6,
        "new_1gram_share": 4 / 6,
        "top_1gram_share": 2 / 6,
        "new_2gram_share": 5 / 6,
        "top_line_share": 2 / 3,
    }
    actual = dict(zip(STATISTICS, values, strict=True))
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    docs_df = make_documents_df(
        spark, make_labelled_documents(400) + make_edge_case_rows()
    )
    label_rows = [(n, int(n % 4 != 0)) for n in range(250)] * 2 + [
        (None, 1),
        (300, None),
        (9006, 1),
    ]
    model = fit_quality_model(
        docs_df, create_labels_df(spark, label_rows + [(301, 0), (301, 1), (302, 7)])
    )
    rows = docs_df.select("doc_id", quality_score("text", model)).collect()
    scores = dict(rows)
    assert all(0 <= score <= 1 for _, score in rows) and scores[9001] == scores[9002]
    assert [n for n in range(250, 400) if scores[n] < 0.5] == list(range(252, 400, 4))


def test_training_sample_size_is_capped_with_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_forest", lambda rows, labels, boosting: len(rows))
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(200)])
    assert (
        fit_quality_model(
            make_documents_df(spark, make_labelled_documents(60) * 3),
            labels_df,
            sample_rows=25,
        )
        == 25
    )


def test_score_defaults_to_half_without_labels(spark):
    model = fit_quality_model(make_documents_df(spark, []), create_labels_df(spark, []))
    assert spark.range(1).select(quality_score(F.lit("any"), model)).first()[0] == 0.5
    assert (
        make_documents_df(spark, []).select(quality_score("text", model)).collect()
        == []
    )


def test_held_out_accuracy_on_stored_documents(spark, medium_inputs):
    labels = dict(read_stored_rows(medium_inputs, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_inputs).collect()
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95
