"""Document quality classifier that separates prose from junk using document-level statistics.

Spark computes the features. Gradient-boosted trees are trained on a bounded sample of labelled
documents, then broadcast to score all documents in the same pass that reads them.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    unique_with_counts,
    flatten_binary,
    to_list_array,
    parent_indices,
)
from meterhouse.llm.boosting import BoostingParams, GradientBoostedTrees, fit_forest
from meterhouse.llm.tasks import chunked_udf, broadcast_model, encode_utf8
from meterhouse.llm.words import split_words

SAMPLE_ROWS = 50_000
ACCEPT_SCORE = 0.5

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "line_end_share": b"\n",
    "stop_share": b".?",
    "exclamation_share": b"!",
    "pause_share": b",;:",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_CLASS_MEMBERS = np.array(
    [[b in byte_class for byte_class in _BYTE_CLASSES.values()] for b in range(256)]
)
_LONGEST_NGRAM = 4

STATISTICS = (
    "log_bytes",
    "log_words",
    *_BYTE_CLASSES,
    "byte_entropy",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    *(
        f"{metric}_{n}gram_share"
        for n in range(1, _LONGEST_NGRAM + 1)
        for metric in ("new", "top")
    ),
    "new_line_share",
    "top_line_share",
)


def document_statistics(text: Column | str) -> Column:
    """Return the :data:`STATISTICS` of a text as an array of finite doubles, treating null as empty."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        bounds = np.arange(len(texts) + 1) * len(STATISTICS)
        return to_list_array(_compute_statistics(texts).ravel(), bounds)

    return chunked_udf(compute_batch, "array<double>")(encode_utf8(text))


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> GradientBoostedTrees:
    """Train a model to predict ``quality`` (1 good, 0 junk) from ``text``, joined on ``doc_id``.

    Training uses at most ``sample_rows`` labelled documents, sampled by a hash of their id.
    Duplicate rows count once. Null ids, labels other than 0 and 1, and ids with conflicting labels
    are excluded. If the training set is empty, the model scores every text 0.5.
    """
    valid_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    training_table = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "label", document_statistics("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(training_table["statistics"])
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, training_table["label"].to_numpy(), boosting_params)


def quality_score(text: Column | str, model: GradientBoostedTrees) -> Column:
    """Return the probability that a text is high quality, treating null as empty."""
    model_broadcast = broadcast_model(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model_broadcast.value.probability(_compute_statistics(texts)))

    return chunked_udf(score_batch, "double")(encode_utf8(text))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    data, bounds = flatten_binary(texts)
    doc_sizes = np.diff(bounds)
    byte_counts = np.bincount(
        parent_indices(bounds) * 256 + data, minlength=256 * len(texts)
    )
    byte_freqs = byte_counts.reshape(-1, 256) / doc_sizes.clip(min=1)[:, None]
    class_counts = byte_counts.reshape(-1, 256).astype(float) @ _CLASS_MEMBERS
    entropy = -(byte_freqs * np.log2(byte_freqs.clip(min=1e-12))).sum(axis=1)

    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    doc_indices = parent_indices(words.bounds)
    word_lengths = pc.binary_length(words.distinct).to_numpy()[words.indices]
    features = [
        np.log1p(doc_sizes),
        np.log1p(word_counts),
        *class_counts.T / doc_sizes.clip(min=1),
        entropy,
    ]
    for word_metric in (word_lengths, word_lengths <= 3, word_lengths >= 20):
        features.append(
            np.bincount(doc_indices, word_metric, len(texts)) / word_counts.clip(min=1)
        )
    for ngram_hashes in words.ngrams(_LONGEST_NGRAM):
        features += _repetition_ratios(ngram_hashes >> np.uint64(24), words.bounds)

    lines = pc.split_pattern(texts, b"\n")
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    features += _repetition_ratios(line_ids, lines.offsets.to_numpy())
    return np.column_stack(features)


def _repetition_ratios(items: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Return each text's distinct-item ratio and most-frequent-item ratio. Items must fit in 40 bits."""
    unique_keys, counts = unique_with_counts(
        parent_indices(bounds) << 40 | items.astype(np.int64)
    )
    totals = np.diff(bounds).clip(min=1)
    max_counts = np.zeros(len(totals), np.int64)
    np.maximum.at(max_counts, unique_keys >> 40, counts)
    return [
        np.bincount(unique_keys >> 40, minlength=len(totals)) / totals,
        max_counts / totals,
    ]
