"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training uses every labelled text, with counts pre-aggregated in each task before the shuffle. The
model is a single language-by-bucket matrix whose size is independent of the corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import lengths_to_offsets, iter_chunk_ranges
from meterhouse.llm.tasks import decode_utf8, chunked_udf, broadcast_model, encode_utf8

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 16
SMOOTHING = 0.1

# Keeps the broadcast matrix within 128 MB.
MAX_LANGUAGES = 512

_BUCKETS = 1 << BUCKET_BITS
_CHUNK_CHARACTERS = 1 << 16
_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """The languages in ascending order, with their log priors and log probabilities by bucket."""

    languages: Sequence[str]
    log_prior: np.ndarray
    log_probability: np.ndarray

    def posterior(self, texts: Sequence[str]) -> np.ndarray:
        """Compute each text's posterior over languages from its sparse n-gram counts."""
        log_joint = np.tile(self.log_prior, (len(texts), 1))
        for text_indices, buckets, offsets in _sparse_ngrams(texts):
            for language_index, weights in enumerate(self.log_probability):
                position_scores = weights.take(buckets, mode="wrap").sum(axis=0)
                log_likelihoods = np.add.reduceat(
                    position_scores, offsets[:-1], dtype=np.float64
                )
                np.add.at(log_joint[:, language_index], text_indices, log_likelihoods)
        unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, smoothing: float = SMOOTHING) -> LanguageModel:
    """Fit the model on the ``text`` and ``lang`` of all rows, including duplicates.

    Rows with a null language or no letters in their text are ignored.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), encode_utf8("text").alias("text")
    ).dropna()
    if len(labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} distinct values"
        )
    counts_by_language = (
        labelled.mapInArrow(_count_ngrams, "lang string, bucket int, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")).alias("cells"))
        .toArrow()
        .sort_by("lang")
    )
    log_prior = np.zeros(len(counts_by_language))
    log_probability = np.zeros((len(counts_by_language), _BUCKETS), np.float32)
    for language_index, cells in enumerate(counts_by_language["cells"]):
        buckets, sparse_counts = (field.to_numpy() for field in cells.values.flatten())
        counts = np.bincount(buckets, sparse_counts, _BUCKETS + 1)
        smoothed = counts[:_BUCKETS] + smoothing
        log_prior[language_index] = np.log(counts[_BUCKETS])
        log_probability[language_index] = np.log(smoothed / smoothed.sum())
    return LanguageModel(
        counts_by_language["lang"].to_pylist(), log_prior, log_probability
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the text's most likely ``lang`` and its posterior probability, ``score``.

    Ties go to the first language. Returns ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages.
    """
    model_broadcast = broadcast_model(model)

    def predict_batch(batch: pa.Array) -> pa.Array:
        texts = decode_utf8(batch)
        languages = model_broadcast.value.languages
        predictions = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        valid_indices = [i for i, value in enumerate(texts) if _LETTER.search(value)]
        if languages and valid_indices:
            posterior = model_broadcast.value.posterior(
                [texts[i] for i in valid_indices]
            )
            predictions[valid_indices], scores[valid_indices] = posterior.argmax(
                axis=1
            ), posterior.max(axis=1)
        labels = pa.array([*languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])

    return chunked_udf(predict_batch, "struct<lang: string, score: double>")(
        encode_utf8(text)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra final bucket counts texts."""
    totals = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, raw_text in zip(batch["lang"].to_pylist(), batch["text"]):
            if _LETTER.search(text := raw_text.as_py().decode(errors="replace")):
                texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            totals[language][_BUCKETS] += len(texts)
            for _, buckets, _ in _sparse_ngrams(texts):
                totals[language] += np.bincount(buckets.ravel(), minlength=_BUCKETS + 1)
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": counts[nonzero_buckets],
            }
        )


def _sparse_ngrams(
    texts: Sequence[str],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield the texts' hashed n-grams as sparse rows, in cache-sized chunks.

    Each chunk holds the text index of every row, the bucket for each n-gram length and position,
    and the row offsets into those positions. A long text is split across several rows.
    """
    overlap = LONGEST_NGRAM - 1
    for start, end in iter_chunk_ranges(
        lengths_to_offsets([len(text) + 1 for text in texts]), _CHUNK_CHARACTERS
    ):
        padded = [f" {text.lower()}{' ' * overlap}" for text in texts[start:end]]
        if len(padded) > 1:
            yield list(range(start, end)), *_hash_ngrams(padded)
            continue
        for offset in range(0, len(padded[0]) - overlap, _CHUNK_CHARACTERS):
            yield [start], *_hash_ngrams(
                [padded[0][offset : offset + _CHUNK_CHARACTERS + overlap]]
            )


def _hash_ngrams(segments: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams at every position in each segment where the longest n-gram fits."""
    overlap = LONGEST_NGRAM - 1
    code_points = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(segment) for segment in segments])
    is_valid_start = np.ones(len(code_points), bool)
    is_valid_start[lengths.cumsum()[:, None] - np.arange(1, LONGEST_NGRAM)] = False
    is_valid_start = is_valid_start[: len(code_points) - overlap]
    offsets = lengths_to_offsets(lengths - overlap)
    buckets = np.empty((LONGEST_NGRAM, offsets[-1]), np.intp)
    hashes = np.ones(len(is_valid_start), np.uint32)
    for i in range(LONGEST_NGRAM):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[i : i + len(is_valid_start)]
        ) * _MULTIPLIER
        buckets[i] = (hashes >> (32 - BUCKET_BITS))[is_valid_start]
    return buckets, offsets
