"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007).

The model is fully distributed. Documents are exploded into n-grams, which are joined to
hash-partitioned count tables, and the word scores are summed per document.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import lengths_to_offsets, parent_indices
from meterhouse.llm.blocks import BLOCK_BYTES, Block, map_blocks, materialize_blocks
from meterhouse.llm.counting import lookup_key_counts, with_key_counts
from meterhouse.llm.words import Words, split_words

ORDER = 3
BACKOFF = 0.4


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backed_off``, ``log10_score`` and ``perplexity`` per row.

    Text is split on ASCII whitespace, with A to Z lowercased. A word's score is the count of the
    longest seen n-gram ending in it divided by the count of its context, multiplied by ``backoff``
    for each longer unseen n-gram. The unigram score is ``(count + 1) / (total words + 1)``.

    Counts come from ``corpus``. If it is omitted they come from ``docs``, leaving out the
    occurrence being scored; otherwise every n-gram would count as seen. Duplicate rows are all
    counted. Null or blank text has no words, a score of 0 and a null perplexity.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    self_count = int(corpus is None)

    def extract_keys(block: Block) -> np.ndarray:
        return _ngram_keys(split_words(block.texts), order)

    def score_block(block: Block) -> Iterator[dict]:
        words = split_words(block.texts)
        counts = lookup_key_counts(block, _ngram_keys(words, order))
        counts -= self_count
        scores, backed_off = _word_scores(counts, words.positions(), order, backoff)
        doc_scores = np.bincount(
            parent_indices(words.bounds), np.log10(scores), len(block.doc_ids)
        )
        yield {
            "doc_id": block.doc_ids,
            "n_words": np.diff(words.bounds),
            "n_backed_off": np.diff(lengths_to_offsets(backed_off)[words.bounds]),
            "log10_score": doc_scores.astype(float),
        }

    corpus_blocks = None if corpus is None else materialize_blocks(corpus, block_bytes)
    joined = with_key_counts(
        materialize_blocks(docs, block_bytes), extract_keys, corpus_blocks
    )
    schema = "doc_id long, n_words long, n_backed_off long, log10_score double"
    perplexity = F.pow(10, -F.try_divide("log10_score", "n_words"))
    return map_blocks(joined, score_block, schema).withColumn("perplexity", perplexity)


def _ngram_keys(words: Words, order: int) -> np.ndarray:
    """Return all n-gram keys, shortest first. One empty n-gram per word gives the word count."""
    positions = words.positions()
    full_ngrams = (
        keys[positions >= context_len]
        for context_len, keys in enumerate(words.ngrams(order))
    )
    return np.concatenate([np.zeros(len(positions), np.uint64), *full_ngrams])


def _word_scores(
    counts: np.ndarray, positions: np.ndarray, order: int, backoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's score and whether its longest n-gram is unseen."""
    total_words, prev_counts, remaining = np.split(
        counts, [len(positions), 2 * len(positions)]
    )
    scores = (prev_counts + 1) / (total_words + 1)
    unseen = prev_counts == 0
    for context_len in range(1, order):
        idx = np.flatnonzero(positions >= context_len)
        ngram_counts, remaining = np.split(remaining, [len(idx)])
        rel_freq = ngram_counts / np.maximum(prev_counts[idx - 1], ngram_counts).clip(
            min=1
        )
        scores[idx], unseen[idx] = (
            np.where(ngram_counts > 0, rel_freq, backoff * scores[idx]),
            ngram_counts == 0,
        )
        prev_counts[idx] = ngram_counts
    return scores, unseen
