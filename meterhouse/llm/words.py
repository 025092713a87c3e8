"""Tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterhouse.llm.arrays import lengths_to_offsets, mix64, concat_ranges

# Odd multiplier that makes the n-gram hash sensitive to token order.
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Flattened, dictionary-encoded tokens for a batch of texts."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each token within its text."""
        return concat_ranges(0, np.diff(self.bounds))

    def ngrams(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield the 64-bit hashes of the n-grams ending at each token, for n from 1 to ``max_n``.

        N-grams near the start of a text are truncated to the available tokens.
        """
        vocab_hashes = map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist())
        hashes = unigrams = np.fromiter(vocab_hashes, np.uint64, len(self.distinct))[
            self.indices
        ]
        text_starts = self.bounds[:-1][np.diff(self.bounds) > 0]
        yield hashes
        for _ in range(1, max_n):
            hashes = mix64(np.roll(hashes, 1) * _STEP + unigrams)
            hashes[text_starts] = unigrams[text_starts]
            yield hashes


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Tokenize UTF-8 texts on ASCII whitespace, lowercasing A-Z first if ``lower`` is set."""
    strings = texts.cast(pa.binary()).view(pa.string())
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower else strings
    )
    tokens = token_lists.flatten().view(pa.binary())
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    words = Words.of(
        tokens.filter(non_empty),
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )
    # Free memory for the next NumPy step. Arrow's pool would retain several times the input size.
    del token_lists, tokens
    pa.default_memory_pool().release_unused()
    return words
