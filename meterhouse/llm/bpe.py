"""Encode text to token ids and decode it, for byte-level BPE with an end-of-word suffix.

The tokenizers library is only used to normalise and pre-tokenize each distinct word, as configured
in the tokenizer file. Merges are applied by :mod:`meterhouse.llm.bpe_trie`. No shuffle is needed.
"""

import json
import re
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    to_list_array,
)
from meterhouse.llm.bpe_trie import PrefixEncoder
from meterhouse.llm.tasks import (
    MEGABYTE,
    decode_utf8,
    chunked_udf,
    broadcast_model,
    encode_utf8,
)
from meterhouse.llm.vocabulary import PACKED_ID_DTYPE, WordCache, read_tokenizer
from meterhouse.llm.words import split_words

_CHUNK_BYTES = 2 * MEGABYTE


class WordBpe:
    """A BPE tokenizer loaded from a file, with encoding and decoding as column expressions.

    Ids are an ``array<int>`` or, if ``packed``, a binary of little-endian 32-bit integers.
    """

    def __init__(self, path: str, packed: bool = False):
        config = json.loads(read_tokenizer(path))
        model = config["model"]
        eow_suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not eow_suffix:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        self._id_type = "binary" if packed else "array<int>"
        self._encoder = broadcast_model(_TextEncoder(config, packed))
        vocab = model["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = sorted(vocab, key=vocab.get)
        char_to_byte = _byte_alphabet() | {" ": ord(" ")}
        token_bytes = (
            bytes(map(char_to_byte.get, token.replace(eow_suffix, " ")))
            for token in tokens
        )
        self._spelled = broadcast_model(
            _Decoder(pa.array(token.encode() for token in tokens), b" ")
        )
        self._readable = broadcast_model(_Decoder(pa.array(token_bytes), b""))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text without adding special tokens. Null or blank text yields no ids.

        A special token that appears literally in the text is encoded as its own id.
        """
        encoder = self._encoder
        encode_udf = chunked_udf(
            lambda texts: encoder.value.encode(texts), self._id_type, _CHUNK_BYTES
        )
        return encode_udf(encode_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Convert ids to their raw vocabulary tokens, joined by spaces.

        Null and unknown ids are skipped, and a null sequence decodes to an empty string.
        """
        return self._decode_by(self._spelled, ids)

    def restore(self, ids: Column | str) -> Column:
        """Like :meth:`decode`, but detokenize to normalised, space-separated words."""
        return F.rtrim(F.make_valid_utf8(self._decode_by(self._readable, ids)))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        encoder, decoder = self._encoder, self._spelled

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            decoded = decoder.value.decode(ids).view(pa.string())
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return_type = f"struct<ids: {self._id_type}, decoded: string>"
        return chunked_udf(encode_and_decode, return_type, _CHUNK_BYTES)(
            encode_utf8(text)
        )

    def _decode_by(self, decoder: Broadcast, ids: Column | str) -> Column:
        empty_ids = F.lit(b"") if self._id_type == "binary" else F.array()
        decode_udf = chunked_udf(
            lambda sequences: decoder.value.decode(sequences), "binary"
        )
        return decode_udf(F.coalesce(ids, empty_ids).cast(self._id_type)).cast("string")


class _Decoder(NamedTuple):
    spellings: pa.Array
    separator: bytes

    def decode(self, sequences: pa.Array) -> pa.Array:
        if pa.types.is_nested(sequences.type):
            ids = sequences.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(sequences.value_lengths().to_numpy())
        else:
            data, offsets = flatten_binary(sequences)
            ids = data.view(PACKED_ID_DTYPE)
            offsets = offsets // PACKED_ID_DTYPE.itemsize
        unknown_indices = np.flatnonzero((ids < 0) | (ids >= len(self.spellings)))
        tokens = self.spellings.take(np.delete(ids, unknown_indices))
        token_lists = to_list_array(
            tokens, offsets - np.searchsorted(unknown_indices, offsets)
        )
        return pc.binary_join(token_lists, self.separator)


class _TextEncoder:
    """Worker-side encoder holding the merge tables, pre-tokenization rules and word cache."""

    def __init__(self, config: dict, packed: bool):
        self._packed = packed
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._prefixes = PrefixEncoder(
            model["vocab"], merges, model["end_of_word_suffix"]
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(json.dumps(config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        if self._pieces("a b\nc") != ["a", "b", "c"]:
            raise ValueError("the tokenizer must split at white space and drop it")
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._memo.encode(
            split_words(texts, lower=False), self._encode_words
        )
        return (
            to_binary_array(ids, offsets)
            if self._packed
            else to_list_array(ids.view("<i4"), offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_pieces = [self._pieces(word) for word in decode_utf8(words)]
        unique_pieces = {
            piece
            for pieces in word_pieces
            for piece in pieces
            if isinstance(piece, str)
        }
        # Many cache misses differ from a cached word only in case or punctuation.
        alpha_pieces = [
            piece for piece in unique_pieces if piece.isascii() and piece.isalpha()
        ]
        cached_ids = self._memo.get(pa.array(alpha_pieces, pa.binary())).to_pylist()
        piece_to_ids = {
            piece: ids for piece, ids in zip(alpha_pieces, cached_ids) if ids
        }
        encoded = self._prefixes.encode(sorted(unique_pieces - piece_to_ids.keys()))
        piece_to_ids |= {piece: array("I", ids) for piece, ids in encoded}
        piece_to_ids |= {
            token_id: array("I", [token_id]) for token_id in self._special.values()
        }
        return pa.array(
            [
                b"".join([piece_to_ids[piece] for piece in pieces])
                for pieces in word_pieces
            ],
            pa.binary(),
        )

    def _pieces(self, word: str) -> list[str | int]:
        """Pre-tokenize a word into byte-level pieces, with special tokens replaced by their ids."""
        pieces = []
        for part in self._at_special.split(word):
            if part in self._special:
                pieces.append(self._special[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pieces += [
                    piece for piece, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pieces


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
