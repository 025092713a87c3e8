import random
import zlib
from itertools import accumulate, product

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from meterhouse.llm import queries
from meterhouse.llm.bpe import WordBpe
from meterhouse.llm.bpe_trie import PrefixEncoder
from meterhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from meterhouse.llm.token_store import read_token_store, write_token_store
from meterhouse.llm.vocabulary import read_tokenizer
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    generate_text,
    read_stored_rows,
)


def load_reference_tokenizer(name):
    return Tokenizer.from_str(read_tokenizer(name))


def encode_text(tokenizer, text):
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


def tangled_rows():
    rng = random.Random(5)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0 　'.!<>1²aaAßΣİé漢😀́",
        "'s",
        "'LL",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(1500)]
    return rows + make_edge_case_rows()


@pytest.mark.parametrize("seed", range(25))
def test_trie_encoder_matches_reference_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b", "a</w>", "b</w>"], []
    while len(merges) < 20:
        left, right = rng.choices(tokens, k=2)
        if not left.endswith("</w>") and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    reference = models.BPE(vocab, merges, end_of_word_suffix="</w>")
    words = [
        "".join(letters) for n in range(1, 10) for letters in product("ab", repeat=n)
    ]
    expected = {
        word: [token.id for token in reference.tokenize(word)] for word in words
    }
    assert dict(PrefixEncoder(vocab, merges, "</w>").encode(words)) == expected


@pytest.mark.parametrize("packed", [False, True])
def test_encode_and_decode_match_reference_tokenizer(spark, packed):
    rows = tangled_rows()
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    bpe = WordBpe(WORD_TOKENIZER, packed)
    encoded_df = make_documents_df(spark, rows).select(
        "text", bpe.encode("text").alias("ids")
    )
    result = encoded_df.select("*", bpe.decode("ids"), bpe.round_trip("text")).collect()
    assert len(result) == len(rows)
    for text, ids, decoded, round_trip in result:
        assert round_trip == (ids, decoded)
        expected = encode_text(reference, text)
        assert tuple(np.frombuffer(ids, "<u4") if packed else ids) == expected
        assert decoded == reference.decode(expected, skip_special_tokens=False)
    assert (
        make_documents_df(spark, []).select(bpe.decode(bpe.encode("text"))).collect()
        == []
    )


def test_restore_returns_readable_text_and_skips_unknown_ids(spark):
    bpe = WordBpe(WORD_TOKENIZER)
    ids = F.concat(bpe.encode(F.lit("Größere  Wörter, 漢!")), F.lit([-1, None, 99_999]))
    row = spark.range(1).select(bpe.restore(ids), bpe.decode(F.lit(None))).first()
    assert tuple(row) == ("größere wörter , 漢 !", "")


def test_token_counts_match_reference_on_stored_documents(spark, small_inputs):
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    rows = read_stored_rows(small_inputs, "documents", "doc_id", "text")
    result_df = queries.bpe_round_trip(spark, small_inputs).select("doc_id", "n_tokens")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(encode_text(reference, text))) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "store"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_store(
            make_documents_df(spark, tangled_rows()[::-1]),
            str(store_dir),
            BYTE_TOKENIZER,
            end_id=0,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return store_dir


def test_store_contains_reference_ids_in_order_with_contiguous_offsets(spark, store):
    reference = load_reference_tokenizer(BYTE_TOKENIZER)
    rows = sorted(
        read_token_store(spark, str(store)).collect(), key=lambda row: row.start
    )
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in rows
    ) == to_multiset(
        (doc_id, *encode_text(reference, text), 0) for doc_id, text in tangled_rows()
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert spark.read.parquet(str(store / "shards")).count() > 1


def test_reads_documents_by_id(spark, store):
    expected_df = read_token_store(spark, str(store)).filter("doc_id IN (7, 9006)")
    assert to_multiset(
        read_token_store(spark, str(store), [7, 9006, 8000])
    ) == to_multiset(expected_df)
    assert (
        expected_df.count() == 4
        and read_token_store(spark, str(store), []).collect() == []
    )


def test_frames_decompress_independently_and_dictionary_reduces_size(spark, store):
    dictionary = spark.read.parquet(str(store / "dictionary")).first().dictionary
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    pack = spark.read.parquet(str(store / "packs")).filter("shard = 1").first()
    frames = [pack.frames[entry.offset :][: entry.length] for entry in pack["index"]]
    frames_without_dictionary = [
        zstandard.compress(decompressor.decompress(frame)) for frame in frames
    ]
    assert sum(map(len, frames)) < sum(map(len, frames_without_dictionary))


def test_rejects_dictionary_mismatch_and_store_overwrite(spark, store, tmp_path):
    dictionary_df = spark.read.parquet(str(store / "dictionary"))
    dictionary_df.withColumn("dictionary", F.lit(b"another")).write.parquet(
        str(tmp_path / "dictionary")
    )
    for table in ("packs", "shards"):
        (tmp_path / table).symlink_to(store / table)
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_store(spark, str(tmp_path)).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            make_documents_df(spark, []), str(store), BYTE_TOKENIZER, end_id=0
        )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 5))]])
def test_store_handles_too_few_dictionary_samples_and_end_id_above_uint16(
    spark, tmp_path, rows
):
    write_token_store(
        make_documents_df(spark, rows), str(tmp_path), BYTE_TOKENIZER, end_id=70_000
    )
    result = read_token_store(spark, str(tmp_path)).collect()
    expected = [
        (*encode_text(load_reference_tokenizer(BYTE_TOKENIZER), text), 70_000)
        for _, text in rows
    ]
    assert [tuple(np.frombuffer(row.ids, "<u4")) for row in result] == expected


def test_token_store_round_trip_on_stored_documents(spark, small_inputs):
    reference = load_reference_tokenizer(BYTE_TOKENIZER)
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_stored_rows(small_inputs, "documents", "doc_id", "text")
    ):
        ids = np.array([*encode_text(reference, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(
        queries.token_store_round_trip(spark, small_inputs)
    ) == to_multiset(expected)
