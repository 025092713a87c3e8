"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Nodes that share one of their rarer PartEnum signatures are candidates.
3. Overlapping candidate buckets are merged into *groups*, so each set is shuffled to only a few
   groups regardless of how many signatures it shares.
4. :mod:`meterhouse.llm.tiles` runs exact comparisons within each group, in tasks of bounded size.
"""

from collections import deque
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    run_start_mask,
    parent_indices,
)
from meterhouse.llm.blocks import BLOCK_BYTES, Block, map_blocks, materialize_blocks
from meterhouse.llm.components import with_component
from meterhouse.llm.counting import lookup_key_counts, with_key_counts
from meterhouse.llm.lookups import enrich_with_lookup, join_with_bloom_filter, join_wide
from meterhouse.llm.partenum import compute_signatures
from meterhouse.llm.tasks import encode_utf8
from meterhouse.llm.tiles import SLICE_SETS, cluster_within_groups
from meterhouse.llm.words import split_words
from meterhouse.sources.folders import write_new_parquet
from meterhouse.sources.scratch import materialize, new_scratch_path, scratch_scope

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# The seed used by Spark's xxhash64.
_SPARK_SEED = 42
_SHINGLE_SET_SCHEMA = """
    node long, doc_id long, text_hash long, n_shingles long, digest binary,
    is_candidate boolean, shingles binary, signatures array<long>
"""


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
    slice_sets: int = SLICE_SETS,
) -> DataFrame:
    """Transitively cluster documents whose Jaccard similarity is at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle
    counts as one shingle. A null or blank text has no shingles and matches nothing.

    Every input row, including duplicates, yields ``doc_id``, ``text_hash``, ``n_shingles``,
    ``component_id`` (the cluster's minimum id, or null if all its ids are null), ``component_size``
    and ``is_first``, which marks the cluster's first text by id, nulls last. Equal ids alone do
    not cluster rows. ``block_bytes`` and ``slice_sets`` only affect how the work is partitioned.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if shingle_words < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    spark = docs.sparkSession
    path = new_scratch_path(docs.sparkSession)
    # The blocks are a copy of the corpus, so free them as soon as the shingle sets are written.
    with scratch_scope(spark):
        write_new_parquet(
            _build_shingle_set_rows(
                materialize_blocks(docs, block_bytes), shingle_words, ratio
            ),
            path,
        )
    shingle_sets = spark.read.schema(_SHINGLE_SET_SCHEMA).parquet(path)
    components = _cluster_candidates(
        shingle_sets.filter("is_candidate"), ratio, slice_sets
    )

    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    nodes = shingle_sets.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.min(sort_key).alias("first"),
        F.count("*").alias("copies"),
    )
    nodes = materialize(with_component(nodes, components))
    clusters = nodes.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("component_size"),
        F.count("*").alias("nodes"),
    )
    cluster_by_digest = enrich_with_lookup(
        nodes.drop("node", "first"), clusters, "component", "nodes"
    )
    doc_digests = shingle_sets.select("digest", "doc_id", "text_hash", "n_shingles")
    return enrich_with_lookup(
        doc_digests, cluster_by_digest, "digest", "copies"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the first row by id of each :func:`cluster_near_duplicates` cluster, with all columns.

    Texts without words are all kept. Ties between rows with the same id and text break arbitrarily.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, threshold).filter(
        "component_size > 1"
    )
    key_counts = clusters.groupBy(
        F.array("doc_id", "text_hash").alias("key"), "is_first"
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1").drop("count")
    )
    join_key = F.array(F.col("doc_id").cast("long"), F.xxhash64(encode_utf8("text")))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    deduped = join_with_bloom_filter(keyed_docs, duplicate_keys, "key", "left_anti")
    # A second scan is only needed to restore first rows that have duplicates with equal id and text.
    keys_to_restore = materialize(duplicate_keys.filter("is_first"))
    if not keys_to_restore.isEmpty():
        deduped = deduped.union(
            join_with_bloom_filter(
                keyed_docs, keys_to_restore, "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _shingle_sets(block: Block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
    words = split_words(block.texts)
    (ngrams,) = deque(words.ngrams(shingle_words), maxlen=1)
    is_shingle = words.positions() >= shingle_words - 1
    is_shingle[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    hashes = ngrams[is_shingle]
    offsets = lengths_to_offsets(is_shingle)[words.bounds]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes) | run_start_mask(
        parent_indices(offsets)
    )
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def _build_shingle_set_rows(
    blocks: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Build one row per document. Only a candidate set's first row in a block stores the set."""

    def extract_signatures(block: Block) -> np.ndarray:
        return compute_signatures(
            *_shingle_sets(block, shingle_words), threshold
        ).values

    def build_rows(block: Block) -> Iterator[dict]:
        hashes, offsets = _shingle_sets(block, shingle_words)
        sizes = np.diff(offsets)
        nodes = block.number + np.arange(len(block.doc_ids))
        # Empty sets must not match each other, so use the node id as their digest.
        digests = pa.array(
            xxhash.xxh3_128_digest(hashes[start:end]) if end > start else node.tobytes()
            for node, (start, end) in zip(nodes, pairwise(offsets))
        )
        is_first_occurrence = run_start_mask(
            np.maximum.accumulate(digests.dictionary_encode().indices.to_numpy())
        )

        signatures = compute_signatures(hashes, offsets, threshold)
        signature_mask = signatures.needed(lookup_key_counts(block, signatures.values))
        signature_mask &= np.repeat(
            is_first_occurrence[signatures.set_of_entry], np.diff(signatures.bounds)
        )
        entry_offsets = np.searchsorted(
            signatures.set_of_entry, np.arange(len(offsets))
        )
        signature_offsets = lengths_to_offsets(signature_mask)[
            signatures.bounds[entry_offsets]
        ]
        is_candidate = np.diff(signature_offsets) > 0
        texts = (block.data[start:end] for start, end in pairwise(block.bounds))
        text_hashes = [xxhash.xxh64_intdigest(text, _SPARK_SEED) for text in texts]
        candidate_hashes = hashes[np.repeat(is_candidate, sizes)]
        yield {
            "node": nodes,
            "doc_id": block.doc_ids,
            "text_hash": np.array(text_hashes, np.uint64).view(np.int64),
            "n_shingles": sizes,
            "digest": digests,
            "is_candidate": is_candidate,
            "shingles": to_binary_array(
                candidate_hashes, lengths_to_offsets(sizes * is_candidate)
            ),
            "signatures": to_list_array(
                signatures.values[signature_mask].view(np.int64), signature_offsets
            ),
        }

    return map_blocks(
        with_key_counts(blocks, extract_signatures), build_rows, _SHINGLE_SET_SCHEMA
    )


def _cluster_candidates(
    candidates: DataFrame, threshold: Fraction, slice_sets: int
) -> DataFrame:
    """Return the connected components of the candidates' similarity graph."""
    nodes = candidates.groupBy("digest").agg(F.min("node"), F.min("n_shingles"))
    nodes = materialize(nodes.drop("digest").toDF("node", "size"))
    members = materialize(
        _group_by_signature(join_wide(candidates, nodes, "node")).join(nodes, "node")
    )
    return cluster_within_groups(
        members, candidates.select("node", "shingles"), threshold, slice_sets
    )


def _group_by_signature(nodes: DataFrame) -> DataFrame:
    """Return ``group`` and ``node`` rows such that nodes with a common signature share a group.

    A bucket's leader is its minimum node, and a node's parent is the minimum leader of its buckets.
    Each bucket is assigned to its leader's grandparent. This puts a dense cluster of near
    duplicates in one group, while a long chain of buckets stays split across many.
    """
    postings = nodes.select("node", F.explode("signatures").alias("signature"))
    buckets = postings.groupBy("signature").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    members = enrich_with_lookup(
        postings, buckets.filter("size > 1"), "signature", "size"
    )
    members = materialize(members.select("node", "group").distinct())
    parents = members.groupBy("node").agg(F.min("group")).toDF("group", "above")
    leaders = members.select(F.col("group").alias("leader")).distinct()
    leader_parents = leaders.join(parents.toDF("leader", "group"), "leader")
    grandparents = enrich_with_lookup(leader_parents, parents, "group").select(
        F.col("leader").alias("group"), "above"
    )
    return (
        enrich_with_lookup(members, grandparents, "group")
        .select(F.col("above").alias("group"), "node")
        .distinct()
    )
