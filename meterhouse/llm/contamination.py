"""Detect benchmark contamination in documents using only Spark built-in functions.

1. Scan once for candidate windows: those of an item's size with enough benchmark shingles to
   possibly match an item of that size. No other window can pass the final step.
2. Compute 64-bit SimHash fingerprints for the candidate windows and the items.
3. Split fingerprints into blocks. Two that differ in at most ``radius`` bits have a block that
   differs in at most ``radius // blocks``, and the items are indexed under all such variants of
   each block. An equi-join therefore finds every pair within the radius.
4. Verify each pair with the exact weighted Jaccard similarity of its shingles.

After the scan, texts are keyed by digest, so duplicate documents are processed only once.
"""

from itertools import combinations, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.lookups import (
    enrich_with_lookup,
    join_with_bloom_filter,
    broadcast_or_salted_join,
)
from meterhouse.sources.scratch import materialize

_SIMHASH_BITS = 64


class MatchParams(NamedTuple):
    """Parameters for matching a document window to a benchmark item.

    At a similarity of 0.8, fingerprints differ in ten bits on average, and about 1 pair in 200
    falls outside the default radius. A verbatim copy always matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams = MatchParams()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``: the items it contains, with their best windows.

    A match has ``item_id``, ``similarity`` and a zero-based ``first_word``; ties go to the earliest
    window. Words are case-insensitive runs of letters and digits. Each occurrence of a shingle is
    weighted by its length. A text shorter than a shingle counts as one shingle, so such an item
    only matches a whole document. Null texts and texts without words match nothing. Duplicate
    documents are each reported, duplicate items are reported once, and ids may be null.
    """
    doc_digests = docs.select("doc_id", _text_digest())
    joined = broadcast_or_salted_join(
        doc_digests, _matches_by_text(docs, benchmark, params), "digest", "left"
    )
    return joined.select("doc_id", F.coalesce("matches", F.array()).alias("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams = MatchParams()
) -> DataFrame:
    """Drop rows for which :func:`find_benchmark_matches` finds a match, preserving all columns."""
    keyed_docs = docs.select(F.struct("*").alias("row"), _text_digest())
    contaminated = _matches_by_text(docs, benchmark, params)
    return join_with_bloom_filter(
        keyed_docs, contaminated, "digest", "left_anti"
    ).select("row.*")


def join_within_hamming_radius(
    probes: DataFrame, indexed: DataFrame, radius: int, num_blocks: int
) -> DataFrame:
    """Pair each probe's ``key`` with that of every ``indexed`` row within a Hamming radius.

    Both inputs need ``key``, ``size`` and ``fingerprint``. Only rows of equal size are paired.
    """
    bit_ranges = list(
        pairwise(block * _SIMHASH_BITS // num_blocks for block in range(num_blocks + 1))
    )
    max_width = max(end - start for start, end in bit_ranges)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // num_blocks + 1)
        for bits in combinations(range(max_width), num_flips)
    ]

    def explode_blocks(df: DataFrame) -> DataFrame:
        values = [
            F.shiftrightunsigned(
                F.shiftleft("fingerprint", _SIMHASH_BITS - end),
                _SIMHASH_BITS - end + start,
            )
            for start, end in bit_ranges
        ]
        return df.select("*", F.posexplode(F.array(*values)).alias("block", "value"))

    flip_mask = F.explode(
        F.expr(f"array({', '.join(f'{mask}L' for mask in flip_masks)})")
    )
    variants = explode_blocks(indexed).withColumn("flip", flip_mask)
    index = variants.selectExpr(
        "size",
        "block",
        "value ^ flip AS value",
        "fingerprint AS other",
        "key AS indexed",
    )
    pairs = explode_blocks(probes).join(index.hint("merge"), ["size", "block", "value"])
    within_radius = pairs.filter(F.expr("bit_count(fingerprint ^ other)") <= radius)
    return within_radius.select("key", "indexed").distinct()


def _matches_by_text(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams
) -> DataFrame:
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .distinct()
        .filter("size(words) > 0")
    )
    items = items.withColumn("size", _shingle_count(params.shingle_words))
    items = materialize(_with_features(items, params.shingle_words))
    candidate_windows = materialize(_find_candidate_windows(docs, items, params))

    texts = docs.select(_text_digest(), "text")
    candidate_docs = join_with_bloom_filter(
        texts, candidate_windows, "digest", "left_semi"
    ).dropDuplicates(["digest"])
    candidate_docs = candidate_docs.join(
        candidate_windows.hint("merge"), "digest"
    ).withColumn("words", _words())
    window_words = F.slice(
        "words", F.col("start") + 1, F.col("size") + params.shingle_words - 1
    )
    windows = candidate_docs.select("digest", "words", F.inline("spots")).withColumn(
        "words", window_words
    )
    windows = materialize(_with_features(windows, params.shingle_words).drop("words"))

    candidate_pairs = join_within_hamming_radius(
        _simhashes(windows), _simhashes(items), params.radius, params.blocks
    )
    item_features = items.selectExpr(
        "key AS indexed", "item_id", "features AS sought", "weight AS needed"
    )
    pairs = broadcast_or_salted_join(
        enrich_with_lookup(windows, candidate_pairs, "key"), item_features, "indexed"
    )
    pairs = pairs.withColumn("common", _weight(F.array_intersect("features", "sought")))
    similarity = F.expr("common / (weight + needed - common)")
    best_window = F.max(
        F.struct(similarity.alias("similarity"), (-F.col("start")).alias("earliness"))
    )
    match = F.struct(
        "item_id", "best.similarity", (-F.col("best.earliness")).alias("first_word")
    )
    return materialize(
        pairs.groupBy("digest", "item_id")
        .agg(best_window.alias("best"))
        .filter(F.col("best.similarity") >= params.threshold)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )


def _find_candidate_windows(
    docs: DataFrame, items: DataFrame, params: MatchParams
) -> DataFrame:
    """Return each ``digest`` with ``spots``, the ``size`` and ``start`` of its candidate windows.

    A matching window shares at least the threshold fraction of the item's weight. Each shingle is
    therefore scored by its maximum weight fraction in any item of a given size, and the scores in
    a window of that size must sum to at least the threshold.
    """
    shingle = _shingle_parts(F.col("at"), params.shingle_words)
    positions = F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("at")
    shingle_scores = (
        items.select("words", "size", "weight", positions)
        .groupBy(F.xxhash64(*shingle).alias("shingle"), "size")
        .agg(
            F.max(F.length(F.concat_ws(" ", *shingle)) / F.col("weight")).alias(
                "credit"
            )
        )
    )
    doc_shingles = (
        docs.select(_text_digest(), _words().alias("words"))
        .withColumn("size", _shingle_count(params.shingle_words))
        .select("*", positions)
        .select(
            "digest",
            "at",
            F.col("size").alias("total"),
            F.xxhash64(*shingle).alias("shingle"),
        )
    )
    hits = (
        join_with_bloom_filter(doc_shingles, materialize(shingle_scores), "shingle")
        .drop("shingle")
        .distinct()
    )

    # A window lies within its document, unless the document is shorter than the window.
    max_start = F.least("at", F.greatest(F.lit(0), F.col("total") - F.col("size")))
    starts = F.sequence(
        F.greatest(F.lit(0), F.col("at") - F.col("size") + 1), max_start
    )
    meets_threshold = F.col("credit") >= params.threshold - 1e-9
    hits_by_text = hits.groupBy("digest", "size").agg(
        F.sum("credit").alias("credit"),
        F.collect_list(F.struct("at", "total", "credit")).alias("hits"),
    )
    return (
        hits_by_text.filter(meets_threshold)
        .select("digest", "size", F.inline("hits"))
        .withColumn("start", F.explode(starts))
        .groupBy("digest", "size", "start")
        .agg(F.sum("credit").alias("credit"))
        .filter(meets_threshold)
        .groupBy("digest")
        .agg(F.collect_list(F.struct("size", "start")).alias("spots"))
    )


def _with_features(passages: DataFrame, shingle_words: int) -> DataFrame:
    """Add ``features`` from ``words``, their ``weight``, and a ``key`` hashing size and features.

    A feature is a shingle tagged with its occurrence index, so intersecting two feature sets is a
    multiset intersection, which takes the minimum count of each shingle.
    """
    shingles = F.transform(
        F.sequence(F.lit(0), _shingle_count(shingle_words) - 1),
        lambda i: F.array_join(F.slice("words", i + 1, shingle_words), " "),
    )
    numbered_shingles = F.transform(
        "features",
        lambda shingle, i: F.concat_ws(
            ":", shingle, i - F.array_position("features", shingle)
        ),
    )
    return (
        passages.withColumn("features", F.sort_array(shingles))
        .withColumn("features", numbered_shingles)
        .withColumns(
            {"weight": _weight(F.col("features")), "key": _digest("size", "features")}
        )
    )


def _simhashes(passages: DataFrame) -> DataFrame:
    """Compute each key's SimHash ``fingerprint``: a weighted bitwise majority of feature hashes."""
    features = passages.select("key", "size", F.explode("features").alias("feature"))
    weighted_hashes = features.withColumns(
        {"hash": F.xxhash64("feature"), "say": _length(features.feature)}
    )
    bit_exprs = (
        f"shiftleft(bigint(2 * sum(getbit(hash, {bit}) * say) > sum(say)), {bit})"
        for bit in range(_SIMHASH_BITS)
    )
    return weighted_hashes.groupBy("key", "size").agg(
        F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    )


def _length(feature: Column) -> Column:
    return F.instr(feature, ":") - 1


def _weight(features: Column) -> Column:
    return F.aggregate(
        features, F.lit(0).cast("long"), lambda acc, feature: acc + _length(feature)
    )


def _digest(*cols: Column | str) -> Column:
    return F.struct(
        F.xxhash64(*cols).alias("low"), F.xxhash64(F.lit(1), *cols).alias("high")
    )


def _text_digest() -> Column:
    return _digest(F.col("text").cast("string")).alias("digest")


def _words() -> Column:
    """Split ``text`` into words, upper-cased so that the German sharp s matches SS."""
    text = F.upper(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.filter(F.split(text, r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")


def _shingle_count(shingle_words: int) -> Column:
    return F.greatest(F.lit(1), F.size("words") - shingle_words + 1)


def _shingle_parts(start: Column, shingle_words: int) -> list[Column]:
    return [F.get("words", start + offset) for offset in range(shingle_words)]
