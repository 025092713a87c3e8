import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from meterhouse.llm import lookups, queries, tiles
from meterhouse.llm.arrays import lengths_to_offsets
from meterhouse.llm.components import connected_components
from meterhouse.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from meterhouse.llm.partenum import compute_signatures
from meterhouse.sources.scratch import materialize
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    mutate_text,
    make_documents_df,
    generate_text,
    read_stored_rows,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "component_size"


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def brute_force_components(rows, shingle_size, threshold_percent):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in tokenized_docs
    ]

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= threshold_percent * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    for (doc_id, _), shingles, members in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges)
    ):
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), len(members)


def make_near_duplicate_rows():
    """Build near-threshold variants, overlapping excerpts, shared boilerplate and exact duplicates."""
    original = generate_text(1, 200)
    boilerplate = generate_text(2, 100)
    source_words = generate_text(3, 400).split(" ")
    texts = [mutate_text(original, 1 + n % 5, n) for n in range(90)]
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [f"{boilerplate} {generate_text(100 + n, 3 + n)}" for n in range(40)]
    texts += [generate_text(4, 12)] * 60 + [
        generate_text(500 + n, n) for n in range(30)
    ]
    ids = random.Random(0).sample(range(5000), len(texts))
    return sorted(zip(ids, texts), key=lambda row: row[0] % 7) + make_edge_case_rows()


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)])
def test_sets_at_threshold_share_required_signature_regardless_of_frequency(threshold):
    rng, sets = np.random.default_rng(0), []
    for union_size in range(10, 400):
        elements = rng.integers(2**64, size=union_size, dtype=np.uint64)
        num_differing = int(union_size * (1 - threshold))
        num_left_only = rng.choice([0, num_differing // 2, num_differing])
        sets += [
            elements[: union_size - num_differing + num_left_only],
            elements[num_left_only:],
        ]
    signatures = compute_signatures(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets))), threshold
    )
    occurrences = Counter(signatures.values)
    counts = np.array([occurrences[value] for value in signatures.values])
    required = signatures.needed(counts + (signatures.values % 3 == 0) * 100)
    set_ids = np.repeat(signatures.set_of_entry, np.diff(signatures.bounds))[required]
    pair_signature_counts = Counter(zip(set_ids // 2, signatures.values[required]))
    assert {
        pair for (pair, _), count in pair_signature_counts.items() if count == 2
    } == set(range(len(sets) // 2))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 100)])
def test_clusters_match_brute_force(spark, width, percent):
    rows = make_near_duplicate_rows()
    result = cluster_near_duplicates(
        make_documents_df(spark, rows), width, percent / 100, block_bytes=30_000
    )
    assert to_multiset(result.select(*COLUMNS)) == to_multiset(
        brute_force_components(rows, width, percent)
    )


def test_small_tiles_and_salted_joins_preserve_all_edges(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    original = generate_text(1, 200)
    # Each variant meets the threshold with the original (the last row), but with no other variant.
    rows = [(n, mutate_text(original, 3 + n % 2, n)) for n in range(40)] + [
        (40, original)
    ]
    result = cluster_near_duplicates(
        make_documents_df(spark, rows), 3, 0.9, slice_sets=3
    )
    expected = to_multiset(brute_force_components(rows, 3, 90))
    assert (
        to_multiset(result.select(*COLUMNS)) == expected
        and max(row[3] for row in expected) > 20
    )


@pytest.fixture
def probes_per_pass(monkeypatch):
    """Record how many sets are probed against their group in each pass after the chained tiles."""
    probe_counts = []
    original_across = tiles._TilePartitioner.across

    def across_spy(self, probes, others):
        probe_counts.append(probes.count())
        return original_across(self, probes, others)

    monkeypatch.setattr(tiles._TilePartitioner, "across", across_spy)
    return probe_counts


def assert_exact_similar_pairs(spark, sets):
    rows = [
        (0, n, len(elements), np.array(list(elements), "<u8").tobytes())
        for n, elements in enumerate(sets)
    ]
    group_df = spark.createDataFrame(
        rows, "group long, node long, size long, shingles binary"
    )
    group_df = materialize(group_df.coalesce(1))
    members = group_df.drop("shingles")
    shingles = group_df.select("node", "shingles")
    pairs = combinations(enumerate(sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 10 * len(a & b) >= 9 * len(a | b)]
    expected = enumerate(map(min, find_connected_components(len(sets), edges)))
    result = tiles.cluster_within_groups(
        members, shingles, Fraction(9, 10), slice_sets=10
    )
    assert to_multiset(result) == to_multiset(
        pair for pair in expected if pair[0] != pair[1]
    )


def make_variant(seed, num_changes):
    """Return the integers 0-99 with ``num_changes`` replaced by values unique to this seed."""
    retained = random.Random(seed).sample(range(100), 100 - num_changes)
    return {*retained, *range(1000 * (seed + 1), 1000 * (seed + 1) + num_changes)}


def test_variants_similar_only_to_original_cluster_via_hub(spark, probes_per_pass):
    assert_exact_similar_pairs(
        spark, [*(make_variant(n, 5) for n in range(200)), make_variant(0, 0)]
    )
    assert len(probes_per_pass) == 1 and probes_per_pass[0] <= 8


def test_template_variants_skip_pairwise_comparison(spark, probes_per_pass):
    assert_exact_similar_pairs(spark, [make_variant(n, 6) for n in range(200)])
    assert len(probes_per_pass) == 1 and probes_per_pass[0] <= 8


def test_finds_remaining_edges_after_pruning_isolated_sets(spark, probes_per_pass):
    sets = [make_variant(n, 12) for n in range(100)]
    # Add a near-duplicate exactly at the threshold for twenty sets, and just below it for ten.
    sets += [
        set(sorted(elements)[10 + (n >= 20) :]) for n, elements in enumerate(sets[:30])
    ]
    assert_exact_similar_pairs(spark, sets)
    # Only the thirty pairs remain, minus the pair that forms the largest component.
    assert probes_per_pass[1:] == [58]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:90])), (3, " ".join(words[11:]))]
    result = cluster_near_duplicates(make_documents_df(spark, rows), 1, 0.9).select(
        "doc_id", "component_id"
    )
    assert dict(result.collect()) == {1: 1, 2: 1, 3: 3}


def test_connected_components_handles_paths_stars_and_cycles(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(60, 120), 60)),
        (199, 199),
    ]
    edges += [(150, n) for n in range(120, 150)]
    edges += [tuple(rng.sample(range(151, 199), 2)) for _ in range(35)]
    expected = {
        node: min(component)
        for node, component in enumerate(find_connected_components(200, edges))
    }
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(1)
    )
    assert to_multiset(result) == to_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1], ids=["broadcast", "salted"])
def test_deduplication_keeps_one_row_per_cluster_with_all_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    original = generate_text(1, 200)
    rows = [
        (3, original),
        (2, mutate_text(original, 2, 1)),
        (4, mutate_text(original, 30, 2)),
    ]
    rows += make_edge_case_rows()
    duplicates = [
        (3, original),
        (9005, "ONE"),
        (9006, generate_text(901, 60)),
        (None, generate_text(902, 60)),
    ]
    duplicates.append((2**63 - 1, generate_text(904, 30)))
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert to_multiset(deduped_df) == to_multiset(
        make_documents_df(spark, rows)
    ) - to_multiset(make_documents_df(spark, duplicates))
    assert deduped_df.columns == make_documents_df(spark, rows).columns


def test_deduplication_avoids_shuffling_text_when_rows_are_unique(spark):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [(n, generate_text(n % 2, 50)) for n in range(6)])
    )
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset([(0,), (1,)])


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_jaccard_components_query_matches_brute_force(spark, small_inputs):
    rows = read_stored_rows(small_inputs, "documents", "doc_id", "text")
    assert to_multiset(queries.jaccard_components(spark, small_inputs)) == to_multiset(
        brute_force_components(rows, 3, 90)
    )
