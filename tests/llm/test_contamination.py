import random
from collections import Counter

import pytest
import regex

from meterhouse.llm import contamination, lookups, queries
from meterhouse.llm.contamination import (
    find_benchmark_matches,
    drop_contaminated,
    join_within_hamming_radius,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    mutate_text,
    make_documents_df,
    generate_text,
    read_stored_rows,
)


def get_shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").upper())
    return (
        [" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
        if words
        else []
    )


def brute_force_best_windows(text, items):
    """Find the highest-scoring window for each matching benchmark item by exhaustive search."""

    def total_weight(shingles):
        return sum(len(shingle) * count for shingle, count in shingles.items())

    doc_shingles, matches = get_shingles(text), []
    for item_id, item_shingles in items:
        if item_shingles.keys().isdisjoint(doc_shingles):
            continue
        size = item_shingles.total()
        windows = [
            Counter(doc_shingles[i : i + size])
            for i in range(max(1, len(doc_shingles) - size + 1))
        ]
        scores = [
            total_weight(window & item_shingles) / total_weight(window | item_shingles)
            for window in windows
        ]
        if max(scores) >= 0.8:
            matches.append((item_id, max(scores), scores.index(max(scores))))
    return tuple(matches)


def count_item_shingles(items):
    return [
        (item_id, Counter(get_shingles(text))) for item_id, text in dict(items).items()
    ]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


BENCHMARK_ITEMS = [
    (None, generate_text(70, 12)),
    *((n, generate_text(71 + n, 10 + 12 * n)) for n in range(8)),
]
BENCHMARK_ITEMS += [
    (8, "große Straße"),
    (9, "yes no " * 10),
    (10, None),
    (11, "?!"),
    (12, BENCHMARK_ITEMS[3][1]),
]


def make_contaminated_rows():
    passages = [text for _, text in BENCHMARK_ITEMS if text]
    passages += [text.upper().replace(" ", " -\n") for text in passages]
    passages += [
        mutate_text(text, 1 + n % 2, n) for n, text in enumerate(passages[3:9] * 4)
    ]
    passages += [" ".join(text.split(" ")[2:]) for text in passages[:9]]
    texts = [
        f"{generate_text(n, n % 4 * 9)} {text} {generate_text(200 + n, 7)}"
        for n, text in enumerate(passages)
    ]
    texts += (
        passages
        + [" ".join(passages[:4] * 2)]
        + [generate_text(300 + n, 80) for n in range(20)]
    )
    return list(enumerate(texts)) + [(None, texts[0]), (0, texts[0]), (0, texts[1])]


@pytest.mark.parametrize("broadcast_bytes", [10**6, -1], ids=["broadcast", "salted"])
def test_benchmark_matches_equal_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_contaminated_rows() + make_edge_case_rows()
    items = count_item_shingles(BENCHMARK_ITEMS)
    result = find_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS * 2)
    ).collect()
    expected = [
        (doc_id, brute_force_best_windows(text, items)) for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.matches))) for row in result
    ) == to_multiset(expected)
    assert sum(match[1] < 1 for _, matches in expected for match in matches) > 10


@pytest.mark.parametrize(("radius", "blocks"), [(17, 6), (3, 4)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius, blocks):
    rng = random.Random(4)

    def flip_bits(value, num_bits):
        flipped = value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        return (flipped + 2**63) % 2**64 - 2**63

    indexed = [(n % 2, flip_bits(0, 32)) for n in range(20)]
    probes = [
        (0, flip_bits(value, radius + n % 3 - 1))
        for _, value in indexed
        for n in range(60)
    ]
    tables = (
        spark.createDataFrame(rows, "size int, key long").selectExpr(
            "*", "key AS fingerprint"
        )
        for rows in (probes, indexed)
    )
    assert set(to_multiset(join_within_hamming_radius(*tables, radius, blocks))) == {
        (probe, value)
        for size, value in indexed
        for probe_size, probe in probes
        if size == probe_size and ((probe ^ value) % 2**64).bit_count() <= radius
    }


def test_drop_contaminated_preserves_clean_rows_without_python_udfs(spark, monkeypatch):
    plans = []
    original_materialize = contamination.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(contamination, "materialize", materialize_spy)
    contaminated_rows = [
        (9006, BENCHMARK_ITEMS[2][1]),
        (None, f"{generate_text(1, 40_000)} {BENCHMARK_ITEMS[1][1]}"),
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, make_edge_case_rows() + contaminated_rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert to_multiset(materialize_spy(clean_df)) == to_multiset(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert not regex.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_benchmark_matches(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = find_benchmark_matches(
        make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
    )
    assert result.collect() == [(1, [])]


def test_contamination_query_matches_brute_force(spark, small_inputs):
    items = count_item_shingles(
        sorted(read_stored_rows(small_inputs, "benchmark", "item_id", "text"))
    )
    expected = [
        (
            doc_id,
            ",".join(str(match[0]) for match in brute_force_best_windows(text, items)),
        )
        for doc_id, text in read_stored_rows(
            small_inputs, "documents", "doc_id", "text"
        )
    ]
    report = queries.benchmark_contamination(spark, small_inputs)
    assert to_multiset(report.select("doc_id", "items")) == to_multiset(expected)
    assert any(item_ids for _, item_ids in expected)
