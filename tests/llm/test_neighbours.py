from collections import defaultdict

import numpy as np
import pytest

from meterhouse.llm import queries
from meterhouse.llm.multiprobe import LshParams, MultiprobeIndex
from meterhouse.llm.neighbours import nearest_neighbours
from tests.llm.corpora import read_stored_rows

SCHEMA = "vec_id long, embedding array<double>, score string"


def make_vectors_df(spark, rows):
    return spark.createDataFrame([(*row, "theirs") for row in rows], SCHEMA).coalesce(2)


def compute_recall(result_df, rows, k):
    """Return the query count and mean recall@k, asserting that scores and ranks are correct."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], float)
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    recalls = []
    for query_id, ranked in neighbours_by_query.items():
        exact_scores = dict(zip(ids, matrix @ matrix[ids == query_id][0]))
        del exact_scores[query_id]
        assert [row.rank for row in ranked] == list(range(1, k + 1))
        assert ranked == sorted(ranked, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in ranked] == pytest.approx(
            [exact_scores[r.vec_id] for r in ranked]
        )
        true_top_k = sorted(exact_scores, key=exact_scores.get)[-k:]
        recalls.append(len({row.vec_id for row in ranked} & set(true_top_k)) / k)
    return len(recalls), np.mean(recalls)


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(count // 50, 24))
    points = centres[np.arange(count) % len(centres)] + 0.15 * rng.normal(
        size=(count, 24)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("shape", ["clustered", "uneven lengths"])
def test_recall_across_multiple_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(2)
    unnormalized = rng.normal(size=(3000, 24)) * rng.lognormal(size=(3000, 1))
    rows = list(
        enumerate(
            (
                make_clustered_vectors(3000) if shape == "clustered" else unnormalized
            ).tolist()
        )
    )
    vectors_df = make_vectors_df(spark, rows)
    query_df = vectors_df.filter("vec_id % 29 = 0")
    result_df = nearest_neighbours(
        vectors_df, query_df, 10, shard_rows=1000, query_block_rows=40
    )
    query_count, recall = compute_recall(result_df, rows, 10)
    assert query_count == 104 and recall >= 0.9


def test_clustered_vectors_need_few_candidates():
    points = make_clustered_vectors(10_000)
    index = MultiprobeIndex(np.arange(len(points)), points, 10, LshParams())
    candidate_counts = [len(index.candidates(points[i], i)[0]) for i in range(50)]
    assert np.mean(candidate_counts) < 0.05 * len(points)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 7.0]),
        (3, [2.0, 7.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (6, [9.0, 9.0, 9.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = make_vectors_df(spark, rows)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 6"), 5
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_identical_vectors_break_ties_by_id(spark):
    vectors_df = make_vectors_df(spark, [(n, [0.1, 0.7, 0.3]) for n in range(300)])
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, shard_rows=70
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3]


def test_empty_tables(spark):
    assert (
        nearest_neighbours(
            make_vectors_df(spark, []), make_vectors_df(spark, []), 5
        ).collect()
        == []
    )


def test_recall_on_stored_embeddings(spark, medium_inputs):
    rows = read_stored_rows(medium_inputs, "embeddings", "vec_id", "embedding")
    query_count, recall = compute_recall(
        queries.embedding_neighbours(spark, medium_inputs), rows, 20
    )
    assert query_count == sum(vec_id % 20 == 0 for vec_id, _ in rows) and recall >= 0.9
