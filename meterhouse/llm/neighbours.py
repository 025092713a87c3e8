"""Approximate nearest neighbour search by inner product.

Vectors are sharded by a hash of the whole row, so dense regions and duplicate embeddings cannot
cause skew. Each query block probes each shard's hash tables, and only the shard's top k results
per query are shuffled for the final ranking.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.llm.multiprobe import LshParams, MultiprobeIndex
from meterhouse.sources.scratch import materialize

# Target sizes of a task's shard and query block. Shards of high-dimensional vectors get fewer rows.
SHARD_ROWS = 32_768
QUERY_BLOCK_ROWS = 1_024
_SHARD_COMPONENTS = 1 << 22

_NEIGHBOUR_SCHEMA = "query_id long, query_hash long, vec_id long, score double"


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    lsh_params: LshParams = LshParams(),
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact inner product in
    double precision; ties go to the smaller id. A query is compared only with vectors of the same
    dimension and a different id. If there are fewer than ``k``, all of them are returned.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Rows are deduplicated. Distinct queries sharing an id are ranked separately.
    """
    vectors_df, queries_df = (
        materialize(_prepare_vectors(df)) for df in (vectors_df, queries_df)
    )
    num_rows, num_components = vectors_df.agg(F.count("*"), F.sum("length")).first()
    num_shards = max(
        1, -(-num_rows // shard_rows), -(-(num_components or 0) // _SHARD_COMPONENTS)
    )
    num_blocks = max(1, -(-queries_df.count() // query_block_rows))

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        keyed_df = df.withColumn(
            partition_col, F.pmod("row_hash", F.lit(num_partitions)).cast("int")
        )
        keyed_df = keyed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return keyed_df.withColumn("is_query", F.lit(df is queries_df))

    cells_df = partition_and_replicate(
        vectors_df, "shard", num_shards, "block", num_blocks
    ).unionByName(
        partition_and_replicate(queries_df, "block", num_blocks, "shard", num_shards)
    )
    candidate_df = cells_df.groupBy("length", "shard", "block").applyInArrow(
        lambda cell: _search_cell(cell, k, lsh_params), _NEIGHBOUR_SCHEMA
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked_df = candidate_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = typed_df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.distinct().withColumns(
        {"length": F.size("embedding"), "row_hash": F.xxhash64("vec_id", "embedding")}
    )


def _search_cell(cell: pa.Table, k: int, lsh_params: LshParams) -> pa.Table:
    # Sort for determinism, so that a retried task builds the same index.
    cell = cell.sort_by("row_hash")
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    matrix = pc.list_flatten(cell["embedding"]).to_numpy().reshape(len(cell), -1)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if is_query.any() and not is_query.all():
        index = MultiprobeIndex(ids[~is_query], matrix[~is_query], k, lsh_params)
        for row in np.flatnonzero(is_query):
            neighbours, scores = index.search(matrix[row], ids[row])
            results.append((np.full(len(scores), row), neighbours, scores))
    query_rows, neighbours, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": ids[query_rows],
            "query_hash": cell["row_hash"].take(query_rows),
            "vec_id": neighbours,
            "score": scores,
        }
    )
