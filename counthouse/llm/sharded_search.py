"""Distributed top-k search over all rows, using sharded indexes of bounded size.

Rows are hash-partitioned into shards and queries into blocks by id, so duplicate values do not
cause skew. Each task indexes one shard and searches it for one block of queries. Only the top
results for each query are shuffled.
"""

from collections.abc import Callable
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from counthouse.llm.documents import declared
from counthouse.workspace import materialize

QUERIES_PER_BLOCK = 16_384
MIN_QUERIES_PER_BLOCK = 64


class SearchIndex(Protocol):
    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and costs of candidates that include the k nearest. Lower cost means closer."""


def filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the `id` and `value` of non-null, non-zero vectors whose components are all finite."""
    rows = vectors.select(col(id_column).alias("id"), col(vector_column).alias("value"))
    is_finite = forall("value", lambda component: F.abs(component) < float("inf"))
    return rows.where(is_finite & exists("value", lambda component: component != 0))


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    build_index: Callable[[np.ndarray], SearchIndex],
    k: int,
    rows_per_shard: int,
) -> DataFrame:
    """Return the `rank`, `id` and `cost` of the k nearest rows per `query_id`, breaking ties by the smaller id.

    Both inputs must have an `id` and an array `value`. Only arrays of the same length are compared,
    and self-matches are excluded. Null ids are dropped, and duplicate ids keep the smallest value.
    """
    if k < 1:
        raise ValueError("k must be positive")
    rows = _deduplicate_by_id(rows)
    queries = _deduplicate_by_id(queries).withColumnRenamed("id", "query_id")
    num_shards = max(ceil(rows.count() / rows_per_shard), 1)
    num_blocks = _block_count(queries, num_shards)
    group_keys = ("shard", "block", "width")
    index_side = rows.select(
        "*",
        _hash_partition_id("id", num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    query_side = queries.select(
        "*",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id("query_id", num_blocks).alias("block"),
    )
    index_side, query_side = (
        df.withColumn("width", size("value")).groupBy(*group_keys)
        for df in (index_side, query_side)
    )

    candidates = index_side.cogroup(query_side).applyInArrow(
        lambda shard, block: _search_shard(shard, block, build_index, k),
        f"{declared(queries, 'query_id')}, {declared(rows, 'id')}, cost double",
    )
    rank_window = Window.partitionBy("query_id").orderBy("cost", "id")
    ranked = candidates.where("id <> query_id").withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.where(col("rank") <= k)


def kth_smallest(values: np.ndarray, k: int) -> float:
    return float(np.partition(values, k - 1)[k - 1]) if len(values) >= k else np.inf


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_rows = df.where("id IS NOT NULL AND size(value) > 0")
    return materialize(valid_rows.groupBy("id").agg(F.min("value").alias("value")))


def _block_count(queries: DataFrame, num_shards: int) -> int:
    """Choose enough query blocks to bound block size, adding more to use idle cores. Does not affect results."""
    num_queries = queries.count()
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(num_queries / QUERIES_PER_BLOCK),
        min(2 * num_cores // num_shards, num_queries // MIN_QUERIES_PER_BLOCK),
        1,
    )


def _hash_partition_id(id_column: str, num_partitions: int) -> Column:
    return pmod(xxhash64(id_column), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    build_index: Callable[[np.ndarray], SearchIndex],
    k: int,
) -> pa.Table:
    """Return the shard's top k + 1 results for each query, since one of them may be a self-match."""
    shard = shard.sort_by("id")
    query_indices = []
    match_indices = []
    match_costs = []
    if len(shard) and len(block):
        index = build_index(_to_matrix(shard))
        for query_index, query in enumerate(_to_matrix(block)):
            row_indices, costs = index.search(query, k + 1)
            candidates = np.flatnonzero(costs <= kth_smallest(costs, k + 1))
            top_matches = candidates[
                np.lexsort((row_indices[candidates], costs[candidates]))[: k + 1]
            ]
            query_indices += [query_index] * len(top_matches)
            match_indices += row_indices[top_matches].tolist()
            match_costs += costs[top_matches].tolist()
    return pa.table(
        {
            "query_id": block["query_id"].take(pa.array(query_indices, pa.int64())),
            "id": shard["id"].take(pa.array(match_indices, pa.int64())),
            "cost": pa.array(match_costs, pa.float64()),
        }
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["value"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
