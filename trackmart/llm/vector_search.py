"""Distributed top-k vector search on Spark.

Candidates are hash-partitioned into shards and queries into blocks, both sized to fit in task
memory. Each (shard, block) pair builds an index over the shard and returns only its local top k
per query. Hashing by id distributes duplicate vectors evenly. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackmart.llm.tasks import ship_library
from trackmart.operators.rows import first_rows_per_key

# Vector components per shard or block, equivalent to 65,536 vectors of 64 dimensions.
DEFAULT_SHARD_COMPONENTS = 1 << 22

# Minimum queries per block to justify the cost of rebuilding a shard's index.
_MIN_BLOCK_QUERIES = 64


class ShardIndex(Protocol):
    """An index over the rows of one shard, which are sorted by id."""

    def best(
        self, query: np.ndarray, k: int, excluded: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row indices and scores outside `excluded`; lower indices win ties."""


@dataclass(frozen=True)
class Vectors:
    """Valid `vec_id` and `embedding` rows, with their row count and maximum dimensionality."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def usable(cls, df: DataFrame, condition: Column | bool = True) -> "Vectors":
        """Keep rows that have a non-null id and only finite components, and satisfy `condition`."""
        is_finite = F.forall(
            "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
        )
        vectors_df = df.select(F.col("vec_id").cast("long"), "embedding")
        vectors_df = vectors_df.where(F.isnotnull("vec_id") & is_finite & condition)
        count, max_dimensions = vectors_df.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        return cls(vectors_df, count, max_dimensions or 1)


def as_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter ones."""
    list_array = vectors.combine_chunks()
    matrix = np.zeros((len(list_array), dimensions))
    value_mask = np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = list_array.flatten().to_numpy()
    return matrix


def search_shards(
    candidates: Vectors,
    queries: Vectors,
    k: int,
    build_index: Callable[[np.ndarray], ShardIndex],
    score_type: str,
    shard_components: int = DEFAULT_SHARD_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` as `query_id`, `rank`, `vec_id`, `score`, without self-matches."""
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.rows.sparkSession
    ship_library(spark)
    dimensions = max(candidates.dimensions, queries.dimensions)
    max_rows = max(shard_components // dimensions, 1)
    num_shards = math.ceil(candidates.count / max_rows) or 1
    blocks_for_parallelism = math.ceil(
        spark.sparkContext.defaultParallelism / num_shards
    )
    target_blocks = min(blocks_for_parallelism, queries.count // _MIN_BLOCK_QUERIES)
    num_blocks = max(math.ceil(queries.count / max_rows), target_blocks, 1)

    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return arrow_schema.empty_table()
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        index = build_index(as_matrix(shard["embedding"], dimensions))
        self_matches = map(
            slice, ids.searchsorted(query_ids), ids.searchsorted(query_ids, "right")
        )
        query_inputs = zip(as_matrix(block["embedding"], dimensions), self_matches)
        row_indices, scores = zip(
            *(index.best(query, k, excluded) for query, excluded in query_inputs)
        )
        repeated_query_ids = np.repeat(query_ids, [len(hits) for hits in row_indices])
        columns = [
            repeated_query_ids,
            ids[np.concatenate(row_indices)],
            np.concatenate(scores),
        ]
        return pa.table(columns, schema=arrow_schema)

    candidate_groups = _partition_and_replicate(
        candidates.rows, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    query_groups = _partition_and_replicate(
        queries.rows, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    matches_df = candidate_groups.cogroup(query_groups).applyInArrow(
        search_shard, schema
    )
    top_k_df = first_rows_per_key(
        matches_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate by id, assign hash partitions, and replicate once per partition of the other side."""
    partition_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col)
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
        replica_col
    )
    deduplicated_df = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated_df.select(
        F.col("vec_id").alias("vec_id"), "embedding", partition_id, replica_id
    )
