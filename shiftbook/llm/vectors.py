"""Tiled vector search, where each tile pairs a block of queries with a shard of candidates.

Both sides are hash-partitioned by ``vec_id``, so duplicate vectors cause no skew and each task holds a
bounded number of rows from each side. Nothing is broadcast or collected, regardless of the number of queries.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.corpus import deduplicate_by_key
from shiftbook.llm.tasks import Columns, map_groups, columns_to_numpy

# Takes (queries, candidates, k) and returns (candidate indices, scores) for each query.
SearchFn = Callable[
    [np.ndarray, np.ndarray, int], Iterable[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class TileSize:
    """The approximate number of queries and candidates that a task holds in memory."""

    queries: int = 8192
    candidates: int = 8192


def filter_finite_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding``, cast to doubles, of the searchable rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return deduplicate_by_key(typed_df, "vec_id", "embedding").where(is_finite)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in descending order, breaking ties by ascending id."""
    indices = np.arange(len(scores))
    if len(scores) > k:
        indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def rank_top_k(df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per ``query_id`` by ``score``, with their ``rank``. Ties are broken by ``vec_id``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return df.select(
        "query_id", rank.alias("rank"), *df.drop("query_id").columns
    ).where(F.col("rank") <= k)


def _assign_and_replicate_groups(
    num_rows: int, group_size: int
) -> tuple[Column, Column]:
    """Return expressions to hash a row into a group of about ``group_size`` rows and to replicate it to all groups."""
    num_groups = max(1, math.ceil(num_rows / group_size))
    return F.pmod(F.hash("vec_id"), F.lit(num_groups)), F.explode(
        F.sequence(F.lit(0), F.lit(num_groups - 1))
    )


def search_in_tiles(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    search_fn: SearchFn,
    k: int,
    score_type: str,
    tile_size: TileSize,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches per ``query_id``, excluding self-matches.

    ``search_fn`` retrieves candidates within a tile. Higher scores rank first, and ties go to the smaller id.
    """

    def search_tile(tile: pa.Table) -> Columns:
        ids, is_query = columns_to_numpy(tile, "vec_id", "is_query")
        matches = {"query_id": [], "vec_id": [], "score": []}
        if is_query.all():
            return matches
        matrix = as_matrix(tile["embedding"])
        candidate_ids = ids[~is_query]
        # Request one extra result, since a query may match itself.
        results = search_fn(matrix[is_query], matrix[~is_query], k + 1)
        for query_id, (indices, scores) in zip(ids[is_query].tolist(), results):
            not_self = candidate_ids[indices] != query_id
            vec_ids = candidate_ids[indices[not_self]]
            scores = scores[not_self]
            top_k = top_k_indices(vec_ids, scores, k)
            matches["query_id"] += [query_id] * len(top_k)
            matches["vec_id"] += vec_ids[top_k].tolist()
            matches["score"] += scores[top_k].tolist()
        return matches

    block_id, all_blocks = _assign_and_replicate_groups(
        queries_df.count(), tile_size.queries
    )
    shard_id, all_shards = _assign_and_replicate_groups(
        candidates_df.count(), tile_size.candidates
    )
    query_tiles = queries_df.withColumns(
        {"is_query": F.lit(True), "block": block_id, "shard": all_shards}
    )
    candidate_tiles = candidates_df.withColumns(
        {"is_query": F.lit(False), "block": all_blocks, "shard": shard_id}
    )
    schema = f"query_id long, vec_id long, score {score_type}"
    return rank_top_k(
        map_groups(
            query_tiles.unionByName(candidate_tiles),
            ["block", "shard"],
            search_tile,
            schema,
        ),
        k,
    )
