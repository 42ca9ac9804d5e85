"""Exact top-k inner product search over quantised vectors, using branch and bound on a columnar layout.

See de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Candidates are
stored dimension by dimension, and scores are accumulated one block of dimensions at a time. By the
Cauchy-Schwarz inequality, the remaining dimensions add at most the product of the two vectors'
norms over those dimensions. Candidates that can no longer reach the top k are pruned after each block.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.vectors import TileSize, filter_finite_vectors, search_in_tiles

# The inner product of two vectors fits in an int64 if neither squared norm exceeds this limit.
_MAX_INT64_SQUARED_NORM = 9.2e18

# Placeholder used during ranking for any score that overflows an int64.
_OVERFLOW_SENTINEL = 2**63 - 1

# Bounds are widened by this fraction of the maximum possible score to absorb floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def _remaining_squared_norms(squared_norms: np.ndarray) -> np.ndarray:
    """For each block of dimensions, sum the squared norms of all later blocks."""
    suffix_sums = np.zeros_like(squared_norms)
    suffix_sums[:-1] = squared_norms[:0:-1].cumsum(axis=0)[::-1]
    return suffix_sums


class VerticalShard:
    """Integer vectors in blocks of ``block_size`` dimensions, with dimensions sorted by descending sum of squares."""

    def __init__(self, vectors: np.ndarray, block_size: int):
        order = np.argsort(-np.square(vectors, dtype=float).sum(axis=0), kind="stable")
        self._columns = np.ascontiguousarray(vectors.T[order])
        self._order = order
        self._firsts = np.arange(0, len(order), block_size)
        squared_norms = np.add.reduceat(
            np.square(self._columns, dtype=float), self._firsts
        )
        self._remaining = np.sqrt(_remaining_squared_norms(squared_norms))
        self._longest = np.sqrt(squared_norms.sum(axis=0).max(initial=0))
        self._block_size = block_size

    def survivors(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the unpruned rows, a superset of the query's top ``k`` including ties."""
        query = query[self._order]
        squared_norms = np.add.reduceat(np.square(query, dtype=float), self._firsts)
        query_tail_norms = np.sqrt(_remaining_squared_norms(squared_norms))
        tolerance = _ROUNDING_TOLERANCE * self._longest * np.sqrt(squared_norms.sum())
        rows = np.arange(self._columns.shape[1])
        scores = np.zeros(len(rows), np.int64)
        threshold = -np.inf
        for start, row_tail_norms, query_tail_norm in zip(
            self._firsts, self._remaining, query_tail_norms
        ):
            end = start + self._block_size
            scores += np.einsum(
                "d,dn->n", query[start:end], self._columns[start:end].take(rows, axis=1)
            )
            if len(rows) > k:
                # Fully scoring the current top k gives a lower bound on the final k-th best score.
                top_k = np.argpartition(scores, -k)[-k:]
                threshold = max(
                    threshold,
                    (
                        scores[top_k] + query[end:] @ self._columns[end:, rows[top_k]]
                    ).min(),
                )
                unpruned = np.flatnonzero(
                    scores + query_tail_norm * row_tail_norms[rows] + tolerance
                    >= threshold
                )
                rows, scores = rows[unpruned], scores[unpruned]
        return rows, scores


def _quantize_exact(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Compute ``floor(scale * x)`` as arbitrary-precision Python integers."""
    return np.frompyfunc(lambda x: math.floor(Fraction(scale) * Fraction(x)), 1, 1)(
        vectors
    )


def _quantize_int64(vectors: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Return ``floor(scale * x)`` as int64 and a mask of vectors whose products could overflow, which are zeroed."""
    with np.errstate(over="ignore"):
        quantized = np.floor(scale * vectors)
        may_overflow = np.square(quantized).sum(axis=1) > _MAX_INT64_SQUARED_NORM
    return np.where(may_overflow[:, None], 0, quantized).astype(np.int64), may_overflow


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    block_size: int = 16,
    tiling: TileSize = TileSize(),
) -> DataFrame:
    """Find each query's exact top ``k`` candidates by inner product, after quantising to ``floor(scale * x)``.

    Both inputs have ``vec_id`` and ``embedding``. All vectors that pass `filter_finite_vectors` are used, whatever
    their norm. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. A query never matches its own id, and gets
    all candidates if there are fewer than ``k``; empty input returns no rows. Ties go to the smaller id, and shorter
    vectors are zero-padded. Evaluation raises an error if a returned score overflows a long.
    """

    def search_tile(
        query_vectors: np.ndarray, candidate_vectors: np.ndarray, limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        quantized, may_overflow = _quantize_int64(candidate_vectors, scale)
        safe_rows = np.flatnonzero(~may_overflow)
        overflow_rows = np.flatnonzero(may_overflow)
        shard = VerticalShard(quantized[safe_rows], block_size)
        get_exact_vectors = cache(
            lambda overflow_only: _quantize_exact(
                (
                    candidate_vectors[overflow_rows]
                    if overflow_only
                    else candidate_vectors
                ),
                scale,
            )
        )
        for query, quantized_query, query_may_overflow in zip(
            query_vectors, *_quantize_int64(query_vectors, scale)
        ):
            rows, scores = (
                (safe_rows[:0], quantized_query[:0])
                if query_may_overflow
                else shard.survivors(quantized_query, limit)
            )
            fallback_rows = (
                np.arange(len(candidate_vectors))
                if query_may_overflow
                else overflow_rows
            )
            if len(fallback_rows):
                fallback_scores = (
                    get_exact_vectors(not query_may_overflow)
                    @ _quantize_exact(query, scale)
                ).clip(-_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL)
                scores = np.append(scores, fallback_scores.astype(np.int64))
            yield np.append(safe_rows[rows], fallback_rows), scores

    matches = search_in_tiles(
        filter_finite_vectors(queries),
        filter_finite_vectors(candidates),
        search_tile,
        k,
        "long",
        tiling,
    )
    overflow_error = F.raise_error(
        F.format_string(
            "the product of %d and %d does not fit a long", "query_id", "vec_id"
        )
    )
    return matches.withColumn(
        "score",
        F.when(F.abs("score") == _OVERFLOW_SENTINEL, overflow_error).otherwise(
            F.col("score")
        ),
    )
