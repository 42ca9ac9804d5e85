"""Exact top-k inner product search over sparse, non-negative vectors with a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All posting lists
share the same block boundaries, so the maxima of a query's terms sum to an upper bound for each block.
"""

from dataclasses import dataclass

import numpy as np

from shiftbook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

_QUERY_BATCH_SIZE = 160

# Scores are rounded so that ties do not depend on summation order. Pruning thresholds allow for this rounding.
_SCORE_DIGITS = 11
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format: flat ``terms`` and ``weights`` arrays, with row offsets in ``edges``."""

    edges: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return parent_indices(np.diff(self.edges))

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.edges[rows + 1] - self.edges[rows]
        entries = concat_ranges(self.edges[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.terms[entries], self.weights[entries]
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by a boolean mask, preserving the number of rows."""
        return SparseRows(
            lengths_to_offsets(mask)[self.edges], self.terms[mask], self.weights[mask]
        )

    def top_terms(self, values: np.ndarray) -> np.ndarray:
        """Return the term with the highest value in each non-empty row, given one value per entry."""
        offsets = np.unique(self.edges)
        is_max = values == np.repeat(
            np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets)
        )
        return np.maximum.reduceat(np.where(is_max, self.terms, 0), offsets[:-1])


class BlockMaxIndex:
    """Inverted index over ``term_count`` terms, with maximum weights per block of ``block_size`` rows.

    The ``dense_lists`` longest posting lists cover most rows anyway, so they are stored densely and
    scored with a single matrix multiplication per block.
    """

    def __init__(
        self,
        rows: SparseRows,
        term_count: int,
        block_size: int = 512,
        dense_lists: int = 512,
    ):
        doc_freqs = np.bincount(rows.terms, minlength=term_count)
        dense_terms = np.argsort(-doc_freqs, kind="stable")[:dense_lists]
        self._columns = np.full(term_count, -1, np.int32)
        self._columns[dense_terms] = np.arange(len(dense_terms))

        # Sort rows by their most frequent term, then their highest-weighted term, to keep the bounds tight.
        non_empty = np.flatnonzero(np.diff(rows.edges))
        order = non_empty[
            np.lexsort(
                (rows.top_terms(rows.weights), rows.top_terms(doc_freqs[rows.terms]))
            )
        ]
        num_blocks = max(1, -(-len(order) // block_size))
        self._rows = np.full((num_blocks, block_size), -1)
        self._rows.flat[: len(order)] = order

        self._dense, postings = (
            np.empty((num_blocks, block_size, max(1, len(dense_terms)))),
            [],
        )
        for block, row_ids in enumerate(self._rows):
            self._dense[block], sparse = self._split(
                rows.take(row_ids[row_ids >= 0]), block_size
            )
            block_ids = np.full(
                len(sparse.terms), block, np.min_scalar_type(num_blocks)
            )
            postings.append(
                (
                    sparse.terms,
                    block_ids,
                    sparse.owners.astype(np.min_scalar_type(block_size)),
                    sparse.weights,
                )
            )
        self._dense_maxima = self._dense.max(axis=1)

        term_order = np.argsort(
            np.concatenate([terms for terms, *_ in postings]), kind="stable"
        )
        terms, block_ids, self._places, self._weights = (
            np.concatenate(chunks)[term_order] for chunks in zip(*postings)
        )
        del postings, term_order
        # A run is the segment of one posting list that falls within one block.
        self._run_edges = run_offsets(terms * np.int64(num_blocks) + block_ids)
        run_starts = self._run_edges[:-1]
        self._run_blocks, self._run_maxima = block_ids[run_starts], np.maximum.reduceat(
            self._weights, run_starts
        )
        self._term_edges = lengths_to_offsets(
            np.bincount(terms[run_starts], minlength=term_count)
        )

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the ``k`` largest positive inner products for each query.

        Ties go to the lower row index. Results with fewer than ``k`` matches are padded with row -1 and score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        non_empty = np.flatnonzero(np.diff(queries.edges))
        for start in range(0, len(non_empty), _QUERY_BATCH_SIZE):
            batch = non_empty[start : start + _QUERY_BATCH_SIZE]
            rows[batch], scores[batch] = self._search(queries.take(batch), k)
        return rows, scores

    def _split(self, rows: SparseRows, num_rows: int) -> tuple[np.ndarray, SparseRows]:
        """Split rows into a weight matrix for the dense terms and a sparse remainder."""
        columns = self._columns[rows.terms]
        row_ids = rows.owners
        is_dense = columns >= 0
        dense = np.zeros((num_rows, self._columns.max(initial=0) + 1))
        dense[row_ids[is_dense], columns[is_dense]] = rows.weights[is_dense]
        return dense, rows.where(~is_dense)

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scan blocks by descending total upper bound. A query skips blocks that cannot reach its current top ``k``."""
        (dense, sparse), num_blocks = self._split(queries, len(queries)), len(
            self._rows
        )
        # Sort by term so that the posting lists are read sequentially.
        term_order = np.argsort(sparse.terms)
        terms = sparse.terms[term_order]
        entry_query_ids = sparse.owners[term_order]
        weights = sparse.weights[term_order]
        starts = self._term_edges[terms]
        counts = self._term_edges[terms + 1] - starts
        runs = concat_ranges(starts, counts)
        query_ids = np.repeat(entry_query_ids, counts)
        weights = np.repeat(weights, counts)
        block_ids = self._run_blocks[runs]
        bounds = np.bincount(
            query_ids * num_blocks + block_ids,
            weights * self._run_maxima[runs],
            len(queries) * num_blocks,
        )
        bounds = bounds.reshape(-1, num_blocks) + dense @ self._dense_maxima.T
        indices_by_block = np.split(
            np.argsort(block_ids, kind="stable"),
            np.cumsum(np.bincount(block_ids, minlength=num_blocks)),
        )

        top_k = _TopKCandidates(len(queries), k)
        for block in np.argsort(-bounds.sum(axis=0)):
            is_active = bounds[:, block] > top_k.floors
            indices = indices_by_block[block]
            if not is_active.any():
                continue
            if not is_active.all():
                indices = indices[is_active[query_ids[indices]]]
            local_query_ids = (np.cumsum(is_active) - 1)[query_ids[indices]]
            scores = self.score_block(
                block,
                dense[is_active],
                local_query_ids,
                runs[indices],
                weights[indices],
            )
            top_k.offer(np.flatnonzero(is_active), self._rows[block], scores)
        return top_k.best()

    def score_block(
        self,
        block: int,
        dense: np.ndarray,
        query_ids: np.ndarray,
        runs: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Score queries against every row of a block, combining their dense weights and per-run sparse weights."""
        scores = dense @ self._dense[block].T
        starts = self._run_edges[runs]
        lengths = self._run_edges[runs + 1] - starts
        postings = concat_ranges(starts, lengths)
        flat_indices = np.repeat(query_ids * scores.shape[1], lengths)
        contributions = np.repeat(weights, lengths)
        flat_indices += self._places[postings]
        contributions *= self._weights[postings]
        np.add.at(scores.ravel(), flat_indices, contributions)
        return scores


class _TopKCandidates:
    """Accumulator for the top-``k`` candidate rows of each query. Candidates are sorted only once, at the end.

    Attributes:
        floors: per-query pruning threshold, just below the current ``k``-th best score. Candidates must exceed it.
    """

    def __init__(self, queries: int, k: int):
        self.floors = np.zeros(queries)
        self._k = k
        self._top = np.zeros((queries, k))
        self._seen = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Update the thresholds from a query-by-row score matrix and record the candidates that exceed them."""
        self._top[queries] = np.partition(
            np.hstack([self._top[queries], scores]), -self._k
        )[:, -self._k :]
        self.floors = self._top[:, 0] * (1 - _ROUNDING_TOLERANCE)
        flat_indices = np.flatnonzero(scores > self.floors[queries, None])
        query_indices, row_indices = np.divmod(flat_indices, len(rows))
        self._seen.append(
            (queries[query_indices], rows[row_indices], scores.take(flat_indices))
        )

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and scores for each query, padded with -1 and 0 respectively."""
        query_ids, rows, scores = map(np.concatenate, zip(*self._seen))
        mask = scores > self.floors[query_ids]
        query_ids = query_ids[mask]
        rows = rows[mask]
        scores = scores[mask].round(_SCORE_DIGITS)
        ranks = concat_ranges(0, np.bincount(query_ids))
        selected = np.lexsort((rows, -scores, query_ids))[ranks < self._k]
        ranks = ranks[ranks < self._k]
        top_rows = np.full(self._top.shape, -1)
        top_scores = np.zeros(self._top.shape)
        top_rows[query_ids[selected], ranks], top_scores[query_ids[selected], ranks] = (
            rows[selected],
            scores[selected],
        )
        return top_rows, top_scores
