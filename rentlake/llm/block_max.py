"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from rentlake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

# Round scores so that floating-point summation order affects neither tie-breaking nor block pruning.
_DIGITS = 12
_SCORE_TOLERANCE = 1e-9


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format: column indices, values and row offsets."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.columns[entries], self.values[entries], sizes_to_offsets(sizes)
        )

    def transposed(self, n_columns: int) -> "SparseRows":
        """Return the transpose, in which each row is the posting list of an original column."""
        order = np.argsort(self.columns, kind="stable")
        sizes = np.bincount(self.columns, minlength=n_columns)
        return SparseRows(
            offsets_to_row_indices(self.offsets)[order],
            self.values[order],
            sizes_to_offsets(sizes),
        )

    def times(self, postings: "SparseRows", n_columns: int) -> np.ndarray:
        """Return the dense product with a matrix of `n_columns` columns, reading only the required posting lists."""
        matched_postings = postings.take(self.columns)
        entries = offsets_to_row_indices(matched_postings.offsets)
        flat_indices = (
            offsets_to_row_indices(self.offsets)[entries] * n_columns
            + matched_postings.columns
        )
        return np.bincount(
            flat_indices,
            self.values[entries] * matched_postings.values,
            self.n_rows * n_columns,
        ).reshape(self.n_rows, n_columns)


class Neighbours(NamedTuple):
    """The indices (`numbers`) and scores of each query's top-k vectors, best first. A score of 0 marks an empty slot."""

    numbers: np.ndarray
    scores: np.ndarray
    blocks_read: int


class BlockMaxIndex:
    """An inverted index over non-negative vectors, split into blocks that store each term's maximum value.

    The maxima give an upper bound on every score in a block. A query scans the block with the highest bound first,
    then only those whose bound reaches its current k-th best score. Blocks of similar vectors give the tightest bounds.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 64):
        self._block_size = block_size
        rows_by_block = np.split(
            np.arange(vectors.n_rows), range(block_size, vectors.n_rows, block_size)
        )
        self._blocks = [
            vectors.take(row_indices).transposed(n_terms)
            for row_indices in rows_by_block
        ]
        postings = vectors.transposed(n_terms)
        block_ids = postings.columns // block_size
        run_starts = run_offsets(offsets_to_row_indices(postings.offsets), block_ids)[
            :-1
        ]
        block_maxima = np.maximum.reduceat(postings.values, run_starts)
        self._maxima = SparseRows(
            block_ids[run_starts],
            block_maxima,
            np.searchsorted(run_starts, postings.offsets),
        )

    def nearest(self, queries: SparseRows, k: int) -> Neighbours:
        """Return the `k` vectors with the highest positive dot product for each query. Ties go to the lower index."""
        upper_bounds = queries.times(self._maxima, len(self._blocks))
        indices = np.zeros((queries.n_rows, k), np.int64)
        scores = np.zeros((queries.n_rows, k))
        best_block_ids = upper_bounds.argmax(axis=1)
        blocks_read = 0
        for is_first_pass in (True, False):
            for block_id, postings in enumerate(self._blocks):
                may_improve = (upper_bounds[:, block_id] > 0) & (
                    upper_bounds[:, block_id] + _SCORE_TOLERANCE >= scores[:, -1]
                )
                active_queries = np.flatnonzero(
                    may_improve & ((best_block_ids == block_id) == is_first_pass)
                )
                if not len(active_queries):
                    continue
                candidate_scores = (
                    queries.take(active_queries)
                    .times(postings, self._block_size)
                    .round(_DIGITS)
                )
                candidate_indices = np.broadcast_to(
                    block_id * self._block_size + np.arange(self._block_size),
                    candidate_scores.shape,
                )
                all_indices = np.hstack([indices[active_queries], candidate_indices])
                all_scores = np.hstack([scores[active_queries], candidate_scores])
                top_k = np.lexsort((all_indices, -all_scores))[:, :k]
                indices[active_queries] = np.take_along_axis(all_indices, top_k, axis=1)
                scores[active_queries] = np.take_along_axis(all_scores, top_k, axis=1)
                blocks_read += len(active_queries)
        return Neighbours(indices, scores, blocks_read)
