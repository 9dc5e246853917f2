"""Exact top-k inner product search over sparse vectors, using a block-max inverted index.

The indexed rows are split into blocks, and each term's maximum weight is stored per block. This
gives an upper bound on a query's score in each block. Blocks are scanned in descending order of
their bound, until no remaining bound reaches the current k-th best score (based on S. Ding and
T. Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).
"""

from dataclasses import dataclass

import numpy as np

from offblock.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

BLOCK_ROWS = 64

_DECIMALS = 12
_CELLS_PER_STEP = 2**20


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors, stored as per-row term counts and flat arrays of terms and positive weights."""

    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    def take(self, rows: np.ndarray | slice) -> "SparseRows":
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[:-1][rows], self.lengths[rows]
        )
        return SparseRows(
            self.lengths[rows], self.terms[indices], self.weights[indices]
        )


class BlockMaxIndex:
    """An inverted index keyed by term and block. Pruning works best if similar rows are adjacent."""

    def __init__(self, rows: SparseRows, terms: int, block_rows: int = BLOCK_ROWS):
        self._block_rows = block_rows
        self._blocks = max(1, -(-len(rows) // block_rows))
        block_ids, row_offsets = np.divmod(lengths_to_run_ids(rows.lengths), block_rows)
        posting_keys = rows.terms * self._blocks + block_ids
        order = np.argsort(posting_keys, kind="stable")
        self._places = row_offsets[order].astype(np.int32)
        self._weights = rows.weights[order]
        posting_counts = np.bincount(posting_keys, minlength=terms * self._blocks)
        self._bounds = lengths_to_offsets(posting_counts).astype(np.int32)
        self._maxima = np.zeros((terms, self._blocks))
        np.maximum.at(self._maxima, (rows.terms, block_ids), rows.weights)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scores, in descending score order.

        Scores are rounded to 12 decimal places, and ties go to the lower row index. If fewer than
        ``k`` rows share a term with the query, the result is padded with row -1 and score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        query_costs = (queries.lengths + 1) * max(self._blocks, self._block_rows)
        for batch in bounded_slices(query_costs, _CELLS_PER_STEP):
            self._fill(queries.take(batch), rows[batch], scores[batch])
        return rows, scores

    def _fill(self, queries: SparseRows, rows: np.ndarray, scores: np.ndarray) -> None:
        active = np.flatnonzero(queries.lengths)
        upper_bounds = np.zeros((len(queries), self._blocks))
        products = self._maxima[queries.terms] * queries.weights[:, None]
        upper_bounds[active] = np.add.reduceat(
            products, lengths_to_offsets(queries.lengths)[active]
        )
        for block_ids in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            upper_bound = upper_bounds[active, block_ids[active]]
            active = active[
                (upper_bound > 0)
                & (upper_bound + 10.0**-_DECIMALS >= scores[active, -1])
            ]
            if not len(active):
                return
            block_rows = block_ids[active, None] * self._block_rows + np.arange(
                self._block_rows
            )
            block_scores = self._score_blocks(queries.take(active), block_ids[active])
            candidate_rows = np.hstack([rows[active], block_rows])
            candidate_scores = np.hstack([scores[active], block_scores])
            top_k = np.lexsort((candidate_rows, -candidate_scores))[:, : rows.shape[1]]
            rows[active] = np.take_along_axis(candidate_rows, top_k, axis=1)
            scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)

    def _score_blocks(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Score each query against all rows of its corresponding block in ``block_ids``."""
        query_ids = lengths_to_run_ids(queries.lengths)
        posting_keys = queries.terms * self._blocks + block_ids[query_ids]
        lengths = self._bounds[posting_keys + 1] - self._bounds[posting_keys]
        postings = concat_ranges(self._bounds[posting_keys], lengths)
        scores = np.bincount(
            np.repeat(query_ids * self._block_rows, lengths) + self._places[postings],
            np.repeat(queries.weights, lengths) * self._weights[postings],
            minlength=len(queries) * self._block_rows,
        )
        return scores.reshape(-1, self._block_rows).round(_DECIMALS)
