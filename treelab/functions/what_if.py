"""Per-task aggregation of a model's counterfactual predictions when some features are varied.

A grid cell is a combination of one code per changed feature. Cells are numbered in row-major order
(the last feature varies fastest) and processed in blocks to avoid O(cells * nodes) memory usage.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from treelab.functions.leaf_sets import LeafBitsets
from treelab.functions.routing import (
    MISSING,
    TreeTraversal,
    Router,
    lookup,
    argmax_class,
)

OUTCOMES = ("score_sum", "n_predicted1", "n_correct", "score_sum_correct")

# Element limit for a block's (node, cell) and (row, cell) arrays; determines the cells per block.
BLOCK_ELEMENTS = 2**21

# Number of class probabilities summed per chunk, sized to roughly fit the CPU cache.
_CHUNK_ELEMENTS = 2**15


class OutcomeAggregator(ABC):
    """Accumulates per-cell totals over rows with no missing values in the fixed features."""

    def __init__(self, router: Router, changed: Sequence[int]):
        self.router, self.changed = router, list(changed)
        self.fixed = [i for i in range(len(router.n_codes)) if i not in changed]
        self.n_cells = math.prod(router.n_codes[i] for i in changed)
        self.n_records, self.n_actual = 0, np.zeros(self.n_cells, np.int64)
        self.sums = np.zeros((len(OUTCOMES), self.n_cells))

    def add(self, traversal: TreeTraversal, labels: np.ndarray) -> None:
        """Accumulate a batch of routed rows without re-routing them for each cell."""
        is_valid = self._count_usable(traversal.codes)
        rows, leaves = self.router.reachable(traversal, self.changed)
        mask = lookup(is_valid, rows)
        self._add_arrivals(rows[mask], leaves[mask], labels)

    def columns(self) -> dict[str, np.ndarray]:
        """Return per-cell `n_records` (total), `n_actual` (observed in the cell) and `OUTCOMES`."""
        return {
            "cell_no": np.arange(self.n_cells, dtype=np.int32),
            "n_records": np.full(self.n_cells, self.n_records, np.int64),
            "n_actual": self.n_actual,
            **dict(zip(OUTCOMES, self.sums)),
        }

    @abstractmethod
    def _add_arrivals(
        self, rows: np.ndarray, leaves: np.ndarray, labels: np.ndarray
    ) -> None:
        """Accumulate the (row, leaf) pairs reachable under any value of the changed features."""

    def _count_usable(self, codes: np.ndarray) -> np.ndarray:
        """Add rows with no missing fixed features to the row counts and return their mask."""
        is_present = codes != MISSING
        is_valid = is_present[self.fixed].all(axis=0)
        actual_cell = np.zeros(codes.shape[1], np.intp)
        for feature_no in self.changed:
            actual_cell = (
                actual_cell * self.router.n_codes[feature_no] + codes[feature_no]
            )
        np.add.at(
            self.n_actual,
            actual_cell[is_valid & is_present[self.changed].all(axis=0)],
            1,
        )
        self.n_records += int(is_valid.sum())
        return is_valid

    def _blocks(self, elements_per_cell: int) -> Iterator[range]:
        cells = range(self.n_cells)
        block_size = max(BLOCK_ELEMENTS // elements_per_cell, 1)
        return (cells[start : start + block_size] for start in cells[::block_size])

    def _admits(self, cells: range) -> np.ndarray:
        codes, quotient = {}, np.array(cells)
        for feature_no in reversed(self.changed):
            quotient, codes[feature_no] = np.divmod(
                quotient, self.router.n_codes[feature_no]
            )
        return self.router.admits(codes, len(cells))


class LeafAggregator(OutcomeAggregator):
    """Counts rows per leaf, then computes each cell's totals by summing over its reachable leaves.

    This is exact for scores, which are additive across trees, and for single-tree predictions.
    """

    def __init__(self, router: Router, changed: Sequence[int]):
        super().__init__(router, changed)
        self.leaf_class = argmax_class(router.class_counts)
        self.n_arrived, self.n_right = np.zeros((2, router.n_nodes))

    def _add_arrivals(
        self, rows: np.ndarray, leaves: np.ndarray, labels: np.ndarray
    ) -> None:
        is_correct = lookup(self.leaf_class, leaves) == lookup(labels, rows)
        self.n_arrived += np.bincount(leaves, minlength=self.router.n_nodes)
        self.n_right += np.bincount(leaves, is_correct, self.router.n_nodes)

    def columns(self) -> dict[str, np.ndarray]:
        score = self.router.class_shares[1] / self.router.n_trees
        n_rows, n_correct = self.n_arrived, self.n_right
        leaf_sums = [
            n_rows * score,
            n_rows * (self.leaf_class == 1),
            n_correct,
            n_correct * score,
        ]
        for cells in self._blocks(self.router.n_nodes) if self.n_records else ():
            self.sums[:, cells] = leaf_sums @ self._admits(cells)
        return super().columns()


class RowAggregator(OutcomeAggregator):
    """Sums scores across trees for each row and cell, as required for forest predictions."""

    def __init__(self, router: Router, changed: Sequence[int]):
        super().__init__(router, changed)
        self._last_block = None, None

    def add_unrouted(
        self, bitsets: LeafBitsets, codes: np.ndarray, labels: np.ndarray
    ) -> None:
        """Accumulate rows like `add`, but look up their leaves in the model's `bitsets`."""
        is_valid = self._count_usable(codes)
        self._add_in_order(
            *bitsets.reachable(codes[:, is_valid], self.changed), labels[is_valid]
        )

    def _add_arrivals(
        self, rows: np.ndarray, leaves: np.ndarray, labels: np.ndarray
    ) -> None:
        order = np.argsort(rows.astype(np.min_scalar_type(len(labels))), kind="stable")
        self._add_in_order(rows[order], leaves[order], labels)

    def _add_in_order(
        self, rows: np.ndarray, leaves: np.ndarray, labels: np.ndarray
    ) -> None:
        if not len(rows):
            return
        starts = np.append(0, np.flatnonzero(rows[1:] != rows[:-1]) + 1)
        # Each tree's probabilities sum to one, so class 0 can be derived from the other classes.
        probs = self.router.class_shares[1:]
        n_trees = self.router.n_trees
        for cells in self._blocks(max(self.router.n_nodes, len(labels)) * len(probs)):
            if self._last_block[0] != cells:
                self._last_block = cells, probs[:, :, None] * self._admits(cells)
            other_scores = [
                _segment_sums(table, leaves, starts) for table in self._last_block[1]
            ]
            raw_scores = np.stack([n_trees - sum(other_scores), *other_scores])
            score = raw_scores[1] / n_trees
            prediction = argmax_class(raw_scores)
            is_correct = prediction == labels[rows[starts], None]
            outcomes = score, prediction == 1, is_correct, score * is_correct
            self.sums[:, cells] += np.sum(outcomes, axis=1)


def _segment_sums(
    table: np.ndarray, indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum the rows of `table[indices]` within each segment delimited by `starts`."""
    bounds = np.append(starts, len(indices))
    chunk_ids = starts * table.shape[1] // _CHUNK_ELEMENTS
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    sums = np.empty((len(starts), table.shape[1]))
    for first, end in pairwise([*chunk_starts, len(starts)]):
        chunk = table.take(indices[bounds[first] : bounds[end]], axis=0, mode="clip")
        np.add.reduceat(chunk, starts[first:end] - starts[first], out=sums[first:end])
    return sums
