"""Vectorized tree traversal of one model over Arrow batches.

Small trees are scored as SQL expressions. A forest or a deep tree would exceed the JVM's method
size limit for compilation, so tasks route its rows here instead, level by level across all trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of (row, tree) pairs routed per chunk, sized to roughly fit the CPU cache.
STEPS_PER_CHUNK = 2**16

# Leaf-only traversal processes a few trees at a time so that their nodes also stay in cache.
_STEPS_PER_GROUP = 2**13

# Raw scores within this tolerance are tied, so summation order cannot affect the prediction.
TIE_TOLERANCE = 1e-9

MISSING = -1


def argmax_class(raw_scores: np.ndarray) -> np.ndarray:
    """Return the highest-scoring class along axis 0, breaking ties by lowest class index."""
    return (
        (raw_scores >= raw_scores.max(axis=0) - TIE_TOLERANCE)
        .argmax(axis=0)
        .astype(np.int32)
    )


def lookup(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather elements of the flattened `table`, twice as fast as bounds-checked indexing.

    Out-of-range indices are clipped. They only occur for rows that are already at a leaf or have a
    missing code, where the result is irrelevant.
    """
    return table.take(indices, mode="clip")


class TreeTraversal(NamedTuple):
    """A batch's `codes`, plus the leaf reached and the branch at each depth, per tree and row."""

    codes: np.ndarray
    rows: np.ndarray
    leaves: np.ndarray
    branches: list[np.ndarray]


class Router:
    """Routes rows through a model's nodes, stored as flat arrays ordered by tree and node number.

    `n_categories` holds the cardinality of each feature, or 0 for a continuous feature.

    Rows are encoded as `codes`, an array of shape (n_features, n_rows). Values with the same code
    are indistinguishable to the model: a code is either a category index or, for a continuous
    value, its bin index (the number of the feature's thresholds below it).
    """

    def __init__(self, nodes: pa.Table, n_categories: Sequence[int]):
        self.tree_no, self.node_no, self.prediction, left_no, right_no = (
            nodes[name].to_numpy()
            for name in ("tree_no", "node_no", "prediction", "left_no", "right_no")
        )
        self._feature_no = nodes["feature_no"].to_numpy().astype(np.intp)
        flat_counts = nodes["class_counts"].combine_chunks().flatten().to_numpy()
        self.class_counts = flat_counts.reshape(len(nodes), -1).T.copy()
        self.class_shares = self.class_counts / self.class_counts.sum(axis=0)
        self.n_nodes = len(nodes)
        self._roots = np.flatnonzero(self.node_no == 0)
        self.n_trees = len(self._roots)

        # Leaves point to themselves, so rows that reach one early stay there on later iterations.
        self.is_leaf = left_no < 0
        self._children = (
            np.column_stack([left_no, right_no]) + self._roots[self.tree_no, None]
        )
        self._children[self.is_leaf] = np.flatnonzero(self.is_leaf)[:, None]
        self._splits_by_depth = []
        level = self._roots
        while len(level := level[~self.is_leaf[level]]):
            self._splits_by_depth.append(level)
            level = self._children[level].ravel()
        self._tabulate_splits(nodes, n_categories)

    def _tabulate_splits(self, nodes: pa.Table, n_categories: Sequence[int]) -> None:
        """Build the `_turns` lookup table: entry `_start[node] + code` is 0 for left, 1 for right.

        Each categorical split has its own slice. Continuous splits share one run of zeros followed
        by ones, each offset so that codes above its threshold map to the ones.
        """
        splits = nodes["split_values"].combine_chunks()
        node_idx = splits.value_parent_indices().to_numpy()
        values = splits.flatten().to_numpy()
        feature_no = self._feature_no[node_idx]
        self.thresholds = {
            i: np.unique(values[feature_no == i])
            for i, n in enumerate(n_categories)
            if not n
        }
        self.n_codes = [
            n or len(self.thresholds[i]) + 1 for i, n in enumerate(n_categories)
        ]

        run_len = max(self.n_codes)
        sizes = nodes["n_categories"].to_numpy().clip(0).astype(np.intp)
        self._start = np.where(sizes > 0, 2 * run_len + sizes.cumsum() - sizes, 0)
        self._turns = np.ones(2 * run_len + sizes.sum(), np.uint8)
        self._turns[:run_len] = 0
        categorical = sizes[node_idx] > 0
        self._turns[
            self._start[node_idx[categorical]] + values[categorical].astype(np.intp)
        ] = 0
        for i, thresholds in self.thresholds.items():
            mask = feature_no == i
            self._start[node_idx[mask]] = (
                run_len - 1 - thresholds.searchsorted(values[mask])
            )

    def codes(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Encode feature columns as codes. Any trailing index columns are passed through."""
        return np.array([self._encoded(i, column) for i, column in enumerate(columns)])

    def chunks(self, batches: Iterable[Sequence[pa.Array]]) -> Iterator[np.ndarray]:
        """Encode each batch of columns and yield its `codes` in chunks sized for routing."""
        chunk_size = max(STEPS_PER_CHUNK // self.n_trees, 1)
        for columns in batches:
            codes = self.codes(columns)
            for start in range(0, max(codes.shape[1], 1), chunk_size):
                yield codes[:, start : start + chunk_size]

    def _encoded(self, feature_no: int, column: pa.Array) -> np.ndarray:
        values = column.fill_null(0).to_numpy()
        if feature_no in self.thresholds:
            values = self.thresholds[feature_no].searchsorted(values)
        return np.where(column.is_valid(), values, MISSING).astype(np.intp)

    def descend(self, codes: np.ndarray) -> TreeTraversal:
        """Traverse every tree from root to leaf for each row, recording the branches taken."""
        rows = np.tile(np.arange(codes.shape[1]), self.n_trees)
        flat_codes = codes.T.ravel()
        row_offsets = rows * len(codes)
        node = self._roots.repeat(codes.shape[1])
        branches = []
        for _ in self._splits_by_depth:
            branches.append(self._branch(flat_codes, row_offsets, node))
            node = lookup(self._children, branches[-1])
        return TreeTraversal(codes, rows, node, branches)

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in each tree, with shape (n_trees, n_rows)."""
        n_rows = codes.shape[1]
        flat_codes = codes.T.ravel()
        row_offsets = np.arange(n_rows) * len(codes)
        leaves = np.empty((self.n_trees, n_rows), np.intp)
        group_size = max(_STEPS_PER_GROUP // max(n_rows, 1), 1)
        for start in range(0, self.n_trees, group_size):
            node = self._roots[start : start + group_size, None]
            for _ in self._splits_by_depth:
                node = lookup(
                    self._children, self._branch(flat_codes, row_offsets, node)
                )
            leaves[start : start + group_size] = node
        return leaves

    def reachable(
        self, paths: TreeTraversal, free: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, leaf) pairs reachable by varying the `free` features, as two arrays.

        The traversal forks wherever a row's actual path, or an earlier fork, tests a free feature.
        """
        is_fork = np.isin(self._feature_no, free).repeat(2)
        flat_codes = paths.codes.T.ravel()
        rows = paths.rows[:0]
        node = paths.leaves[:0]
        for actual_branch in paths.branches:
            branch = self._branch(flat_codes, rows * len(paths.codes), node)
            subforks = np.flatnonzero(lookup(is_fork, branch))
            forks = np.flatnonzero(lookup(is_fork, actual_branch))
            rows = np.concatenate([rows, rows[subforks], paths.rows[forks]])
            branch = np.concatenate(
                [branch, branch[subforks] ^ 1, actual_branch[forks] ^ 1]
            )
            node = lookup(self._children, branch)
        return np.append(paths.rows, rows), np.append(paths.leaves, node)

    def admits(self, codes: Mapping[int, np.ndarray], n_cases: int) -> np.ndarray:
        """Return an (n_nodes, n_cases) mask of the nodes reachable given each case's `codes`."""
        is_reachable = np.ones((self.n_nodes, n_cases), bool)
        for splits in self._splits_by_depth:
            is_reachable[self._children[splits]] = is_reachable[splits, None]
            for feature_no, case_codes in codes.items():
                feature_splits = splits[self._feature_no[splits] == feature_no]
                directions = lookup(
                    self._turns, self._start[feature_splits, None] + case_codes
                )
                for side in (0, 1):
                    is_reachable[self._children[feature_splits, side]] &= (
                        directions == side
                    )
        return is_reachable

    def takes(
        self, branches: Sequence[tuple[int, int, bool]], codes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of rows that take all `branches`, given as (tree, node, goes_left)."""
        matches = np.ones(codes.shape[1], bool)
        for tree_no, node_no, goes_left in branches:
            split = self._roots[tree_no] + node_no
            directions = lookup(
                self._turns[self._start[split] :], codes[self._feature_no[split]]
            )
            matches &= directions != goes_left
        return matches

    def _branch(
        self, flat_codes: np.ndarray, offsets: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Return the branch each row takes: 2 * node for left, 2 * node + 1 for right."""
        code = lookup(flat_codes, offsets + lookup(self._feature_no, node))
        return 2 * node + lookup(self._turns, lookup(self._start, node) + code)

    def raw_scores(self, leaves: np.ndarray) -> np.ndarray:
        """Return (class, row) scores: leaf counts for one tree, else summed leaf probabilities."""
        node_scores = self.class_counts if self.n_trees == 1 else self.class_shares
        return node_scores.take(leaves, axis=1).sum(axis=1)

    def subtree_sums(self, leaf_values: np.ndarray) -> np.ndarray:
        """Aggregate leaf values bottom-up, so each split holds the sum of its subtree's leaves."""
        sums = leaf_values.copy()
        for splits in reversed(self._splits_by_depth):
            sums[splits] = sums[self._children[splits]].sum(axis=1)
        return sums
