"""Task-side training of one tree: build class histograms per node and bin, then select splits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from treelab.functions.routing import lookup


class Bins(NamedTuple):
    """A feature's bins, with one code per category or per interval defined by `thresholds`.

    If `all_subsets` is set, every category subset is evaluated instead of only ordered splits.
    """

    n_codes: int
    thresholds: np.ndarray | None = None
    all_subsets: bool = False


class Split(NamedTuple):
    """A candidate node split. `sides` holds the class counts of the left and right children."""

    gain: float
    feature_no: int
    goes_left: np.ndarray
    sides: list[list[int]]


@dataclass(eq=False)
class Node:
    """A tree node during training. `goes_left` is a mask over the split feature's bin codes."""

    tree_no: int
    depth: int
    class_counts: Sequence[int]
    candidates: Sequence[int] = ()
    gain: float = 0.0
    feature_no: int = 0
    goes_left: np.ndarray | None = None
    children: tuple[Node, ...] = ()

    def subtree(self) -> Iterator[Node]:
        """Yield this node and its descendants in preorder."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def gini(counts: np.ndarray) -> np.ndarray:
    """Compute Gini impurity from class counts along the first axis."""
    total = np.maximum(counts.sum(axis=0), 1)
    impurity = 1.0
    for proportion in counts / total:
        impurity = impurity - proportion * proportion
    return impurity


class Frontier:
    """A tree's open nodes (those awaiting a split) and the lookup tables that route rows to them.

    Histograms are stored in one flat array with a cell per (node, candidate feature, bin, class).
    """

    def __init__(self, root: Node, open_nodes: Sequence[Node], bins: Sequence[Bins]):
        self.bins = bins
        self.n_classes = len(root.class_counts)
        self._depth = max(node.depth for node in open_nodes)
        n_codes = np.array([feature.n_codes for feature in bins])
        # Rows that don't reach an open node are counted in a trailing dummy node.
        self._candidates = np.array(
            [node.candidates for node in (*open_nodes, open_nodes[0])]
        )
        sizes = n_codes[self._candidates] * self.n_classes
        self._first_cell = sizes.cumsum().reshape(sizes.shape) - sizes
        self.n_cells = int(sizes.sum())

        # Each node is identified by its start offset in `_next`. Leaves point to themselves.
        nodes = list(root.subtree())
        feature_no = np.array([node.feature_no for node in nodes])
        widths = n_codes[feature_no]
        offsets = dict(zip(nodes, (widths.cumsum() - widths).tolist()))
        self._feature_no = feature_no.astype(np.min_scalar_type(len(bins))).repeat(
            widths
        )
        self._next = np.repeat(list(offsets.values()), widths)
        for node in nodes:
            if node.children:
                child_offsets = np.where(
                    node.goes_left, *map(offsets.get, node.children)
                )
                self._next[offsets[node] : offsets[node] + len(child_offsets)] = (
                    child_offsets
                )
        n_open = len(open_nodes)
        self._open_no = np.full(len(self._next), n_open, np.min_scalar_type(n_open))
        self._open_no[[offsets[node] for node in open_nodes]] = np.arange(n_open)

    def count(
        self,
        histogram: np.ndarray,
        codes: np.ndarray,
        cell_offsets: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each row's sample weight to `histogram` in place.

        `codes` has shape (rows, features). `cell_offsets` is `codes * n_classes` plus each row's
        class index.
        """
        rows = np.flatnonzero(weights != 0)
        row_weights = lookup(weights, rows).astype(histogram.dtype)
        row_start = rows * codes.shape[1]
        node = np.zeros(1, np.intp)
        for _ in range(self._depth):
            code = lookup(codes, row_start + lookup(self._feature_no, node))
            node = lookup(self._next, node + code)
        open_no = lookup(self._open_no, node).astype(np.intp)
        for feature_no, first_cell in zip(self._candidates.T, self._first_cell.T):
            offset = lookup(cell_offsets, row_start + lookup(feature_no, open_no))
            np.add.at(histogram, lookup(first_cell, open_no) + offset, row_weights)

    def best_splits(self, histogram: np.ndarray) -> Iterator[Split]:
        """Yield the highest-gain split for each open node. Ties go to the first candidate."""
        candidates = self._candidates[:-1]
        gains = np.empty(candidates.shape)
        positions = np.empty_like(candidates)
        splits = {}
        for feature_no in np.unique(candidates).tolist():
            bins = self.bins[feature_no]
            indices = np.nonzero(candidates == feature_no)
            offsets = (
                self._first_cell[indices][:, None]
                + np.arange(bins.n_codes) * self.n_classes
            )
            counts = histogram[offsets + np.arange(self.n_classes)[:, None, None]]
            gains[indices], *splits[feature_no] = _best_split_for_feature(counts, bins)
            positions[indices] = np.arange(len(offsets))
        for open_no, best in enumerate(gains.argmax(axis=1)):
            feature_no, position = (
                int(candidates[open_no, best]),
                positions[open_no, best],
            )
            goes_left, *child_counts = splits[feature_no]
            child_counts = [child[:, position].tolist() for child in child_counts]
            yield Split(
                float(gains[open_no, best]),
                feature_no,
                goes_left[position],
                child_counts,
            )


def _best_split_for_feature(counts: np.ndarray, bins: Bins) -> tuple[np.ndarray, ...]:
    """Find each node's best split on one feature, given counts of shape (classes, nodes, bins).

    Return the gains, `goes_left` masks, left class counts and right class counts.
    """
    nodes = np.arange(counts.shape[1])
    codes = np.arange(bins.n_codes)
    if bins.all_subsets:
        subsets = np.arange(1, 2 ** (bins.n_codes - 1))[:, None] >> codes & 1
        left = counts @ subsets.T
    else:
        order = np.tile(codes, (len(nodes), 1))
        if bins.thresholds is None:
            sort_key = counts[1] if len(counts) == 2 else gini(counts)
            order = np.where(counts.any(axis=0), sort_key, np.inf).argsort(
                kind="stable"
            )
        left = np.take_along_axis(counts, order[None], axis=2).cumsum(axis=2)
    parent = counts.sum(axis=2, keepdims=True)
    right = parent - left
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    n_total = np.maximum(n_left + n_right, 1)
    gain = (
        gini(parent) - n_left / n_total * gini(left) - n_right / n_total * gini(right)
    )
    gain[(n_left == 0) | (n_right == 0)] = -np.inf
    best = gain.argmax(axis=1)
    goes_left = (
        subsets[best] == 1 if bins.all_subsets else order.argsort() <= best[:, None]
    )
    return gain[nodes, best], goes_left, left[:, nodes, best], right[:, nodes, best]
