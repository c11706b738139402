"""Exact Shapley values of a model's features for a batch of rows.

A leaf's contribution to the value of a feature coalition is its score times one factor per feature
on its path. For a feature in the coalition, the factor is 1 if the row satisfies all of its split
conditions and 0 otherwise. For any other feature, it is the fraction of training weight that
satisfies them. The Shapley value of such a product is the integral of a polynomial (Owen, 1972),
which Gauss-Legendre quadrature evaluates exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from treelab.functions.routing import Router


class LeafGame(NamedTuple):
    """A leaf's cooperative game: its value, and each path feature's branches and cover fraction."""

    worth: float
    features: list[int]
    branches: list[list[tuple[int, int, bool]]]
    shares: np.ndarray

    @classmethod
    def of(cls, path: Sequence[dict], class_index: int, n_trees: int) -> LeafGame:
        branches = defaultdict(list)
        cover = defaultdict(lambda: 1.0)
        for split, child in pairwise(path):
            goes_left = child["node_no"] == split["left_no"]
            branches[split["feature_no"]].append(
                (split["tree_no"], split["node_no"], goes_left)
            )
            cover[split["feature_no"]] *= child["share"]
        counts = path[-1]["class_counts"]
        value = counts[class_index] / sum(counts) / n_trees
        return cls(
            value,
            list(branches),
            list(branches.values()),
            np.array(list(cover.values())),
        )


def shapley_values(
    router: Router, games: Sequence[LeafGame], codes: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for the rows in `codes`, with shape (n_features, n_rows)."""
    values = np.zeros(codes.shape)
    points, weights = np.polynomial.legendre.leggauss(
        max(len(g.features) for g in games) // 2 + 1
    )
    inclusion_probs = (points[:, None, None] + 1) / 2
    for game in games:
        if not game.features:
            continue
        masks = np.array([router.takes(branches, codes) for branches in game.branches])
        pattern_idx = slice(None)
        bits = np.arange(len(masks))
        if 2 ** len(masks) < codes.shape[1]:
            # There are fewer pass/fail patterns than rows, so evaluate each pattern only once.
            pattern_idx = 2**bits @ masks
            masks = np.arange(2 ** len(masks)) >> bits[:, None] & 1
        gains = masks - game.shares[:, None]
        factors = game.shares[:, None] + inclusion_probs * gains
        integrals = np.tensordot(
            weights / 2, factors.prod(axis=1, keepdims=True) / factors, axes=1
        )
        for feature_no, contributions in zip(
            game.features, game.worth * gains * integrals
        ):
            values[feature_no] += contributions[pattern_idx]
    return values
