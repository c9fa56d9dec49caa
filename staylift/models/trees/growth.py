"""Gradient boosting with log loss, following MLlib's ``GBTClassifier``.

Tasks aggregate weights and residuals per bin. The driver selects splits from those histograms alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from staylift.models.trees.binning import Binning, Bins

if TYPE_CHECKING:
    from staylift.models.boosting import TreeSettings

# Gains below this threshold are rounding error.
_MIN_GAIN = 1e-20

# (leaf, feature, split point index). The n-th split (1-based) moves rows above the split point to leaf n.
Split = tuple[int, int, int]
# (splits, leaf values). A leaf's value is added to the margin of each row in that leaf.
Tree = tuple[Sequence[Split], Sequence[float]]


def assign_leaves(bins: Bins, splits: Sequence[Split]) -> np.ndarray:
    """Return the leaf index of each row."""
    leaves = np.zeros(bins.members, np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, point_index) in enumerate(splits, 1):
        leaves += ((leaves == leaf) & bins.above(feature, point_index)).view(
            np.uint8
        ) * leaves.dtype.type(new_leaf - leaf)
    return leaves


def update_margins(
    margins: np.ndarray, bins: Bins, trees: Iterable[Tree]
) -> np.ndarray:
    """Return the margins (half the log odds of retention) with the predictions of ``trees`` added."""
    for splits, leaf_values in trees:
        margins = margins + np.array(leaf_values).take(assign_leaves(bins, splits))
    return margins


class HistogramRequest(NamedTuple):
    """The ``leaves`` a model needs histograms for in one pass, given the ``splits`` of its current tree."""

    new_trees: Sequence[Tree]
    splits: Sequence[Split]
    leaves: Sequence[int]


class Block(NamedTuple):
    """A block of binned rows, with their ``margins`` for each model trained on them."""

    bins: Bins
    stayed: np.ndarray
    class_weights: np.ndarray
    margins: dict[int, np.ndarray]

    def histograms(self, model_id: int, request: HistogramRequest) -> np.ndarray:
        """Sum weights and weighted residuals per leaf and cell. Integer values keep the sums order-independent."""
        margins = update_margins(self.margins[model_id], self.bins, request.new_trees)
        leaves = assign_leaves(self.bins, request.splits)
        sums = []
        churner_weight, stayer_weight = self.class_weights
        for leaf in request.leaves:
            rows = np.flatnonzero(leaves == leaf) if request.splits else slice(None)
            stayed = self.stayed[rows].astype(float)
            weights = churner_weight + (stayer_weight - churner_weight) * stayed
            # Pack the weight and residual into a complex number to accumulate both in one scan.
            stats = weights.astype(complex)
            stats.imag = np.rint(
                weights * (stayed - 1 / (1 + np.exp(-2 * margins[rows])))
            )
            sums.append(self.bins.histogram(rows, stats))
        return np.array(sums).view(float).astype(np.int64).reshape(len(sums), -1, 2)


@dataclass
class Node:
    """A tree node with its total weight, mean residual and, for internal nodes, its split."""

    leaf: int
    weight: int
    residual: float
    feature: int = -1
    threshold: float = 0.0
    gain: float = 0.0
    children: tuple[Node, ...] = ()


class Ensemble:
    """A boosted model, trained one tree level per ``request``/``grow`` cycle."""

    def __init__(self, settings: TreeSettings, binning: Binning, unit_weight: int):
        settings.require_valid()
        self.settings = settings
        self.binning = binning
        self.unit_weight = unit_weight
        self.roots: list[Node] = []
        self.trees: list[Tree] = []
        self._start_tree()

    @property
    def is_complete(self) -> bool:
        return len(self.trees) >= self.settings.n_trees

    def scale_and_rate(self, tree_id: int) -> tuple[float, float]:
        """Return a tree's residual-to-target scale factor and weight. The first tree fits labels of -1 and 1."""
        return (4.0, self.settings.learning_rate) if tree_id else (2.0, 1.0)

    def request(self, num_cached_trees: int) -> HistogramRequest:
        """Request only the lower-weight child of each split; its sibling is derived by histogram subtraction."""
        leaves = [_lighter_child(parent).leaf for parent, _ in self._parents]
        return HistogramRequest(
            self.trees[num_cached_trees:], tuple(self._splits), leaves or [0]
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Split every node at the deepest level that has sufficient gain."""
        level = []
        if not self._parents:
            weight, residual_sum = (
                histograms[0, : self.binning.first_cells[1]].sum(axis=0).tolist()
            )
            self.roots.append(Node(0, weight, residual_sum / weight))
            self._leaves = [self.roots[-1]]
            level.append((self.roots[-1], histograms[0]))
        for (parent, parent_hist), hist in zip(self._parents, histograms):
            level += [
                (child, hist if child is _lighter_child(parent) else parent_hist - hist)
                for child in parent.children
            ]
        self._depth += 1
        self._parents = [
            (node, histogram)
            for node, histogram in level
            if self._split(node, histogram)
        ]
        if self._depth >= self.settings.max_depth or not self._parents:
            scale, rate = self.scale_and_rate(len(self.trees))
            self.trees.append(
                (self._splits, [rate * scale * node.residual for node in self._leaves])
            )
            self._start_tree()

    def _start_tree(self) -> None:
        self._depth, self._splits, self._leaves, self._parents = 0, [], [], []

    def _split(self, node: Node, histogram: np.ndarray) -> bool:
        """Apply the split with the largest variance reduction (first on ties). Return whether the node was split."""
        binning = self.binning
        cumulative = histogram.T.cumsum(axis=1)
        total = cumulative[:, binning.first_cells[1] - 1, None]
        left = cumulative - total * binning.cell_features
        right = total - left
        min_leaf_weight = max(1.0, self.settings.min_leaf_share * self.roots[-1].weight)
        cells = np.flatnonzero(np.minimum(left[0], right[0]) >= min_leaf_weight)
        left, right = left[:, cells], right[:, cells]
        gains = (
            (left[0] / node.weight)
            * (right[0] / node.weight)
            * (left[1] / left[0] - right[1] / right[0]) ** 2
        )
        if self._depth > self.settings.max_depth or gains.max(initial=0) < _MIN_GAIN:
            return False
        best = gains.argmax()
        node.feature, node.gain = int(binning.cell_features[cells[best]]), float(
            gains[best]
        )
        point_index = int(cells[best] - binning.first_cells[node.feature])
        node.threshold = float(binning.points[node.feature][point_index])
        self._splits.append((node.leaf, node.feature, point_index))
        child_stats = zip(
            (node.leaf, len(self._splits)),
            (left[:, best].tolist(), right[:, best].tolist()),
        )
        node.children = tuple(
            Node(leaf, weight, residual_sum / weight)
            for leaf, (weight, residual_sum) in child_stats
        )
        self._leaves[node.leaf] = node.children[0]
        self._leaves.append(node.children[1])
        return True


def _lighter_child(parent: Node) -> Node:
    return min(parent.children, key=lambda child: child.weight)
