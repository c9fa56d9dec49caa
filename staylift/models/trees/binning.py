"""Feature binning: compute split points from all rows and discretize blocks of rows into bins."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staylift.errors import TrainingDataError

MAX_BINS = 32
MAX_DISTINCT_VALUES = 10_000


class ValueHistogram(NamedTuple):
    """A feature's distinct values in ascending order, with their integer weights.

    Above ``MAX_DISTINCT_VALUES``, values that differ only in their lowest ``merged_bits`` bits are
    merged into the smallest of them. The result is independent of partitioning and row order.
    """

    values: np.ndarray
    weights: np.ndarray
    merged_bits: int

    @classmethod
    def of(
        cls, values: np.ndarray, weights: np.ndarray, merged_bits: int = 0
    ) -> ValueHistogram:
        if not np.isfinite(values).all():
            raise TrainingDataError("a feature holds a value that is not finite")
        order = np.argsort(values)
        # Adding zero normalizes -0.0 to 0.0.
        values = values[order] + 0.0
        bit_diffs = values[1:].view(np.uint64) ^ values[:-1].view(np.uint64)
        if len(values) > MAX_DISTINCT_VALUES:
            max_merged_diff = np.partition(bit_diffs, -MAX_DISTINCT_VALUES)[
                -MAX_DISTINCT_VALUES
            ]
            merged_bits = max(merged_bits, int(max_merged_diff).bit_length())
        starts = np.flatnonzero(np.append(True, bit_diffs >> merged_bits > 0))
        return cls(values[starts], np.add.reduceat(weights[order], starts), merged_bits)

    def merge(self, other: ValueHistogram) -> ValueHistogram:
        values = np.append(self.values, other.values)
        weights = np.append(self.weights, other.weights)
        return ValueHistogram.of(
            values, weights, max(self.merged_bits, other.merged_bits)
        )

    def split_points(self, total_weight: int) -> np.ndarray:
        """Return midpoints at weighted quantiles. Any ``total_weight`` not in the histogram goes to the value 0."""
        zero_weight = total_weight - self.weights.sum()
        values, weights, _ = (
            self.merge(ValueHistogram(np.zeros(1), np.array([zero_weight]), 0))
            if zero_weight
            else self
        )
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) <= MAX_BINS:
            return midpoints
        centres = (weights.cumsum() - weights / 2)[1:]
        steps = np.arange(1, MAX_BINS)
        nearest_indices = np.searchsorted(
            centres, steps * (total_weight / MAX_BINS), side="right"
        )
        distinct_indices = np.maximum.accumulate(nearest_indices - steps) + steps
        return midpoints[distinct_indices[distinct_indices < len(midpoints)]]


def iter_feature_columns(
    block: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
    """Yield the feature index, row indices and values of each feature present in a block."""
    values = block["values"].flatten().to_numpy()
    if "indices" not in block.schema.names:
        for feature, column in enumerate(values.reshape(len(block), -1).T):
            yield feature, slice(None), column
        return
    features = block["indices"].flatten().to_numpy()
    rows = block["indices"].value_parent_indices().to_numpy()
    order = np.argsort(features, kind="stable")
    for entries in np.split(
        order, np.flatnonzero(np.diff(features[order], prepend=-1))
    )[1:]:
        yield int(features[entries[0]]), rows[entries], values[entries]


class Binning:
    """Split ``points`` for every feature. Histograms are flat arrays with one *cell* per bin, ordered by feature."""

    def __init__(self, points: Sequence[np.ndarray]):
        self.points = points
        self.first_cells = np.cumsum(
            [0, *(len(thresholds) + 1 for thresholds in points)]
        )
        self.zero_cells = self.first_cells[:-1] + [
            np.searchsorted(thresholds, 0.0) for thresholds in points
        ]
        self.cell_features = np.repeat(
            np.arange(len(points)), np.diff(self.first_cells)
        )

    def apply(self, block: pa.RecordBatch) -> Bins:
        return (
            SparseBins(block, self)
            if "indices" in block.schema.names
            else DenseBins(block, self)
        )


class DenseBins:
    """Dense bin indices, stored as one byte per row and feature."""

    def __init__(self, block: pa.RecordBatch, binning: Binning):
        self.members = len(block)
        self._first_cells = binning.first_cells
        columns = [
            np.searchsorted(binning.points[feature], values)
            for feature, _, values in iter_feature_columns(block)
        ]
        self._bins = np.array(columns, np.uint8)

    def above(self, feature: int, point_index: int) -> np.ndarray:
        """Return a mask of the rows whose feature value exceeds the split point at ``point_index``."""
        return self._bins[feature] > point_index

    def histogram(self, rows: np.ndarray | slice, stats: np.ndarray) -> np.ndarray:
        """Sum the ``stats`` of the given ``rows`` per histogram cell."""
        sums = np.zeros(self._first_cells[-1], stats.dtype)
        for offset, column in zip(self._first_cells, self._bins):
            np.add.at(sums[offset:], column[rows].astype(np.intp), stats)
        return sums


class SparseBins:
    """Bin indices for explicit entries only, so memory and compute do not scale with rows times features."""

    def __init__(self, block: pa.RecordBatch, binning: Binning):
        self.members = len(block)
        self._first_cells = binning.first_cells
        self._zero_cells = binning.zero_cells
        rows = [np.empty(0, np.int32)]
        cells = [np.empty(0, np.int32)]
        counts = np.zeros(len(self._first_cells), np.int64)
        for feature, row_indices, values in iter_feature_columns(block):
            rows.append(row_indices)
            cells.append(
                self._first_cells[feature]
                + np.searchsorted(binning.points[feature], values)
            )
            counts[feature + 1] = len(values)
        self._rows = np.concatenate(rows, dtype=np.int32)
        self._cells = np.concatenate(cells, dtype=np.int32)
        self._first_entries = counts.cumsum()

    def above(self, feature: int, point_index: int) -> np.ndarray:
        cell = self._first_cells[feature] + point_index
        entries = slice(*self._first_entries[feature : feature + 2])
        is_above = np.full(self.members, self._zero_cells[feature] > cell)
        is_above[self._rows[entries]] = self._cells[entries] > cell
        return is_above

    def histogram(self, rows: np.ndarray | slice, stats: np.ndarray) -> np.ndarray:
        stats_by_row = np.zeros(self.members, stats.dtype)
        sums = np.zeros(self._first_cells[-1], stats.dtype)
        stats_by_row[rows] = stats
        np.add.at(sums, self._cells.astype(np.intp), stats_by_row.take(self._rows))
        sums[self._zero_cells] += stats.sum() - np.add.reduceat(
            sums, self._first_cells[:-1]
        )
        return sums


Bins = DenseBins | SparseBins
