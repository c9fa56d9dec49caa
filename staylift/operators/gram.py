"""Tiled computation of a sparse matrix's Gram matrix.

A self-join on the long-format table would shuffle one row per item pair per member. Instead,
items are split into blocks, and each task multiplies its members' rows into one dense tile per
pair of blocks. A task emits only tile cells, regardless of how many members it processes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, struct

TILE_WIDTH = 512
CELL_SCHEMA = "index_a bigint, index_b bigint, shared bigint, product double"


def column_products(
    entries: DataFrame, key: str, columns: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Compute the co-occurrence count and dot product of each pair of matrix columns that share a row.

    ``entries`` holds one non-zero ``value`` per row ``key`` and column ``index``, from 0 to
    ``columns - 1``. Returns ``index_a < index_b``, ``shared`` and ``product``.
    """
    cell = struct(
        (col("index") % tile_width).cast("int").alias("slot"),
        col("value").cast("double").alias("value"),
    )
    # A segment holds one row's entries in one block, so the collected list is bounded by the tile width.
    segments = entries.groupBy(
        key, floor(col("index") / tile_width).alias("block")
    ).agg(collect_list(cell).alias("cells"))
    left = [col("block").alias("block_a"), col("cells").alias("cells_a")]
    right = [col("block").alias("block_b"), col("cells").alias("cells_b")]
    if columns <= tile_width:
        tiles = segments.select(*left, *right)
    else:
        tiles = (
            segments.select(key, *left)
            .join(segments.select(key, *right), key)
            .filter(col("block_a") <= col("block_b"))
            .drop(key)
            .sortWithinPartitions("block_a", "block_b")
        )
    return (
        tiles.mapInArrow(
            _make_tile_multiplier(max(1, min(columns, tile_width))), CELL_SCHEMA
        )
        .groupBy("index_a", "index_b")
        .agg(F.sum("shared").alias("shared"), F.sum("product").alias("product"))
    )


def _make_tile_multiplier(
    width: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors need NumPy but not this package."""

    def to_dense(segments: pa.ListArray) -> np.ndarray:
        cells = segments.flatten()
        row_indices = np.repeat(
            np.arange(len(segments)), segments.value_lengths().to_numpy()
        )
        matrix = np.zeros((len(segments), width))
        matrix[row_indices, cells.field("slot").to_numpy()] = cells.field(
            "value"
        ).to_numpy()
        return matrix

    def split_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            a = batch["block_a"].to_numpy()
            b = batch["block_b"].to_numpy()
            starts = np.flatnonzero(np.diff(a, prepend=-1) | np.diff(b, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], len(a)]):
                yield (int(a[start]), int(b[start])), batch[start:stop]

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (block_a, block_b), tile_batches in groupby(
            split_by_tile(batches), key=lambda entry: entry[0]
        ):
            cooccurrences, product = np.zeros((2, width, width))
            for _, batch in tile_batches:
                a = to_dense(batch["cells_a"])
                b = to_dense(batch["cells_b"])
                product += a.T @ b
                cooccurrences += (a != 0).T.astype(np.float32) @ (b != 0).astype(
                    np.float32
                )
            i, j = np.nonzero(
                np.triu(cooccurrences, 1) if block_a == block_b else cooccurrences
            )
            yield pa.record_batch(
                {
                    "index_a": i + block_a * width,
                    "index_b": j + block_b * width,
                    "shared": cooccurrences[i, j].astype(np.int64),
                    "product": product[i, j],
                }
            )

    return multiply_tiles
