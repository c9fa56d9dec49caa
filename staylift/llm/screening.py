"""Prefilter bucket members using bag-of-words bitmaps, before any text is shuffled to a tile.

Texts that only share a passage collide in the same buckets. Each text is summarized by its length and a bitmap
in which every word flips a bit. A substitution changes at most two bits and any other edit one, so the Hamming
distance gives a lower bound on the edit distance, even when the bitmaps are XOR-folded to fewer bits. The filter
has no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylift.llm.support.arrays import flat_bytes
from staylift.llm.support.linking import partition_by_tile
from staylift.llm.support.tasks import map_partitions

BITMAP_BITS = 4096
# Limits a tile of bitmaps to about 32 MB.
TILE_SCALE = 32

_BITMAP_WORDS = BITMAP_BITS // 64
_FOLDED_BITS_PER_WORD = 3

# Maps two text lengths to the maximum edit distance at which the texts are still similar.
EditsAllowed = Callable[[np.ndarray, np.ndarray | int], np.ndarray]
Tile = dict[str, np.ndarray]


def word_bitmap(words: np.ndarray) -> np.ndarray:
    flip_counts = np.bincount(
        (words % BITMAP_BITS).astype(np.int64), minlength=BITMAP_BITS
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)


def with_a_chance(members: DataFrame, edits_allowed: EditsAllowed) -> DataFrame:
    """Return ``bucket``, ``id`` and ``root`` for members whose ``length`` and ``bitmap`` allow an in-bucket match."""

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(batches):
            if (is_candidate := _candidate_mask(tile, edits_allowed)).any():
                yield pa.record_batch(
                    {
                        name: tile[name][is_candidate]
                        for name in ("bucket", "id", "root")
                    }
                )

    tiles = partition_by_tile(
        members, ["length", "bitmap"], TILE_SCALE
    ).sortWithinPartitions("bucket", "tile", "length")
    return map_partitions(
        tiles, filter_candidates, "bucket bigint, id bigint, root bigint"
    ).distinct()


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    """Yield each tile's columns as NumPy arrays. The batches must be sorted by bucket and tile."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], Tile]]:
        for batch in batches:
            names = (name for name in batch.schema.names if name != "bitmap")
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False) for name in names
            }
            columns["bitmap"] = (
                flat_bytes(batch["bitmap"])[1].view(np.uint64).reshape(len(batch), -1)
            )
            buckets = columns["bucket"]
            tiles = columns["tile"]
            starts = (
                np.flatnonzero(
                    (buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *starts.tolist(), len(batch)]):
                yield (buckets[start], tiles[start]), {
                    name: column[start:end] for name, column in columns.items()
                }

    for _, group in groupby(iter_slices(), itemgetter(0)):
        parts = [part for _, part in group]
        yield (
            {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
            if parts[1:]
            else parts[0]
        )


def _candidate_mask(tile: Tile, edits_allowed: EditsAllowed) -> np.ndarray:
    """Flag both texts of every pair within the length and Hamming distance bounds.

    Rows are sorted by length, so each text is compared only with subsequent texts of similar length.
    """
    lengths = tile["length"]
    bitmaps = tile["bitmap"]
    roots = tile["root"]
    is_stray = tile["is_stray"]
    is_partner = tile["is_partner"]
    max_edits = edits_allowed(lengths, lengths).astype(np.int64)
    window_ends = np.searchsorted(lengths - max_edits, lengths, side="right")
    slack = 2 * max_edits - lengths
    is_candidate = np.zeros(len(lengths), bool)

    @cache
    def fold_bitmaps(words: int) -> np.ndarray:
        return np.bitwise_xor.reduce(
            bitmaps.reshape(len(bitmaps), -1, words), axis=1
        ).T.copy()

    for i in np.flatnonzero(window_ends > np.arange(1, len(window_ends) + 1)).tolist():
        length = int(lengths[i])
        window = slice(i + 1, window_ends[i])
        folded = fold_bitmaps(
            min(_BITMAP_WORDS, 1 << (_FOLDED_BITS_PER_WORD * length // 64).bit_length())
        )
        distances = np.bitwise_count(folded[:, window] ^ folded[:, i, None]).sum(
            axis=0, dtype=np.int16
        )
        matches = i + 1 + np.flatnonzero(distances <= slack[window] + length)
        if len(matches):
            is_eligible = (is_stray[i] & is_partner[matches]) | (
                is_partner[i] & is_stray[matches]
            )
            matches = matches[
                is_eligible
                & (roots[matches] != roots[i])
                & ~(is_candidate[i] & is_candidate[matches])
            ]
            distances = np.bitwise_count(bitmaps[matches] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int16
            )
            matches = matches[distances <= slack[matches] + length]
            is_candidate[matches] = True
            is_candidate[i] |= len(matches) > 0
    return is_candidate
