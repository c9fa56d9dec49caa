"""Banded edit distance using Myers' bit-parallel algorithm (1999)."""

from __future__ import annotations

import numpy as np

_COLUMNS_PER_BLOCK = 128
_FIRST_BAND = 256


def within_distance(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    A narrow band is tried first so that long near-duplicates take linear time.
    """
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    length_diff = len(longer) - len(shorter)
    if (
        length_diff > limit
        or len(longer) - _count_common_items(longer, shorter) > limit
    ):
        return False
    longer, shorter = _strip_common_affixes(longer, shorter)
    band = length_diff + _FIRST_BAND
    while band < limit:
        if banded_distance(longer, shorter, band) <= limit:
            return True
        band *= 4
    return banded_distance(longer, shorter, limit) <= limit


def banded_distance(longer: np.ndarray, shorter: np.ndarray, band: int) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound.

    ``band`` must be at least the length difference. Only rows ``top`` to ``bottom`` of a DP column are stored,
    as the distance at ``top`` plus bit vectors of the positive (``vp``) and negative (``vn``) vertical deltas.
    """
    length_diff = len(longer) - len(shorter)
    margin = (band - length_diff) // 2
    top = bottom = distance = vp = vn = 0
    for start in range(0, len(shorter), _COLUMNS_PER_BLOCK):
        columns = shorter[start : start + _COLUMNS_PER_BLOCK]
        n_added = min(len(longer), start + len(columns) + length_diff + margin) - bottom
        vp |= _low_bits_mask(n_added) << (bottom - top)
        n_dropped = max(0, start - margin) - top
        distance += (
            (vp & _low_bits_mask(n_dropped)).bit_count()
            - (vn & _low_bits_mask(n_dropped)).bit_count()
            + len(columns)
        )
        top = top + n_dropped
        bottom = bottom + n_added
        vp = vp >> n_dropped
        vn = vn >> n_dropped

        row_mask = _low_bits_mask(bottom - top)
        for packed in np.packbits(
            columns[:, None] == longer[top:bottom], axis=1, bitorder="little"
        ):
            match_mask = int.from_bytes(packed.tobytes(), "little")
            d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | (row_mask ^ (d0 | vp))) << 1 | 1
            vp = ((vp & d0) << 1 | (row_mask ^ (d0 | hp))) & row_mask
            vn = hp & d0 & row_mask
    return distance + vp.bit_count() - vn.bit_count() + len(longer) - bottom


def _low_bits_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1


def _strip_common_affixes(
    longer: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    for _ in ("start", "end"):
        mismatches = np.flatnonzero(longer[: len(shorter)] != shorter)
        affix_length = mismatches[0] if len(mismatches) else len(shorter)
        longer = longer[affix_length:][::-1]
        shorter = shorter[affix_length:][::-1]
    return longer, shorter


def _count_common_items(a: np.ndarray, b: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the matches in any alignment."""
    a, b = np.sort(a), np.sort(b)
    # The nth occurrence of an item in one sequence can only match the nth occurrence in the other.
    occurrence_rank = np.arange(len(b)) - b.searchsorted(b)
    match_indices = a.searchsorted(b) + occurrence_rank
    in_bounds = match_indices < len(a)
    return int(np.count_nonzero(a[match_indices[in_bounds]] == b[in_bounds]))
