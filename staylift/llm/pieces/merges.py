"""Determine which pieces can be adjacent in a valid BPE encoding.

BPE scores are merge priorities, so maximising their sum does not give the BPE encoding. However, a
sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). Using this as the transition constraint, Viterbi search produces
the same pieces as applying the merges.
"""

from __future__ import annotations

import math
from functools import cached_property
from itertools import pairwise

import numpy as np

from staylift.llm.pieces.vocabulary import Vocabulary

_CACHE_SLOTS = 1_048_573


class MergeRules:
    """Replays the merges that build two adjacent pieces to detect any merge across their boundary."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.pieces
        self._size = len(vocabulary.scores)
        ranks = {piece: -float(vocabulary.scores[i]) for piece, i in ids.items()}
        # For each piece and step, store the rank of the next merge and the first and last symbols before it.
        shape = self._size, max(map(len, ids))
        self._next = np.full(shape, np.inf, np.float32)
        self._first, self._last = np.full((2, *shape), vocabulary.unknown_id, np.int32)
        self.reachable = {}
        for piece, i in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[i, step], self._last[i, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                pair_ranks = [
                    ranks.get(left + right, math.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_rank := min(pair_ranks, default=math.inf)) == math.inf:
                    break
                pos = pair_ranks.index(best_rank)
                self._next[i, step], symbols[pos : pos + 2] = best_rank, [
                    symbols[pos] + symbols[pos + 1]
                ]
            if len(symbols) == 1:
                self.reachable[piece] = i

        splits = (
            (piece[:split_pos], piece[split_pos:])
            for piece in ids
            for split_pos in range(1, len(piece))
        )
        merges = sorted(
            (ids[a] * self._size + ids[b], ranks[a + b])
            for a, b in splits
            if a in ids and b in ids
        )
        self._merge_keys = np.array([key for key, _ in merges] + [self._size**2])
        self._merge_ranks = np.array(
            [rank for _, rank in merges] + [np.inf], np.float32
        )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text encodes to exactly those two pieces."""
        key = left.astype(np.int64) * self._size + right
        entries = self._verdicts[key % _CACHE_SLOTS]
        if (is_miss := entries >> 1 != key).any():
            missing_keys, inverse = np.unique(key[is_miss], return_inverse=True)
            new_entries = missing_keys << 1 | self._stay_apart(
                *np.divmod(missing_keys, self._size)
            )
            self._verdicts[missing_keys % _CACHE_SLOTS], entries[is_miss] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """A fixed-size cache. Each slot stores a pair's key, with the result in the lowest bit."""
        return np.full(_CACHE_SLOTS, -1, np.int64)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(pair_idx):
            left_idx = (left[pair_idx], left_step)
            right_idx = (right[pair_idx], right_step)
            left_rank = self._next[left_idx]
            right_rank = self._next[right_idx]
            boundary_rank = self._rank_of_merge(
                self._last[left_idx], self._first[right_idx]
            )
            # Ties in rank are broken in favour of the leftmost merge.
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_valid[pair_idx[crosses_boundary]] = False
            active = ~crosses_boundary & (np.minimum(left_rank, right_rank) < np.inf)
            merge_left = left_rank <= right_rank
            pair_idx, left_step, right_step = np.stack(
                [pair_idx, left_step + merge_left, right_step + ~merge_left]
            )[:, active]
        return is_valid

    def _rank_of_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self._size + right
        slot = np.searchsorted(self._merge_keys, key)
        return np.where(self._merge_keys[slot] == key, self._merge_ranks[slot], np.inf)
