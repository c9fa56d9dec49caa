"""Vectorised Viterbi segmentation. Words of equal length are processed as one batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from staylift.llm.pieces.merges import MergeRules
from staylift.llm.pieces.vocabulary import Vocabulary
from staylift.llm.support.arrays import (
    as_binary,
    as_lists,
    concatenate_runs,
    flat_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
)

UNKNOWN_PENALTY = 10.0

_NO_PIECE = -1
_NO_CHARACTER = 0x110000
_HASH_BASE = 0x9E3779B97F4A7C15
_PAIR_BITS = 22
_PROBE_BATCH_SIZE = 1 << 19


class Segmenter:
    """Splits normalised texts into words and segments each word into its optimal sequence of piece ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._rules = MergeRules(vocabulary) if vocabulary.is_bpe else None
        pieces = self._rules.reachable if self._rules else vocabulary.pieces
        offsets, characters = _code_points(list(pieces))
        self._powers = np.cumprod(np.full(max(map(len, pieces)), _HASH_BASE, np.uint64))
        pos_from_end = (
            offsets[offsets_to_run_ids(offsets) + 1] - 1 - np.arange(len(characters))
        )
        keys = np.add.reduceat(
            (characters + 1) * self._powers[pos_from_end], offsets[:-1]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ids = np.fromiter(pieces.values(), np.int32)[order]

        self._scores = np.append(vocabulary.scores, -np.inf)
        self._scores[vocabulary.unknown_id] = (
            vocabulary.scores[self._ids].min() - UNKNOWN_PENALTY
        )
        self._joinable = np.zeros(1 << _PAIR_BITS, bool)
        self._joinable[_hash_bigrams(characters)[pos_from_end[:-1] > 0]] = True

    def split(self, texts: Sequence[str]) -> pa.ListArray:
        """Split each text into UTF-32 words, breaking at character bigrams that occur in no piece."""
        offsets, characters = _code_points(texts)
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_hash_bigrams(characters)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return as_lists(
            np.searchsorted(boundaries, offsets), as_binary(boundaries, characters)
        )

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids for each word produced by ``split``. Requires at least one word."""
        offsets, data = flat_bytes(words)
        characters = data.view(np.uint32)
        starts = offsets[:-1] // 4
        lengths = np.diff(offsets) // 4
        order = np.argsort(lengths, kind="stable")
        length_groups = np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
        matrices = (
            characters[starts[group, None] + np.arange(lengths[group[0]])]
            for group in length_groups
        )
        paths = [self._best_paths(matrix) for matrix in matrices]
        return self._spell_unknown(pa.concat_arrays(paths).take(np.argsort(order)))

    def _best_paths(self, words: np.ndarray) -> pa.ListArray:
        """Run Viterbi search on a matrix with one word per row. An unknown character ``c`` is returned as ``~c``."""
        (num_words, length), unknown_id = words.shape, self._vocabulary.unknown_id
        max_piece_len = min(length, len(self._powers))
        rows = np.arange(num_words)
        # Column `max_piece_len + i` holds the best path ending at character `i`; the leading columns are the start state.
        best_scores = np.zeros((num_words, max_piece_len + length))
        last_piece = np.full((num_words, max_piece_len + length), unknown_id, np.int32)
        backpointers = np.empty((num_words, length), np.int16)
        for end, pieces in enumerate(self._lattice(words, max_piece_len)):
            prev_cols = slice(end, end + max_piece_len)
            scores = best_scores[:, prev_cols] + self._gains(
                last_piece[:, prev_cols], pieces
            )
            best = scores.argmax(axis=1)
            best_scores[:, max_piece_len + end], last_piece[:, max_piece_len + end] = (
                scores[rows, best],
                pieces[rows, best],
            )
            backpointers[:, end] = max_piece_len - best

        on_path = np.zeros((num_words, length), bool)
        end = np.full(num_words, length - 1)
        while len(rows):
            on_path[rows, end] = True
            end = end - backpointers[rows, end]
            rows, end = rows[end >= 0], end[end >= 0]
        ids = last_piece[:, max_piece_len:][on_path]
        ids = np.where(ids == unknown_id, ~words[on_path].astype(np.int32), ids)
        return as_lists(lengths_to_offsets(on_path.sum(axis=1)), ids)

    def _lattice(self, words: np.ndarray, max_piece_len: int) -> Iterator[np.ndarray]:
        """For each character position, yield the ids of the pieces ending there in each word, longest first."""
        padded = (
            np.pad(
                words, ((0, 0), (max_piece_len - 1, 0)), constant_values=_NO_CHARACTER
            )
            + 1
        )
        reversed_windows = sliding_window_view(padded, max_piece_len, axis=1)[
            ..., ::-1
        ].swapaxes(0, 1)
        batch_size = max(1, _PROBE_BATCH_SIZE // (len(words) * max_piece_len))
        for start in range(0, len(reversed_windows), batch_size):
            hashes = np.cumsum(
                reversed_windows[start : start + batch_size]
                * self._powers[:max_piece_len],
                axis=2,
            )
            slots = np.searchsorted(self._keys[:-1], hashes)
            pieces = np.where(self._keys[slots] == hashes, self._ids[slots], _NO_PIECE)
            single_char_ids = pieces[..., 0]
            single_char_ids[single_char_ids == _NO_PIECE] = self._vocabulary.unknown_id
            yield from pieces[..., ::-1]

    def _gains(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return transition scores: log-probabilities for unigram; for BPE, 0 if allowed and -inf otherwise."""
        if self._rules is None:
            return self._scores[pieces]
        allowed = pieces != _NO_PIECE
        allowed[allowed] = self._rules.may_follow(prev_pieces[allowed], pieces[allowed])
        return np.where(allowed, 0.0, -np.inf)

    def _spell_unknown(self, paths: pa.ListArray) -> pa.ListArray:
        encoded = paths.flatten().dictionary_encode()
        expansions = [
            [i] if i >= 0 else self._vocabulary.spell(chr(~i))
            for i in encoded.dictionary.to_pylist()
        ]
        return concatenate_runs(
            paths.offsets.to_numpy(),
            pa.array(expansions, paths.type).take(encoded.indices),
        )


def _code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return lengths_to_offsets([len(text) for text in texts]), np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    )


def _hash_bigrams(characters: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only skips a split, leaving a longer word."""
    return (characters[:-1] * 0x9E3779B1 + characters[1:]) * 0x85EBCA6B >> (
        32 - _PAIR_BITS
    )
