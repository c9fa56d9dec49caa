"""Word splitting for batches of texts, and a per-word cache of token ids."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylift.llm.support.arrays import (
    as_binary,
    concatenate_runs,
    flat_bytes,
    filter_list_items,
    list_offsets,
)

CACHE_BYTES = 48 * 1024 * 1024

_CHUNK_BYTES = 1024 * 1024
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace and drop empty strings."""
    words = pc.ascii_split_whitespace(texts)
    return filter_list_items(words, pc.binary_length(words.flatten()).to_numpy() > 0)


def plain_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split on ASCII whitespace and punctuation. Punctuation-only texts keep their punctuation."""
    offsets, data = flat_bytes(pc.utf8_lower(texts))
    normalized_bytes = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    normalized = as_binary(offsets, normalized_bytes).view(pa.string())
    return split_words(
        pc.if_else(pc.ascii_is_space(normalized), texts.cast(pa.string()), normalized)
    )


class WordCache:
    """Encodes lists of words as lists of token ids, caching up to ``CACHE_BYTES`` of words and their ids.

    When part of a broadcast variable, the cache is shared by all tasks on the same Python worker. It grows in
    small chunks and is never copied in full, which keeps memory overhead low.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._words = [pa.array([], pa.binary())]
        self._ids = [pa.array([], pa.list_(pa.int32()))]
        self._bytes = 0

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        dict_encoded = texts.flatten().dictionary_encode()
        return concatenate_runs(
            list_offsets(texts),
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices),
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller input and probe it with the cached words, to avoid indexing the whole cache.
        matches = pc.index_in(
            pa.chunked_array(self._words), distinct_words.cast(pa.binary())
        )
        hit_indices = matches.drop_null().to_numpy()
        ids = [pa.chunked_array(self._ids).filter(matches.is_valid()).combine_chunks()]
        indices = np.full(len(distinct_words), -1)
        indices[hit_indices] = np.arange(len(hit_indices))
        if len(cache_misses := distinct_words.filter(indices < 0)):
            indices[indices < 0] = len(hit_indices) + np.arange(len(cache_misses))
            ids.append(self._encode_words(cache_misses))
            self._remember(cache_misses.cast(pa.binary()), ids[-1])
        return pa.concat_arrays(ids).take(indices)

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        if self._bytes + words.nbytes + ids.nbytes > CACHE_BYTES:
            return
        self._bytes += words.nbytes + ids.nbytes
        if self._words[-1].nbytes + self._ids[-1].nbytes < _CHUNK_BYTES:
            words = pa.concat_arrays([self._words.pop(), words])
            ids = pa.concat_arrays([self._ids.pop(), ids])
        self._words.append(words)
        self._ids.append(ids)
