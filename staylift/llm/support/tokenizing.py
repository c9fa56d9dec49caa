"""Batch encoding of texts to token ids with a ``tokenizers`` file, using the fastest path the tokenizer supports."""

from __future__ import annotations

import string
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staylift.llm.support.arrays import (
    as_binary,
    as_lists,
    concatenate_runs,
    flat_bytes,
    list_offsets,
    lengths_to_offsets,
)
from staylift.llm.support.words import WordCache, split_words

_WORDS_PER_CALL = 256
_SPACING_PROBE = " One two,  three\n\nfour's\t5\x0b6\x0c7\r\né. "
# Latin and Cyrillic letters, none of which combines with an adjacent character.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x130), *range(0x400, 0x460)]))
)
_MARKS = ".,;:!?"
_MARKED_LETTERS = [
    2 * letter + suffix for letter in _LETTERS for suffix in (*_MARKS, _MARKS)
]
_PLAIN_PROBE = " ".join(
    [_LETTERS, _LETTERS[::-1], "The the THE tHe McAdam", *_MARKED_LETTERS]
)


class TextEncoder:
    """A tokenizer wrapper that caches token ids per distinct word if the tokenizer ignores whitespace.

    Normalization and pre-tokenization dominate encoding time. Alphabetic words skip both and go directly to the
    model if the tokenizer normalizes them per character, regardless of case and trailing punctuation.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        normalization_map = _build_normalization_map(self._tokenizer)
        self._words = WordCache(partial(_encode_words, self._tokenizer))
        self._parts = WordCache(
            partial(_encode_parts, self._tokenizer, normalization_map)
        )
        whitespace_probe = pa.array([_SPACING_PROBE])
        alpha_probe = pa.array([_PLAIN_PROBE])
        self._ignores_spacing = self._by_words(whitespace_probe) == self._whole(
            whitespace_probe
        )
        self._spells_plainly = (
            self._ignores_spacing
            and bool(normalization_map)
            and self._by_parts(alpha_probe) == self._whole(alpha_probe)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._spells_plainly:
            return self._by_parts(texts)
        return self._by_words(texts) if self._ignores_spacing else self._whole(texts)

    def _by_parts(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        return concatenate_runs(
            list_offsets(words),
            self._parts.encode(
                _split_trailing_punctuation(dict_encoded.dictionary)
            ).take(dict_encoded.indices),
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        return self._words.encode(split_words(texts))

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its normalized, pre-tokenized form.

    Return an empty dict if the mapping cannot be determined or an added token could be an ordinary word.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        normalizer is None
        or pre_tokenizer is None
        or not all(token.startswith(("<", "[")) for token in added_tokens)
    ):
        return {}
    splits = {
        ord(letter): pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
        for letter in _LETTERS
    }
    return (
        {code: pieces[0][0] for code, pieces in splits.items()}
        if all(len(pieces) == 1 for pieces in splits.values())
        else {}
    )


def _is_plain(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """ASCII-lowercase alphabetic words and split off any trailing punctuation. Leave other words unchanged."""
    stripped = pc.ascii_rtrim(words, _MARKS)
    is_alpha = _is_plain(stripped)
    offsets, data = flat_bytes(pc.if_else(is_alpha, pc.ascii_lower(words), words))
    split_offsets = offsets[:-1] + pc.binary_length(stripped).to_numpy()
    needs_split = is_alpha & (split_offsets < offsets[1:])
    parts = as_binary(
        np.insert(offsets, np.flatnonzero(needs_split) + 1, split_offsets[needs_split]),
        data,
    )
    return as_lists(lengths_to_offsets(needs_split + 1), parts.view(pa.string()))


def _encode_parts(
    tokenizer: Tokenizer, spelling: dict[int, str], parts: pa.Array
) -> pa.ListArray:
    is_alpha = _is_plain(parts)
    tokenize = tokenizer.model.tokenize
    ids, offsets = [], [0]
    for word in parts.filter(is_alpha).to_numpy(zero_copy_only=False):
        ids += [token.id for token in tokenize(word.translate(spelling))]
        offsets.append(len(ids))
    encoded = [as_lists(np.array(offsets), np.array(ids, np.int32))]
    if not is_alpha.all():
        encoded.append(_encode_words(tokenizer, parts.filter(~is_alpha)))
    indices = (
        np.where(is_alpha, is_alpha.cumsum(), is_alpha.sum() + (~is_alpha).cumsum()) - 1
    )
    return pa.concat_arrays(encoded).take(indices)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids, lengths = [], []
    for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(encoding.ids)
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return as_lists(
        lengths_to_offsets(np.concatenate(lengths)),
        np.fromiter(chain.from_iterable(ids), np.int32),
    )
