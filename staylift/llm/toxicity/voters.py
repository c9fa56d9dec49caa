"""Lexicon and regex labeling functions (LFs), each casting a noisy vote on whether a text is toxic.

A *term* is a lowercase word, or a stem such as ``idiot*`` that matches any word with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylift.llm.support.arrays import (
    as_lists,
    distinct_pairs,
    list_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
)
from staylift.llm.support.words import plain_words

STEM_LENGTHS = range(3, 8)

# Common abusive terms in English. Other languages and local slang are mined from labeled rows.
LEXICONS = {
    "insult": (
        "cretin*",
        "dumb",
        "dumbass",
        "fool",
        "idiot*",
        "imbecil*",
        "jerk",
        "loser*",
        "moron*",
        "stupid*",
    ),
    "contempt": (
        "despicable",
        "disgust*",
        "filth*",
        "pathetic",
        "scum*",
        "subhuman",
        "vermin",
        "vile",
        "worthless",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit",
        "crap",
        "damn",
        "fuck*",
        "shit*",
    ),
}

# RE2 patterns for hostile phrasing and for obfuscation that evades the lexicons.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:complete|total|utter|useless|ugly)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "masked_word": r"[a-z][*$#!]+[a-z]",
    "shouting": r"[A-Z]{4,} [A-Z]{4,} [A-Z]{4,}|!!!",
}


class Voters:
    """Extracts sparse binary features from texts: one per labeling function, followed by one per term.

    In addition to the given lexicons and patterns, a built-in LF fires when a text has multiple lexicon hits.
    ``extra_terms`` adds features outside the lexicons so that a classifier can generalize beyond the LFs.
    """

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        extra_terms: Iterable[str],
    ):
        terms = sorted({*chain.from_iterable(lexicons.values()), *extra_terms})
        self.names = [*lexicons, "repeated_abuse", *patterns]
        self.feature_names = [*self.names, *terms]
        self._patterns = list(patterns.values())
        self._terms = pa.array(terms, pa.string())
        self._lexicons = [
            np.isin(terms, list(lexicon)) for lexicon in lexicons.values()
        ]
        self._in_any_lexicon = np.isin(
            terms, list(chain.from_iterable(lexicons.values()))
        )

    def features(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted indices of each text's active features."""
        doc_idx, word_idx, term_idx, _ = find_term_occurrences(texts, self._terms)
        docs_by_lf = [doc_idx[in_lexicon[term_idx]] for in_lexicon in self._lexicons]
        hit_doc_idx, _ = distinct_pairs(
            doc_idx[self._in_any_lexicon[term_idx]],
            word_idx[self._in_any_lexicon[term_idx]],
        )
        docs_by_lf.append(np.flatnonzero(np.bincount(hit_doc_idx) > 1))
        docs_by_lf += [
            np.flatnonzero(pc.match_substring_regex(texts, pattern))
            for pattern in self._patterns
        ]
        lf_idx = offsets_to_run_ids(
            lengths_to_offsets([len(docs) for docs in docs_by_lf])
        )
        doc_idx, feature_idx = distinct_pairs(
            np.concatenate([*docs_by_lf, doc_idx]),
            np.append(lf_idx, term_idx + len(docs_by_lf)),
        )
        return as_lists(
            lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts))),
            feature_idx.astype(np.int32),
        )


class TermOccurrences(NamedTuple):
    """Parallel arrays with one entry per match: document index, batch-wide word index and index into ``terms``."""

    document: np.ndarray
    position: np.ndarray
    term: np.ndarray
    terms: pa.Array


def find_term_occurrences(
    texts: pa.Array, terms: pa.Array | None = None
) -> TermOccurrences:
    """Find all occurrences of ``terms``, which defaults to every word and stem in ``texts``."""
    words = plain_words(texts)
    dict_encoded = words.flatten().dictionary_encode()
    forms = pa.concat_arrays(
        [
            dict_encoded.dictionary,
            *(
                _extract_stems(dict_encoded.dictionary, length)
                for length in STEM_LENGTHS
            ),
        ]
    )
    terms = forms.drop_null().unique() if terms is None else terms
    terms_by_word = (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
        .T
    )

    word_ids = dict_encoded.indices.to_numpy()
    matched_positions = np.flatnonzero((terms_by_word >= 0).any(axis=1)[word_ids])
    term_idx = terms_by_word[word_ids[matched_positions]]
    positions = np.repeat(matched_positions, (term_idx >= 0).sum(axis=1))
    return TermOccurrences(
        offsets_to_run_ids(list_offsets(words))[positions],
        positions,
        term_idx[term_idx >= 0],
        terms,
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
