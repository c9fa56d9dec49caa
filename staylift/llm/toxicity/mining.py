"""Lexicon mining from a bounded sample of labeled texts (based on Varma and Ré, 2018)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from staylift.llm.support.arrays import (
    as_lists,
    distinct_pairs,
    list_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
)
from staylift.llm.support.tasks import map_batches
from staylift.llm.toxicity.voters import find_term_occurrences

MAX_CANDIDATES = 20_000
MAX_MINED_TERMS = 2000
MIN_LIKELIHOOD_RATIO = 20
MIN_SUPPORT = 2
MIN_TERM_STRENGTH = 3


class MinedTerms(NamedTuple):
    """Candidate terms associated with toxic texts, and the most predictive subset, strongest first."""

    candidates: list[str]
    chosen: list[str]


def mine_terms(sample_df: DataFrame) -> MinedTerms:
    """Mine terms from a materialized sample of ``text`` and boolean ``toxic``. Return no terms if a class is missing."""
    class_counts = dict(sample_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return MinedTerms([], [])
    term_counts = map_batches(
        sample_df, _count_terms, "term string, toxic bigint, clean bigint"
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    is_predictive = (
        col("toxic") / class_counts[True]
        >= MIN_LIKELIHOOD_RATIO * col("clean") / class_counts[False]
    )
    # Break ties by longest term, which is the least likely to produce false positives.
    candidates = (
        term_counts.filter(is_predictive & (col("toxic") >= MIN_SUPPORT))
        .orderBy(desc("toxic"), "clean", desc(length("term")), "term")
        .limit(MAX_CANDIDATES)
        .toArrow()
    )
    terms = candidates["term"].combine_chunks()
    if not len(terms):
        return MinedTerms([], [])

    def match_candidates(batch: pa.RecordBatch) -> dict:
        matches = find_term_occurrences(batch["text"], terms)
        doc_idx, term_idx = distinct_pairs(matches.document, matches.term)
        return {
            "terms": as_lists(
                lengths_to_offsets(np.bincount(doc_idx, minlength=len(batch))),
                term_idx.astype(np.int16),
            )
        }

    toxic_doc_terms = (
        map_batches(
            sample_df.filter("toxic"), match_candidates, "terms array<smallint>"
        )
        .toArrow()["terms"]
        .combine_chunks()
    )
    selected = _select_terms(toxic_doc_terms, candidates["clean"].to_numpy())
    return MinedTerms(terms.to_pylist(), [terms[idx].as_py() for idx in selected])


def _count_terms(batch: pa.RecordBatch) -> dict:
    matches = find_term_occurrences(batch["text"])
    (doc_idx, term_idx), terms = (
        distinct_pairs(matches.document, matches.term),
        matches.terms,
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
    return {
        "term": terms,
        "toxic": np.bincount(term_idx[is_toxic], minlength=len(terms)),
        "clean": np.bincount(term_idx[~is_toxic], minlength=len(terms)),
    }


def _select_terms(toxic_doc_terms: pa.ListArray, clean_counts: np.ndarray) -> list[int]:
    """Greedily select terms by strength (toxic document count times precision), excluding chance-level terms.

    A term is redundant, and skipped, if a stronger term covers all its toxic documents with at least the same
    precision. Examples are another stem of the same word, or a harmless word that co-occurs with an insult in
    a heavily duplicated text.
    """
    doc_idx = offsets_to_run_ids(list_offsets(toxic_doc_terms))
    term_idx = toxic_doc_terms.flatten().to_numpy()
    toxic_counts = np.bincount(term_idx, minlength=len(clean_counts))
    precision = toxic_counts / (toxic_counts + clean_counts)
    strength, selected = toxic_counts * precision, []
    while (
        len(selected) < MAX_MINED_TERMS
        and strength[best_idx := int(strength.argmax())] > MIN_TERM_STRENGTH
    ):
        selected.append(best_idx)
        is_covered = (
            np.bincount(doc_idx[term_idx == best_idx], minlength=len(toxic_doc_terms))
            > 0
        )
        is_subsumed = (
            np.bincount(term_idx[is_covered[doc_idx]], minlength=len(strength))
            == toxic_counts
        )
        strength[is_subsumed & (precision <= precision[best_idx])] = 0
    return selected
