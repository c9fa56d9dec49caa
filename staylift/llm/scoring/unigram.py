"""A word unigram model with additive smoothing, used as a baseline for stronger models."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from staylift.llm.scoring.token_tables import (
    MAX_BROADCAST_TOKENS,
    TokenizerSpec,
    count_tokens,
    sum_over_tokens,
)
from staylift.llm.support.arrays import as_lists, list_offsets
from staylift.llm.support.scratch import scratch_tables
from staylift.llm.support.words import split_words
from staylift.session import materialize

SMOOTHING = 0.5

_MAX_UNHASHED_WORD_LENGTH = 64


def unigram_scores(
    docs: DataFrame, train: Column, broadcast_tokens: int = MAX_BROADCAST_TOKENS
) -> DataFrame:
    """Train a unigram model on the rows where ``train`` is true and score all of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns one row per
    input row with ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``
    (the log10 probability). Nulls, duplicates and other edge cases are handled as in ``ppm_scores``.
    """
    tokenizer = TokenizerSpec(_tokenize_with_end_token, "string")
    with scratch_tables(docs.sparkSession, "unigram") as store:
        counts = store(count_tokens(docs, tokenizer, train))
        total, vocab_size = (
            counts.filter(col("trained") > 0)
            .agg(F.sum("trained"), count("*"))
            .fillna(0)
            .first()
        )
        value_cols = {
            "n_known": (col("trained") > 0).cast("double"),
            "base_score": log10(
                (col("trained") + SMOOTHING) / (total + SMOOTHING * (vocab_size + 1))
            ),
        }
        sums = sum_over_tokens(
            docs,
            tokenizer,
            counts.withColumns(value_cols),
            list(value_cols),
            store,
            broadcast_tokens,
        )
        count_cols = {
            "n_known": col("n_known").cast("bigint"),
            "train_tokens": lit(total).cast("bigint"),
        }
        return materialize(sums.withColumns(count_cols))


def _tokenize_with_end_token(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words, append an end token and replace very long words with their digests.

    The end token and digest prefix are uppercase, so they cannot collide with real words.
    """
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "END", " "
    )
    tokens = split_words(terminated)
    words = tokens.flatten()
    is_long = pc.greater(pc.binary_length(words), _MAX_UNHASHED_WORD_LENGTH)
    digests = [
        f"SHA{hashlib.sha256(word.encode()).hexdigest()}"
        for word in words.filter(is_long).to_pylist()
    ]
    return (
        as_lists(
            list_offsets(tokens),
            pc.replace_with_mask(words, is_long, pa.array(digests)),
        )
        if digests
        else tokens
    )
