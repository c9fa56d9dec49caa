"""Prediction by partial matching (Cleary and Witten, 1984), pretrained on a corpus.

Each byte is predicted from the longest preceding context seen in training. If the byte never followed
that context, the model applies an escape probability and backs off to the next shorter context, excluding
the bytes already ruled out. Escape probabilities are estimated by method D (Howard, 1993).

The context trie is a distributed table. A byte's score depends only on its n-gram (the byte and its
context), so each distinct n-gram is scored once and a document's score is the sum over its n-grams.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lag,
    lit,
    log10,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    when,
)

from staylift.llm.scoring.token_tables import (
    MAX_BROADCAST_TOKENS,
    TokenizerSpec,
    count_tokens,
    sum_over_tokens,
)
from staylift.llm.support.arrays import as_lists, flat_bytes
from staylift.llm.support.scratch import Store, scratch_tables
from staylift.llm.support.skew import salted_join
from staylift.llm.support.words import split_words
from staylift.session import materialize

ORDER = 5
MAX_ORDER = 6
ALPHABET = 256
# Sentinel byte that never occurs in UTF-8. It pads the initial context and serves as the end-of-text symbol.
BOUNDARY = 0xFF


def ppm_scores(
    docs: DataFrame,
    train: Column,
    order: int = ORDER,
    broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Train a PPM model on the rows where ``train`` is true and score all of ``docs``.

    Returns one row per input row with ``key`` (which contains ``doc_id``), ``n_symbols`` and ``score``. The score is
    the log10 probability of the normalized text (A-Z lowercased, words joined by single spaces) and its end-of-text
    symbol. Texts in the training set score higher than they would if held out.

    Null text is treated as empty, so only its end-of-text symbol is scored. Long texts are never truncated. A null
    ``train`` is treated as false, and with no training data every symbol has probability 1/256. Null ids are
    preserved, and duplicate rows are counted and scored individually. Other columns are ignored, and empty input
    returns no rows.
    """
    with scratch_tables(docs.sparkSession, "ppm") as store:
        ngrams = store(count_tokens(docs, _ngram_tokenizer(order), train))
        return _score_documents(
            docs,
            ngrams,
            store(_build_trie(ngrams, order, store)),
            order,
            store,
            broadcast_tokens,
        )


def train_ppm(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Build the context trie for ``docs`` as a table that can be saved and passed to ``score_with_trie``."""
    with scratch_tables(docs.sparkSession, "ppm") as store:
        return materialize(
            _build_trie(
                count_tokens(docs, _ngram_tokenizer(order), lit(True)), order, store
            )
        )


def score_with_trie(
    docs: DataFrame, trie: DataFrame, broadcast_tokens: int = MAX_BROADCAST_TOKENS
) -> DataFrame:
    """Score ``docs`` like ``ppm_scores``, using a pretrained trie from ``train_ppm``."""
    order = trie.agg(F.max("depth")).first()[0] or 1
    with scratch_tables(docs.sparkSession, "ppm") as store:
        ngrams = store(count_tokens(docs, _ngram_tokenizer(order), lit(False)))
        return _score_documents(docs, ngrams, trie, order, store, broadcast_tokens)


def _ngram_tokenizer(order: int) -> TokenizerSpec:
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    return TokenizerSpec(partial(_encode_ngrams, order=order), "bigint")


def _encode_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each n-gram into an integer, with the symbol in the lowest byte and older context in higher bytes."""
    offsets, data = flat_bytes(
        pc.binary_join(split_words(pc.ascii_lower(texts.cast(pa.string()))), " ")
    )
    padded = np.insert(data, np.repeat(offsets, order), BOUNDARY)
    ngrams = padded[:-order].astype(np.int64)
    for position in range(1, order + 1):
        ngrams <<= 8
        ngrams |= padded[position : position + len(ngrams)]
    # Only the first boundary byte after each text is predicted.
    ends = offsets[1:] + order * np.arange(len(texts))
    return as_lists(
        offsets + np.arange(len(offsets)),
        np.delete(ngrams, (ends[:, None] + np.arange(1, order)).ravel()),
    )


def _node_id(context: str, depth: str) -> Column:
    """Build a trie node id from the last ``depth`` bytes of a context and a leading bit that encodes the depth."""
    depth_bit = f"shiftleft(1L, 8 * ({depth}))"
    return expr(f"({context}) % {depth_bit} + {depth_bit}")


def _explode_context_path(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per trie node, from the root to its full context."""
    with_depth = ngrams.withColumn("depth", explode(sequence(lit(0), lit(order))))
    return with_depth.withColumn("node", _node_id("token div 256", "depth"))


def _symbol() -> Column:
    return (col("token") % ALPHABET).cast("smallint")


def _build_trie(ngrams: DataFrame, order: int, store: Store) -> DataFrame:
    """Build one row per trie ``node`` with its ``depth``, next-symbol ``counts`` and their ``total``.

    ``excluded`` is the parent's total count for those same symbols, which is subtracted after an escape.
    A node has at most 256 symbols and 256 children, so there are no hot keys.
    """
    paths = _explode_context_path(ngrams.filter(col("trained") > 0), order)
    edges = paths.groupBy("depth", "node", _symbol().alias("symbol")).agg(
        F.sum("trained").alias("count")
    )
    counts = map_from_entries(collect_list(struct("symbol", "count")))
    nodes = store(
        edges.groupBy("depth", "node").agg(
            counts.alias("counts"), F.sum("count").alias("total")
        )
    )
    parents = nodes.filter(col("depth") < order).select(
        col("node").alias("parent"), col("counts").alias("above")
    )
    excluded = aggregate(
        map_keys("counts"),
        lit(0).cast("bigint"),
        lambda acc, sym: acc + col("above")[sym],
    )
    linked = nodes.withColumn(
        "parent", when(col("depth") > 0, _node_id("node", "depth - 1"))
    )
    return linked.join(parents, "parent", "left").select(
        "depth", "node", "counts", "total", excluded.alias("excluded")
    )


def _score_documents(
    docs: DataFrame,
    ngrams: DataFrame,
    trie: DataFrame,
    order: int,
    store: Store,
    broadcast_tokens: int,
) -> DataFrame:
    count = col("counts")[_symbol()]
    full_context = ngrams.withColumn(
        "node", _node_id("token div 256", str(order))
    ).join(trie, "node", "left")
    scored = store(
        full_context.select(
            "token", "seen", log10((count - 0.5) / col("total")).alias("score")
        )
    )
    escaped = scored.filter(col("score").isNull()).drop("score")
    scores = scored.filter(col("score").isNotNull()).unionByName(
        store(_score_escaped_ngrams(escaped, trie, order))
    )
    sums = sum_over_tokens(
        docs, _ngram_tokenizer(order), scores, ["score"], store, broadcast_tokens
    )
    return materialize(sums.withColumnRenamed("n_tokens", "n_symbols"))


def _score_escaped_ngrams(ngrams: DataFrame, trie: DataFrame, order: int) -> DataFrame:
    """Score n-grams unseen in training by backing off from the full context towards the root."""
    path = salted_join(
        _explode_context_path(ngrams, order),
        trie.drop("depth"),
        "node",
        spread="token",
        how="left",
    )
    steps = path.select(
        "token",
        "seen",
        "depth",
        "total",
        "excluded",
        col("counts")[_symbol()].alias("count"),
        array_size(map_keys("counts")).alias("kinds"),
    ).fillna(0)

    def child_value(column: str) -> Column:
        return lag(column, default=0).over(
            Window.partitionBy("token").orderBy(desc("depth"))
        )

    adjusted_total = col("total") - child_value("excluded")
    n_distinct = col("kinds") - child_value("kinds")
    escape_prob = when(n_distinct > 0, 0.5 * n_distinct / adjusted_total).otherwise(1.0)
    probability = (
        when(child_value("count") > 0, 1.0)
        .when(col("count") > 0, (col("count") - 0.5) / adjusted_total)
        .when(col("depth") > 0, escape_prob)
        .otherwise(escape_prob / (ALPHABET - col("kinds")))
    )
    return (
        steps.withColumn("score", log10(probability))
        .groupBy("token", "seen")
        .agg(F.sum("score").alias("score"))
    )
