"""Count corpus tokens and sum per-token values over each document.

The token table grows with the corpus, so it stays distributed. Only a bounded number of the most frequent
tokens are broadcast, which removes all hot keys from the join that looks up the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from staylift.llm.support.arrays import filter_list_items, list_offsets
from staylift.llm.support.documents import KEY_TYPE, document_key, text_or_empty
from staylift.llm.support.scratch import Store
from staylift.llm.support.tasks import map_partitions, map_batches

MAX_BROADCAST_TOKENS = 500_000

_MAX_BUFFERED_ROWS = 1_500_000


class TokenizerSpec(NamedTuple):
    """A tokenizer whose ``cut`` function splits each text into one or more bounded-size tokens of ``sql_type``."""

    cut: Callable[[pa.Array], pa.ListArray]
    sql_type: str


def count_tokens(docs: DataFrame, tokenizer: TokenizerSpec, train: Column) -> DataFrame:
    """Count each distinct ``token`` in all texts (``seen``) and in those where ``train`` is true (``trained``)."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        tokens = tokenizer.cut(batch["text"])
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        train_mask = np.repeat(
            batch["train"].to_numpy(zero_copy_only=False), np.diff(list_offsets(tokens))
        )
        train_counts = np.bincount(codes[train_mask], minlength=len(encoded.dictionary))
        return pa.table(
            {
                "token": encoded.dictionary,
                "trained": train_counts,
                "seen": np.bincount(codes),
            }
        )

    texts = docs.select(
        text_or_empty().alias("text"), coalesce(train, lit(False)).alias("train")
    )
    schema = f"token {tokenizer.sql_type}, trained bigint, seen bigint"
    partial_counts = map_partitions(
        texts, lambda batches: _preaggregate_counts(map(count_batch, batches)), schema
    )
    return partial_counts.groupBy("token").agg(
        F.sum("trained").alias("trained"), F.sum("seen").alias("seen")
    )


def sum_over_tokens(
    docs: DataFrame,
    tokenizer: TokenizerSpec,
    token_table: DataFrame,
    value_cols: Sequence[str],
    store: Store,
    broadcast_tokens: int,
) -> DataFrame:
    """Return each input row's ``key``, ``n_tokens`` and the sum of each of ``value_cols`` over its tokens.

    ``token_table`` must be materialized and cover every token in ``docs``, with ``seen`` and the ``value_cols``
    as doubles.
    """
    is_frequent = _frequent_token_filter(token_table, broadcast_tokens)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        token_table.filter(is_frequent)
        .select("token", *value_cols)
        .toArrow()
        .combine_chunks()
    )

    def sum_frequent(batch: pa.RecordBatch) -> dict:
        tokens = tokenizer.cut(batch["text"])
        lookup = broadcast_lookup.value
        offsets = list_offsets(tokens)
        indices = (
            pc.index_in(tokens.flatten(), lookup["token"])
            .fill_null(len(lookup))
            .to_numpy()
        )
        sums = {
            name: np.add.reduceat(np.append(lookup[name], 0.0)[indices], offsets[:-1])
            for name in value_cols
        }
        return {
            "key": batch["key"],
            "n_tokens": np.diff(offsets),
            "rare": filter_list_items(tokens, indices == len(lookup)),
            **sums,
        }

    texts = docs.select(document_key(), text_or_empty().alias("text"))
    sum_fields = (f"{name} double" for name in value_cols)
    schema = f"key {KEY_TYPE}, n_tokens bigint, rare array<{tokenizer.sql_type}>, {', '.join(sum_fields)}"
    partial_sums = store(
        map_batches(texts, sum_frequent, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    broadcast_lookup.unpersist()
    rare_tokens = partial_sums.select("row", explode("rare").alias("token")).join(
        token_table.filter(~is_frequent), "token"
    )
    rare_sums = rare_tokens.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = (
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name)
        for name in value_cols
    )
    return (
        partial_sums.drop("rare")
        .join(rare_sums, "row", "left")
        .select("key", "n_tokens", *totals)
    )


def _preaggregate_counts(batch_counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine a task's counts before the shuffle, flushing the buffer as needed to bound memory use."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("token", use_threads=False)
        sums = grouped.aggregate([("trained", "sum"), ("seen", "sum")])
        return sums.select(["token", "trained_sum", "seen_sum"]).rename_columns(
            tables[0].column_names
        )

    buffer = []
    for counts in batch_counts:
        buffer.append(counts)
        if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_ROWS * 2 // 3:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _frequent_token_filter(token_table: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` of the most frequent tokens, using a frequency histogram."""
    frequency_bin = floor(4 * log2("seen"))
    min_bin, running_total = 256, 0
    for bin_index, n_tokens in sorted(
        token_table.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_tokens) > limit:
            break
        min_bin = bin_index
    return frequency_bin >= min_bin
