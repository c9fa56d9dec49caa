"""Chat formatting for logs that store a snapshot of the conversation after every turn.

A rolling hash is computed for every prefix of every conversation. A conversation whose full hash matches
a proper prefix of another is an earlier snapshot and is removed by an anti-join before rendering.

All work is keyed by conversation and *part*, a fixed range of turn numbers, so that no single task
has to hold all of a very long conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    length,
    lit,
    md5,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from staylift.llm.support.documents import text_or_empty
from staylift.llm.support.scratch import Store, scratch_tables
from staylift.session import materialize

TURNS_PER_PART = 1024

_PART_KEYS = ["conv_id", "part"]
_HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the role whose turns count towards the training loss. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to each conversation that is not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part``, ``n_turns``,
    ``copies``, ``text`` and ``loss_spans``: the ``start`` and exclusive ``end`` character offsets of each
    trained turn's text and closing delimiter. Part ``p`` starts at turn number ``p * turns_per_part``, so
    only very long conversations span multiple rows. Concatenating the parts in order gives the full text.

    A null role or text is treated as empty, and text is never truncated. A null turn number sorts first
    in part 0. Ties on turn number are broken by role, then by the MD5 of the text. Duplicate rows count
    once, and rows with a null ``conv_id`` are dropped. Identical conversations are deduplicated to the
    smallest id, with their count in ``copies``. Other columns are ignored, and empty input returns no rows.
    """
    retained_turns = _normalize_turns(turns, turns_per_part).join(
        maximal_conversations(turns, turns_per_part), _PART_KEYS
    )
    sorted_turns = sort_array(collect_set(struct("turn", "role", "digest", "text")))
    return _render_parts(
        retained_turns.groupBy(*_PART_KEYS, "copies").agg(sorted_turns.alias("turns")),
        template,
    )


def maximal_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id``, ``part`` and ``copies`` for every part that ``format_conversations`` renders."""
    with scratch_tables(turns.sparkSession, "snapshots") as store:
        prefixes = store(
            _prefix_hashes(
                _normalize_turns(turns, turns_per_part).drop("text").distinct(), store
            )
        )
        by_full_hash = prefixes.filter("is_whole").groupBy(*_HASH_LANES)
        deduplicated = by_full_hash.agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("copies")
        )
        proper_prefixes = (
            prefixes.filter(~col("is_whole")).select(*_HASH_LANES).distinct()
        )
        maximal = deduplicated.join(proper_prefixes, list(_HASH_LANES), "left_anti")
        return materialize(
            prefixes.select(*_PART_KEYS)
            .distinct()
            .join(maximal, "conv_id")
            .select(*_PART_KEYS, "copies")
        )


def _normalize_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        floor(coalesce("turn", lit(0)) / turns_per_part).alias("part"),
        "turn",
        text_or_empty("role").alias("role"),
        md5(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )


def _prefix_hashes(turns: DataFrame, store: Store) -> DataFrame:
    """Compute a 128-bit hash of each conversation prefix as the XOR of its turn hashes, salted by position."""
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy("turn", "role", "digest")
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_parts = part_window.rowsBetween(Window.unboundedPreceding, -1)

    numbered = store(turns.withColumn("place", row_number().over(turn_window)))
    part_offsets = (
        numbered.groupBy(*_PART_KEYS)
        .count()
        .select(
            *_PART_KEYS,
            coalesce(F.sum("count").over(preceding_parts), lit(0)).alias(
                "turns_before"
            ),
            F.sum("count").over(Window.partitionBy("conv_id")).alias("all_turns"),
        )
    )
    position = col("turns_before") + col("place")
    turn_hashes = numbered.join(part_offsets, _PART_KEYS).select(
        *_PART_KEYS,
        "place",
        (position == col("all_turns")).alias("is_whole"),
        *(
            xxhash64(lit(lane), position, "role", "digest").alias(lane)
            for lane in _HASH_LANES
        ),
    )
    part_hashes = turn_hashes.groupBy(*_PART_KEYS).agg(
        *(bit_xor(lane).alias(lane) for lane in _HASH_LANES)
    )
    preceding_hashes = part_hashes.select(
        *_PART_KEYS,
        *(
            coalesce(bit_xor(lane).over(preceding_parts), lit(0)).alias(
                f"{lane}_before"
            )
            for lane in _HASH_LANES
        ),
    )
    running_window = Window.partitionBy(*_PART_KEYS).orderBy("place")
    rolling_hashes = (
        bit_xor(lane).over(running_window).bitwiseXOR(col(f"{lane}_before")).alias(lane)
        for lane in _HASH_LANES
    )
    return turn_hashes.join(preceding_hashes, _PART_KEYS).select(
        *_PART_KEYS, "is_whole", *rolling_hashes
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def render_turn(turn: Column) -> Column:
        return concat(render_header(turn), turn["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + length(render_turn(turn))
        span = struct(
            (acc["end"] + length(render_header(turn))).alias("start"), end.alias("end")
        )
        spans = when(
            turn["role"] == template.trained_role, array_append(acc["spans"], span)
        )
        return struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return parts.select(
        *_PART_KEYS,
        size("turns").alias("n_turns"),
        "copies",
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial, accumulate_spans)["spans"].alias("loss_spans"),
    )
