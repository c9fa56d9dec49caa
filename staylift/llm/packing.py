"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full-window chunks and one remainder.
Chunks are hash-partitioned into groups of bounded size. Within a group they are packed longest first,
each into the open sequence with the smallest remaining capacity that fits it.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from staylift.llm.support.arrays import (
    as_binary,
    list_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    positions_in_runs,
)
from staylift.llm.support.documents import select_id_and_text
from staylift.llm.support.tasks import map_batches
from staylift.llm.support.tokenizing import TextEncoder
from staylift.session import materialize
from staylift.shipping import ship_library

WINDOW = 2048
PIECES_PER_GROUP = 8192
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the token ids into full-window chunks and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit)
    per chunk. A null or empty text produces one chunk containing ``eos_id``, and long texts are never
    truncated. Null document ids are preserved, duplicate rows are chunked independently, other columns
    are ignored, and empty input returns no rows.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_file))

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        encoded = encoder.value.encode(batch["text"])
        offsets = list_offsets(encoded)
        ids = np.insert(
            encoded.flatten().to_numpy().astype(ID_TYPE), offsets[1:], eos_id
        )
        doc_tokens = np.diff(offsets) + 1
        doc_indices = offsets_to_run_ids(lengths_to_offsets(-(-doc_tokens // window)))
        start = positions_in_runs(doc_indices) * window
        length = np.minimum(window, doc_tokens[doc_indices] - start)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": as_binary(lengths_to_offsets(length), ids),
        }

    return map_batches(select_id_and_text(docs), chunk_batch, _PIECES_SCHEMA)


def pack_pieces(
    chunks: DataFrame, window: int = WINDOW, chunks_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, packing contiguously up to ``window`` tokens.

    Requires ``doc_id``, ``start`` and ``length``. Other columns are preserved, but existing ``sequence_id``
    and ``offset`` columns are replaced. Each task loads about ``chunks_per_group`` chunks at a time. Ties
    in length are broken by id and start, so the result is independent of input partitioning.
    Duplicate chunks are each packed, and empty input returns no rows.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    num_groups = max(1, math.ceil(materialized.count() / chunks_per_group))
    # Each group's sequence ids start at its group index times 2^32.
    bucketed = materialized.withColumn(
        "sequence_id", shiftleft(pmod(xxhash64("doc_id", "start"), lit(num_groups)), 32)
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bin_ids, offsets = pack_best_fit(group["length"].to_pylist(), window)
        packed = group.drop_columns("sequence_id")
        packed = packed.append_column(
            "sequence_id", pa.array(group["sequence_id"].to_numpy() + bin_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    ship_library(chunks.sparkSession)
    return bucketed.groupBy("sequence_id").applyInArrow(
        pack_group, StructType([*bucketed.schema]).add("offset", "long")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``n_tokens``, chunk ``offsets`` and padded ``ids``.

    Sequences are padded to ``window``, except those with a power-of-two length, which can be batched as is.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    num_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
        * ID_TYPE.itemsize
    )
    padded = rpad(ids, num_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes()))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def pack_best_fit(lengths: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit bin packing in input order and return each chunk's bin id and offset."""
    open_bins, num_bins = _CapacityTree(window), 0
    assignments = np.empty((2, len(lengths)), np.int64)
    for index, length in enumerate(lengths):
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a window of {window}"
            )
        if open_bins.most_room >= length:
            bin_id, capacity = open_bins.take_tightest(length)
        else:
            bin_id = num_bins
            capacity = window
            num_bins = num_bins + 1
        assignments[:, index] = bin_id, window - capacity
        if capacity > length:
            open_bins.add(bin_id, capacity - length)
    return assignments[0], assignments[1]


class _CapacityTree:
    """A segment tree with one leaf per remaining capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << (window - 1).bit_length()
        self._most = [0] * (2 * self._leaves)
        self._windows: defaultdict[int, list[int]] = defaultdict(list)

    @property
    def most_room(self) -> int:
        return self._most[1]

    def add(self, bin_id: int, capacity: int) -> None:
        self._windows[capacity].append(bin_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int]:
        """Pop the bin with the smallest remaining capacity that fits ``length`` and return its id and capacity."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        capacity = node - self._leaves
        bin_id = self._windows[capacity].pop()
        self._refresh(capacity)
        return bin_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most[node] = capacity if self._windows[capacity] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])
