"""Near-duplicate document detection using Order MinHash (Marçais et al., 2019).

A sketch contains a text's lowest-ranked word k-mers in their original order. Each k-mer is labelled with
its occurrence index. Unlike plain MinHash, the sketch is therefore sensitive to repetition and reordering,
and tracks edit similarity. Documents that share a sketch are verified with a banded word-level alignment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from staylift.llm.alignment import within_distance
from staylift.llm.screening import with_a_chance, word_bitmap
from staylift.llm.support.arrays import (
    as_lists,
    list_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    positions_in_runs,
)
from staylift.llm.support.components import union_components, with_root
from staylift.llm.support.documents import (
    KEY_TYPE,
    document_key,
    to_keyed_rows,
    text_or_empty,
)
from staylift.llm.support.linking import (
    link_to_leaders,
    merge_overlapping_buckets,
    filter_mixed_buckets,
    partition_by_tile,
    find_shared_buckets,
    with_member_buckets,
)
from staylift.llm.support.scratch import scratch_tables
from staylift.llm.support.skew import salted_join
from staylift.llm.support.tasks import map_partitions, map_batches
from staylift.llm.support.words import plain_words
from staylift.session import materialize

_RANKS_AT_ONCE = 1 << 17
# Large enough to amortize NumPy call overhead, but small enough to limit the size of intermediate arrays.
_TEXTS_AT_ONCE = 64
_COUNT_BINS = 256
_ROUNDING = 1e-9
# A large cluster lands in a single bucket and alignment is slow, so use small tiles to spread it across tasks.
_TEXT_TILE_SCALE = 1 / 4


@dataclass(frozen=True)
class EditSimilarity:
    """Sketching and verification for word-level edit similarity: ``1 - edit_distance / max_length``.

    Words are lowercased and stripped of ASCII punctuation. If two texts share a fraction ``j`` of their k-mers,
    in the same order, each sketch matches with probability ``j ** kmers_per_sketch``. A single matching sketch
    makes them a candidate pair, regardless of how many other texts share it.

    The defaults are tuned for scattered edits. Changing every fifth word stays within the threshold and
    preserves no 5-grams, but gives a ``j`` of at least 0.25 for 3-grams. Such a pair shares a sketch with
    probability 99.8%, or over 99.9% with the same number of edits at random positions (``j`` near 0.34).
    """

    threshold: float = 0.8
    words_per_kmer: int = 3
    kmers_per_sketch: int = 2
    sketches: int = 96

    def sketch(self, *texts: np.ndarray) -> np.ndarray:
        """Compute one 64-bit key per sketch from each text's word hashes, concatenated in input order."""
        _, order_weights, permutations = self._multipliers
        offsets, kmers = self._labelled_kmers(texts)
        min_indices = np.stack(
            [
                start + self._lowest(kmers[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
        )
        return (kmers[np.sort(min_indices)] @ order_weights + permutations).ravel()

    def are_similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        return within_distance(a, b, int(self.edits_allowed(len(a), len(b))))

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the ``left`` and ``right`` ids of pairs whose ``left_text`` and ``right_text`` are similar."""

        def verify_batch(batch: pa.RecordBatch) -> dict:
            is_similar = list(
                map(
                    self.are_similar,
                    _hash_words(batch["left_text"]),
                    _hash_words(batch["right_text"]),
                )
            )
            return {side: batch[side].filter(is_similar) for side in ("left", "right")}

        return map_batches(pairs, verify_batch, "left bigint, right bigint")

    def span_tile(
        self,
        members: list[dict],
        are_candidates: Callable[[dict, dict], bool] = lambda a, b: True,
    ) -> Iterator[dict]:
        """Yield a minimal set of edges connecting a tile's ``is_stray`` members to similar ``is_partner`` members.

        Alignment is skipped for pairs that are already connected or whose bags of words differ too much. That
        difference is bounded using parity bitmaps: a substitution flips at most two bits, and any other edit one.
        Repeated words cancel out in a bitmap, so the remaining pairs are also filtered by word counts.
        """
        roots, main_roots, is_stray, is_partner = (
            np.array([member[name] for member in members])
            for name in ("root", "main", "is_stray", "is_partner")
        )
        texts = [member["words"] for member in members]
        lengths = np.array(list(map(len, texts)))
        bitmaps = np.array(list(map(word_bitmap, texts)))
        counts = np.array(list(map(_binned_counts, texts)))
        max_edits = self.edits_allowed(lengths, lengths)

        def filter_and_rank_by_bitmap(a: int, candidates: np.ndarray) -> np.ndarray:
            len_diff = np.abs(lengths[candidates] - lengths[a])
            limits = np.maximum(max_edits[candidates], max_edits[a])
            dists = np.maximum(
                len_diff,
                np.bitwise_count(bitmaps[candidates] ^ bitmaps[a]).sum(
                    axis=1, dtype=np.int64
                ),
            )
            within_bound = dists + len_diff <= 2 * limits
            return candidates[within_bound][np.argsort(dists[within_bound])]

        def filter_by_overlap(
            a: int, candidates: np.ndarray, max_overlap: np.ndarray
        ) -> np.ndarray:
            min_edits = np.maximum(lengths[candidates], lengths[a]) - max_overlap
            return candidates[
                min_edits <= np.maximum(max_edits[candidates], max_edits[a])
            ]

        component = roots.copy()
        for a in np.flatnonzero(is_stray):
            candidates = np.flatnonzero(
                is_partner
                & (component != component[a])
                & ((roots == main_roots) | (roots > roots[a]))
            )
            candidates = filter_and_rank_by_bitmap(
                a,
                filter_by_overlap(
                    a, candidates, np.minimum(lengths[candidates], lengths[a])
                ),
            )
            if not len(candidates):
                continue
            for b in filter_by_overlap(
                a, candidates, np.minimum(counts[candidates], counts[a]).sum(axis=1)
            ):
                needs_check = component[b] != component[a] and _is_assigned_bucket(
                    members[a], members[b]
                )
                if (
                    needs_check
                    and are_candidates(members[a], members[b])
                    and self.are_similar(texts[a], texts[b])
                ):
                    component[component == component[b]] = component[a]
                    yield {"left_root": roots[a], "right_root": roots[b]}

    def edits_allowed(
        self, length: int | np.ndarray, other_length: int | np.ndarray
    ) -> np.ndarray:
        return np.floor(
            np.maximum(length, other_length) * (1 - self.threshold) + _ROUNDING
        )

    def _labelled_kmers(
        self, texts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return text offsets and concatenated k-mer hashes. Padding puts every word in the same number of k-mers."""
        padding = np.zeros(self.words_per_kmer - 1, np.uint64)
        placeholder = np.zeros(1, np.uint64)
        texts = [
            words.astype(np.uint64, copy=False) if len(words) else placeholder
            for words in texts
        ]
        padded = np.concatenate(
            [padding, *(part for words in texts for part in (words, padding))]
        )
        offsets = lengths_to_offsets([len(words) + len(padding) for words in texts])
        kmers = sum(
            padded[shift:][: offsets[-1]] * weight
            for shift, weight in enumerate(self._multipliers[0])
        )
        return offsets, _splitmix64_finalize(
            kmers
            + _count_prior_occurrences(
                kmers + offsets_to_run_ids(offsets).astype(np.uint64)
            )
        )

    def _lowest(self, kmers: np.ndarray) -> np.ndarray:
        """Return the positions of the lowest-ranked k-mers under each permutation."""
        permutations = self._multipliers[2]
        batch_size = math.ceil(_RANKS_AT_ONCE / len(kmers))
        positions = np.empty((self.sketches, self.kmers_per_sketch), np.int64)
        for start in range(0, self.sketches, batch_size):
            ranks = permutations[start : start + batch_size, None] * kmers
            for selected in positions[start : start + batch_size].T:
                selected[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), selected] = 2**64 - 1
        return positions

    @cached_property
    def _multipliers(self) -> list[np.ndarray]:
        """Deterministic odd multipliers for a k-mer's words, a sketch's k-mers, and each sketch's permutation."""
        counts = self.words_per_kmer, self.kmers_per_sketch, self.sketches
        return np.split(
            _splitmix64_finalize(np.arange(1, sum(counts) + 1, dtype=np.uint64)) | 1,
            np.cumsum(counts[:2]),
        )


def find_near_duplicates(
    docs: DataFrame, similarity: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    For each input row, returns ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size`` and
    ``kept``, which flags the document with that smallest id.

    Null, empty and blank texts form one cluster. Texts are sketched and aligned without truncation. Null ids
    sort last. Rows with the same id and text are each counted and get the same result. Other columns
    are ignored, and empty input returns no rows.
    """
    return _cluster_duplicates(docs, similarity).select(
        "key.doc_id",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("key") == col("keeper")).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, preserving all columns."""
    canonical_keys = (
        _cluster_duplicates(docs, similarity)
        .select(col("keeper").alias("key"))
        .distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def _cluster_duplicates(docs: DataFrame, similarity: EditSimilarity) -> DataFrame:
    """Return each row's ``key``, its cluster's canonical key (``keeper``) and the ``class_size``."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        texts = _hash_words(batch["text"])
        keys = np.concatenate(
            [similarity.sketch(*chunk) for chunk in batched(texts, _TEXTS_AT_ONCE)]
        )
        return {
            "key": batch["key"],
            "wording": [xxhash.xxh3_128_digest(words) for words in texts],
            "keys": _rows_as_lists(keys.reshape(len(texts), -1)),
        }

    texts = docs.select(document_key(), text_or_empty().alias("text"))
    with scratch_tables(docs.sparkSession, "near-dedup") as store:
        sketches = store(
            map_batches(
                texts,
                sketch_batch,
                f"key {KEY_TYPE}, wording binary, keys array<bigint>",
            )
        )
        # Deduplicate texts with identical word sequences before the similarity search.
        unique_texts = sketches.groupBy("wording", "keys").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
        unique_texts = store(
            unique_texts.withColumn("id", monotonically_increasing_id())
        )
        candidates = store(
            find_shared_buckets(unique_texts, store).join(
                unique_texts.select("id", "key"), "id"
            )
        )
        items = store(candidates.join(texts, "key").dropDuplicates(["key"]).drop("key"))
        forest, unresolved = link_to_leaders(items, similarity.verify, store)
        remaining = _filter_candidates(
            merge_overlapping_buckets(unresolved, store), items, similarity, store
        )
        payloads = items.select("id", "text", col("buckets.bucket").alias("keys")).join(
            remaining, "id", "left_semi"
        )
        remaining = with_member_buckets(remaining).join(payloads, "id")
        forest = union_components(forest, _links_in_tiles(remaining, similarity), store)

        labelled = with_root(unique_texts.drop("keys"), forest)
        clusters = store(
            labelled.groupBy("root").agg(
                F.min("key").alias("keeper"), F.sum("copies").alias("class_size")
            )
        )
        assignments = store(
            salted_join(
                labelled.drop("key"), clusters, "root", spread="id", sizes="class_size"
            )
        )
        members = salted_join(
            sketches.drop("keys"), assignments, "wording", spread="key", sizes="copies"
        )
        return materialize(members.select("key", "keeper", "class_size"))


def _filter_candidates(
    members: DataFrame, items: DataFrame, similarity: EditSimilarity, store: Store
) -> DataFrame:
    """Drop members whose bag of words rules out any match in their bucket, without shuffling the text."""

    def summarize_batch(batch: pa.RecordBatch) -> dict:
        texts = _hash_words(batch["text"])
        bitmaps = [word_bitmap(words).tobytes() for words in texts]
        return {"id": batch["id"], "length": list(map(len, texts)), "bitmap": bitmaps}

    summaries = map_batches(
        items.select("id", "text"),
        summarize_batch,
        "id bigint, length bigint, bitmap binary",
    )
    return filter_mixed_buckets(
        store(with_a_chance(members.join(summaries, "id"), similarity.edits_allowed)),
        store,
    )


def _links_in_tiles(members: DataFrame, similarity: EditSimilarity) -> DataFrame:
    """Partition texts by tile and return only their similarity edges. Each task loads one tile at a time."""
    tiles = partition_by_tile(members, ["buckets", "keys", "text"], _TEXT_TILE_SCALE)

    def with_word_hashes(batch: pa.RecordBatch) -> Iterator[dict]:
        for member, words in zip(
            batch.drop_columns("text").to_pylist(), _hash_words(batch["text"])
        ):
            yield member | {"words": words}

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(
            chain.from_iterable(map(with_word_hashes, batches)),
            itemgetter("bucket", "tile"),
        ):
            if edges := list(similarity.span_tile(list(tile), _share_a_sketch)):
                yield pa.RecordBatch.from_pylist(edges)

    return map_partitions(
        tiles.sortWithinPartitions("bucket", "tile"),
        find_edges,
        "left_root bigint, right_root bigint",
    )


def _share_a_sketch(a: dict, b: dict) -> bool:
    """Check for a shared sketch, so that extra pairs introduced by merging buckets do not affect the result."""
    return not set(a["keys"]).isdisjoint(b["keys"])


def _is_assigned_bucket(a: dict, b: dict) -> bool:
    """Check whether this is the one shared bucket assigned to the pair. Assigning by id also balances the load."""
    shared = sorted(set(a["buckets"]).intersection(b["buckets"]))
    return shared[(a["id"] + b["id"]) % len(shared)] == a["bucket"]


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit word hashes of each text. Repeated texts, such as a bucket leader's, are tokenized once."""
    encoded_texts = texts.dictionary_encode(null_encoding="encode")
    words = plain_words(encoded_texts.dictionary)
    encoded_words = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            encoded_words.dictionary.to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
    flat_hashes = hashes.take(encoded_words.indices.to_numpy())
    offsets = list_offsets(words).tolist()
    return [
        flat_hashes[offsets[i] : offsets[i + 1]]
        for i in encoded_texts.indices.to_pylist()
    ]


def _binned_counts(words: np.ndarray) -> np.ndarray:
    """Count words per hash bin. Collisions can only overestimate the similarity of two texts."""
    return np.bincount(
        (words % _COUNT_BINS).astype(np.int64), minlength=_COUNT_BINS
    ).astype(np.int32)


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each value. Only repeated values need the slower stable sort."""
    ordered = np.sort(values)
    dup_indices = pc.indices_nonzero(
        pc.is_in(values, pa.array(ordered[1:][ordered[1:] == ordered[:-1]]))
    ).to_numpy()
    sorted_indices = dup_indices[np.argsort(values[dup_indices], kind="stable")]
    counts = np.zeros_like(values)
    counts[sorted_indices] = positions_in_runs(values[sorted_indices])
    return counts


def _rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.view(np.int64).ravel()
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
