"""Cluster similar texts from hash buckets without enumerating all pairs within a bucket.

The result is exactly the connected components of the graph that links any two similar texts in a bucket:

1. Each text is verified against one *leader*, the most central member of its buckets. This resolves
   a cluster of near-duplicates of any size in linear time.
2. If a bucket still contains several components, the members outside the largest one (``strays``) are
   compared with the other members in tiles of bounded size. Each operator implements its own comparison.

This module uses only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    array_union,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from staylift.llm.support.components import compress, with_root
from staylift.llm.support.scratch import Store
from staylift.llm.support.skew import salted_join

TILE_SIDE = 1024

# Keeps the rows whose `left_text` and `right_text` are similar.
PairVerifier = Callable[[DataFrame], DataFrame]


def find_shared_buckets(signatures: DataFrame, store: Store) -> DataFrame:
    """For each ``id``, collect the ``keys`` it shares with other ids as ``buckets`` of ``(size, bucket, repeats)``.

    Similar texts share many keys, so buckets with identical members are deduplicated by a 64-bit fingerprint,
    with their count kept in ``repeats``. Any two texts that share a key still share a bucket.
    """
    members = signatures.select("id", explode("keys").alias("bucket"))
    fingerprint = bit_xor(xxhash64("id")).alias("fingerprint")
    shared = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), fingerprint)
        .filter(col("size") > 1)
    )
    deduped = shared.groupBy("size", "fingerprint").agg(
        F.min("bucket").alias("bucket"), count("*").alias("repeats")
    )
    joined = salted_join(
        members,
        store(deduped.drop("fingerprint")),
        "bucket",
        spread="id",
        sizes="size",
        narrow=True,
    )
    return joined.groupBy("id").agg(
        collect_list(struct("size", "bucket", "repeats")).alias("buckets")
    )


def link_to_leaders(
    items: DataFrame, verify: PairVerifier, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Link materialized ``items`` (``id``, ``text``, ``buckets``) to their leaders.

    Returns the forest and the unresolved members, those in buckets with more than one component. Each has
    ``id``, ``root`` and ``bucket``, plus the bucket's ``size``, ``main`` root and ``strays`` count.
    """
    leader_pairs = _pair_with_leaders(items, store)
    verified = verify_candidate_pairs(
        leader_pairs.select("left", "right"), items, verify
    )
    forest = compress(
        store(verified.select(col("left").alias("id"), col("right").alias("root"))),
        store,
    )
    return forest, _find_unresolved_members(items, leader_pairs, forest, store)


def verify_candidate_pairs(
    pairs: DataFrame, items: DataFrame, verify: PairVerifier
) -> DataFrame:
    """Filter materialized ``pairs`` of ``left`` and ``right`` ids to those whose texts are similar.

    Only texts referenced by a pair are shuffled for verification.
    """

    def select_texts(side: str) -> DataFrame:
        aliased = items.select(col("id").alias(side), col("text").alias(f"{side}_text"))
        return aliased.join(pairs.select(side), side, "left_semi")

    with_left = salted_join(pairs, select_texts("left"), "left", spread="right")
    return verify(
        salted_join(
            with_left, select_texts("right"), "right", spread="left", keys_like=pairs
        )
    )


def merge_overlapping_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Merge buckets that contain mostly the same texts. Any two texts that shared a bucket still do.

    A group of near-duplicates, or of texts with a common passage, fills one bucket per sketch. Buckets with the
    same most central member are merged when that lowers the estimated cost, so the group is searched only once.
    """
    # A group's most central text is missing from a few of its buckets. A second pass merges those with the rest.
    return _merge_buckets_by_leader(_merge_buckets_by_leader(members, store), store)


def _merge_buckets_by_leader(members: DataFrame, store: Store) -> DataFrame:
    def cost_per_member(size: Column) -> Column:
        """Estimate the cost in comparisons. Shuffling a member costs about ``TILE_SIDE`` comparisons."""
        return size + TILE_SIDE

    with_centrality = members.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("id"))
    )
    leaders = store(
        with_centrality.groupBy("bucket", "size").agg(
            _most_central_id().alias("leader")
        )
    )
    with_leader = salted_join(
        members.select("id", "root", "bucket"),
        leaders,
        "bucket",
        spread="id",
        sizes="size",
    )
    member_aggs = collect_list("bucket").alias("buckets"), F.sum(
        cost_per_member(col("size"))
    ).alias("work")
    texts = store(with_leader.groupBy("leader", "id", "root").agg(*member_aggs))

    should_merge = cost_per_member(count("*")) < avg("work")
    merged_bucket = when(should_merge, array(F.min(array_min("buckets"))))
    leader_groups = store(
        texts.groupBy("leader").agg(
            count("*").alias("size"), merged_bucket.alias("crowd")
        )
    )
    merged = salted_join(texts, leader_groups, "leader", spread="id", sizes="size")
    reassigned = merged.select(
        "id", "root", explode(coalesce("crowd", "buckets")).alias("bucket")
    )
    return filter_mixed_buckets(reassigned, store)


def with_member_buckets(members: DataFrame) -> DataFrame:
    """Add each member's full list of ``buckets``, so a pair that shares several is compared in only one."""
    return members.withColumn(
        "buckets", collect_list("bucket").over(Window.partitionBy("id"))
    )


def partition_by_tile(
    members: DataFrame, columns: Sequence[str], scale: float = 1
) -> DataFrame:
    """Replicate each member's ``columns`` to its stray and partner tiles, and repartition by bucket and ``tile``."""
    roles = {"is_stray": stray_tiles(scale), "is_partner": partner_tiles(scale)}
    exploded = members.withColumn("tile", explode(array_union(*roles.values())))
    flags = (
        array_contains(tiles, col("tile")).alias(role) for role, tiles in roles.items()
    )
    return exploded.select(
        "bucket", "tile", "id", "root", "main", *columns, *flags
    ).repartition("bucket", "tile")


def stray_tiles(scale: float = 1) -> Column:
    """Return the tiles a member probes: one row of its bucket's grid, or none if it is in the largest component."""
    n_rows, n_cols = _tile_grid(scale)
    first_tile = pmod(xxhash64("id"), n_rows) * n_cols
    return when(
        col("root") != col("main"), sequence(first_tile, first_tile + n_cols - 1)
    ).otherwise(array())


def partner_tiles(scale: float = 1) -> Column:
    """Return the tiles where a member can be matched: one grid column, which intersects every row exactly once."""
    n_rows, n_cols = _tile_grid(scale)
    return sequence(pmod(xxhash64("id"), n_cols), n_rows * n_cols - 1, n_cols)


def _tile_grid(scale: float) -> tuple[Column, Column]:
    """Return the number of rows and columns in a bucket's tile grid.

    ``scale`` multiplies the tile capacity, for members that carry a compact summary instead of their text.
    """
    return ceil(col("strays") / (scale * TILE_SIDE)), ceil(
        col("size") / (scale * TILE_SIDE)
    )


def _most_central_id() -> Column:
    return F.max(struct("centrality", "id"))["id"]


def _pair_with_leaders(items: DataFrame, store: Store) -> DataFrame:
    """Pair each text (``left``) with the more central text (``right``) that most often leads its buckets.

    ``settled`` lists the buckets that contain only those two texts.
    """
    centrality = expr(
        "aggregate(buckets, 0L, (total, own) -> total + own.size * own.repeats)"
    )
    members = items.withColumn("centrality", centrality).select(
        "id", "centrality", inline("buckets")
    )
    leaders = store(
        members.groupBy("bucket").agg(
            _most_central_id().alias("right"), count("*").alias("size")
        )
    )
    left_members = members.select(col("id").alias("left"), "bucket", "repeats")
    pairs = salted_join(
        left_members, leaders, "bucket", "left", sizes="size", narrow=True
    ).filter("left != right")
    resolved_buckets = collect_list(when(col("size") == 2, col("bucket"))).alias(
        "settled"
    )
    votes = (
        pairs.repartition("left")
        .groupBy("left", "right")
        .agg(F.sum("repeats").alias("votes"), resolved_buckets)
    )
    rank = row_number().over(Window.partitionBy("left").orderBy(desc("votes"), "right"))
    return store(
        votes.withColumn("place", rank)
        .filter("place = 1")
        .select("left", "right", "settled")
    )


def _find_unresolved_members(
    items: DataFrame, leader_pairs: DataFrame, forest: DataFrame, store: Store
) -> DataFrame:
    texts = with_root(
        items.select("id", col("buckets.bucket").alias("buckets")), forest
    )
    texts = texts.join(
        leader_pairs.select(col("left").alias("id"), "settled"), "id", "left"
    )
    unresolved_buckets = coalesce(array_except("buckets", "settled"), "buckets")
    return filter_mixed_buckets(
        texts.select("id", "root", explode(unresolved_buckets).alias("bucket")), store
    )


def filter_mixed_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Keep ``members`` of buckets with multiple roots, adding the bucket's ``size``, ``main`` root and ``strays``."""
    mixed_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", "count").alias("main"),
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
        .filter(col("strays") > 0)
    )
    return store(
        salted_join(
            members,
            store(mixed_buckets),
            "bucket",
            spread="id",
            sizes="size",
            narrow=True,
        )
    )
