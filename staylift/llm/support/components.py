"""Distributed union-find using only DataFrame operations.

A *forest* is a table of ``id`` and ``root``. An id without a row is its own root.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, xxhash64

from staylift.llm.support.scratch import Store
from staylift.llm.support.skew import salted_join

# There are many iterations over tables far smaller than the corpus, so partition them by their own row counts.
LINKS_PER_TASK = 500_000


def with_root(df: DataFrame, forest: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``id``. The ``id`` column must not contain hot keys."""
    return df.join(forest, "id", "left").withColumn("root", coalesce("root", "id"))


def compress(parents: DataFrame, store: Store) -> DataFrame:
    """Resolve acyclic ``(id, root)`` pointers to their true roots by pointer jumping. Each pass halves all paths."""
    n_partitions = max(1, math.ceil(parents.count() / LINKS_PER_TASK))
    while True:
        grandparents = parents.select(
            col("id").alias("root"), col("root").alias("higher")
        )
        joined = store(
            _left_join(parents, grandparents, "root", "id", n_partitions).coalesce(
                n_partitions
            )
        )
        parents = joined.select("id", coalesce("higher", "root").alias("root"))
        if joined.filter(col("higher").isNotNull()).isEmpty():
            return parents


def filter_unconnected_pairs(
    pairs: DataFrame, forest: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Update ``left_root`` and ``right_root`` from ``forest``, and keep the pairs in which they differ."""
    pairs = pairs.withColumn("pair", xxhash64(*pairs.columns))
    for side in ("left_root", "right_root"):
        joined = _left_join(
            pairs, forest.withColumnRenamed("id", side), side, "pair", n_partitions
        )
        pairs = joined.withColumn(side, coalesce("root", side)).drop("root")
    return pairs.drop("pair").filter(col("left_root") != col("right_root"))


def union_components(forest: DataFrame, edges: DataFrame, store: Store) -> DataFrame:
    """Merge the trees connected by ``edges``, given as ``left_root`` and ``right_root``.

    Each root is attached to its smallest neighbour until no edge connects two trees. The number of
    iterations is logarithmic in the component size.
    """
    root_cols = ("left_root", "right_root")
    edges = store(edges.select(*root_cols).distinct())
    while n_edges := edges.count():
        new_parents = edges.groupBy(greatest(*root_cols).alias("id")).agg(
            F.min(least(*root_cols)).alias("root")
        )
        forest = compress(forest.unionByName(new_parents), store)
        n_partitions = math.ceil(n_edges / LINKS_PER_TASK)
        edges = store(
            filter_unconnected_pairs(edges, forest, n_partitions)
            .distinct()
            .coalesce(n_partitions)
        )
    return forest


def _left_join(
    left: DataFrame, right: DataFrame, on: str, salt_col: str, n_partitions: int | None
) -> DataFrame:
    """Left join with salting, or with a shuffle hash join if the rows fit in one partition.

    A single partition needs neither hot-key detection nor a broadcast, which the driver would have to retain.
    """
    if n_partitions == 1:
        return left.join(right.hint("shuffle_hash"), on, "left")
    return salted_join(left, right, on, salt_col, how="left", narrow=True)
