"""Tests for the utilities shared by the corpus operators."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, spark_partition_id

from staylift.llm.support.components import union_components
from staylift.llm.support.linking import find_shared_buckets
from staylift.llm.support.scratch import SHUFFLE_CLEANUP_SETTING, scratch_tables
from staylift.llm.support.skew import salted_join
from staylift.llm.support.tasks import SLICE_BYTES, map_batches
from staylift.llm.support.words import WordCache
from staylift.session import create_local_df, materialize
from tests.support import recorded_plans, collect_sorted_rows
from tests.test_cluster_safety import simulate_executor_loss


def test_union_find_merges_long_path_and_star_graphs(spark):
    path = random.Random(15).sample(range(40), 40)
    edges = [*pairwise(path), *((199, leaf) for leaf in range(100, 140))]
    with scratch_tables(spark, "test") as store:
        edges_df = create_local_df(spark, edges, "left_root bigint, right_root bigint")
        forest = collect_sorted_rows(
            union_components(
                create_local_df(spark, [], "id bigint, root bigint"), edges_df, store
            )
        )
    components = defaultdict(set)
    for node, root in forest:
        components[root] |= {node, root}
    assert components == {0: {*path}, 100: {199, *range(100, 140)}}


def test_union_find_avoids_broadcast_and_sampling_on_driver(spark):
    edges_df = spark.range(6).selectExpr("id AS left_root", "id + 1 AS right_root")
    with scratch_tables(spark, "test") as store, recorded_plans() as plans:
        forest_df = union_components(
            create_local_df(spark, [], "id bigint, root bigint"), edges_df, store
        )
        assert collect_sorted_rows(forest_df) == [(node, 0) for node in range(1, 7)]
    assert not any("Broadcast" in plan or "Sample" in plan for plan in plans)


def test_buckets_with_identical_members_are_deduplicated(spark):
    rows = [
        (1, [*range(50), 100]),
        (2, [*range(50), 100, 101]),
        (3, [100, 101]),
        (4, [200]),
    ]
    with scratch_tables(spark, "test") as store:
        buckets_df = find_shared_buckets(
            create_local_df(spark, rows, "id bigint, keys array<bigint>"), store
        )
        memberships = collect_sorted_rows(
            buckets_df.select("id", explode("buckets.bucket"))
        )
    assert memberships == [
        (1, 0),
        (1, 100),
        (2, 0),
        (2, 100),
        (2, 101),
        (3, 100),
        (3, 101),
    ]


def test_salted_join_spreads_hot_key_and_matches_regular_join(spark, crowded):
    skewed_df = spark.range(90).selectExpr(
        "id", "if(id < 60, 0, nullif(id, 89)) AS word"
    )
    lookup_df = spark.range(80).selectExpr("id AS word", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "word", spread="id", how="left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "word", "left")
    )
    assert (
        joined_df.withColumn("task", spark_partition_id())
        .filter("word = 0")
        .select("task")
        .distinct()
        .count()
        > 1
    )


def test_scratch_tables_survive_executor_loss_and_are_deleted_on_exit(spark):
    with scratch_tables(spark, "test") as store:
        stored_df = store(
            spark.range(50).repartition(3).withColumn("luck", expr("uuid()"))
        )
        expected = collect_sorted_rows(stored_df)
        scratch_file = Path(urlparse(stored_df.inputFiles()[0]).path)
        simulate_executor_loss(spark)
        result_df = materialize(stored_df)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == expected
    assert (
        not scratch_file.exists() and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    )


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    texts_df = spark.range(0, 3000, 1, 1).selectExpr(
        "repeat(concat(id, ' '), 1000) AS text"
    )
    batch_sizes_df = map_batches(
        texts_df, lambda batch: {"held": [batch.get_total_buffer_size()]}, "held bigint"
    )
    assert batch_sizes_df.agg(F.max("held")).first()[0] <= SLICE_BYTES


def test_word_cache_grows_without_copying_existing_entries(monkeypatch):
    cache = WordCache(
        lambda words: pa.array(
            [[int(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )
    )
    copy_sizes, concat_arrays = [], pa.concat_arrays

    def concat_arrays_spy(arrays):
        copy_sizes.append(sum(map(len, arrays)))
        return concat_arrays(arrays)

    cache.encode(pa.array([list(map(str, range(100_000)))]))
    monkeypatch.setattr(pa, "concat_arrays", concat_arrays_spy)
    for _ in range(2):
        assert cache.encode(
            pa.array([["-1", "7"], [], ["99999", "-1"]])
        ).to_pylist() == [[-1, 7], [], [99999, -1]]
    assert max(copy_sizes) == 3
