from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when
from staylift.operators.correlation import scaled_covariance
from staylift.operators.gram import column_products
from staylift.operators.lookup import lookup_join
from staylift.operators.ordering import running_totals, with_rank
from staylift.session import parallel_map, create_local_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings_changed,
)


@pytest.fixture
def tied(spark):
    """Generate heavily tied scores with skewed groups, including a null key and a single-row group."""
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot"] * 6 + ["cold", None]),
            rng.choice([0.5] * 4 + [rng.random()]),
            rng.randrange(2),
        )
        for n in range(600)
    ]
    rows.append((600, "single", 0.1, 1))
    return create_local_df(
        spark, rows, "id int, team string, score double, hit int"
    ).repartition(7)


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_and_running_totals_match_pandas(tied, scattered, by):
    order_by = [desc("score"), "id"]
    actual = running_totals(
        with_rank(tied, order_by, by), order_by, ["hit"], by
    ).toPandas()
    actual = actual.sort_values(["score", "id"], ascending=[False, True])
    groups = actual.groupby(by or np.zeros(len(actual)), dropna=False)
    assert len(actual) == 601
    assert (actual["rank"] == groups.cumcount() + 1).all()
    assert (actual.members == groups.id.transform("size")).all()
    assert (actual.running_hit == groups.hit.cumsum()).all()
    assert (actual.total_hit == groups.hit.transform("sum")).all()


def test_ranking_distributes_tied_scores_across_partitions(spark, scattered):
    ranked_df = with_rank(
        spark.range(5000).withColumn("score", lit(0.5)), [desc("score"), "id"]
    )
    assert ranked_df.where(col("rank") != col("id") + 1).isEmpty()
    assert largest_task_share(ranked_df) < 0.3
    assert "Window" not in get_physical_plan(ranked_df)


def test_small_lookup_join_broadcasts_without_shuffle(spark):
    joined_df = lookup_join(
        spark.range(100), spark.range(5).withColumn("found", lit(True)), ["id"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert joined_df.where("found").count() == 5


def test_large_lookup_join_distributes_skewed_key_across_partitions(spark, scattered):
    skewed_df = spark.range(3200, numPartitions=32).select(
        when(col("id") > 0, 1).alias("key")
    )
    with settings_changed(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(
            skewed_df,
            create_local_df(spark, [(1, "hot"), (2, "unused")], "key int, name string"),
            ["key"],
        )
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df.groupBy("name").count()) == [
            ("hot", 3199),
            (None, 1),
        ]
        assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("tile_width", [1, 4, 512])
def test_column_products_match_dense_product(spark, scattered, tile_width):
    matrix = np.random.default_rng(2).poisson(0.3, (40, 11))
    matrix[0] += 1000
    matrix[:, 5] = 0
    entries = [
        (int(row), int(column), int(matrix[row, column]))
        for row, column in zip(*matrix.nonzero())
    ]
    actual_df = column_products(
        create_local_df(spark, entries, "row int, index bigint, value bigint"),
        "row",
        11,
        tile_width,
    )
    products = {
        (a, b): matrix[:, a] * matrix[:, b]
        for a, b in itertools.combinations(range(11), 2)
    }
    assert_same_rows(
        actual_df,
        [
            (*pair, np.count_nonzero(values), values.sum())
            for pair, values in products.items()
            if values.any()
        ],
    )


def test_covariance_preserves_sign_beyond_double_precision(spark):
    large_value = 10**15
    covariance = scaled_covariance(
        large_value, lit(large_value - 1), large_value + 1, lit(large_value)
    )
    assert spark.range(1).select(covariance).first()[0] == 1


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda size: spark.range(size).count(), [30, 1, 7]) == [
        30,
        1,
        7,
    ]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda divisor: 1 / divisor, [1, 0])
