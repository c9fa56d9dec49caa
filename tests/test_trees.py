"""Tests that shared-pass boosting builds the same trees as MLlib in far fewer Spark jobs. All data is synthetic."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from staylift.errors import TrainingDataError
from staylift.functions.vectors import sparse_vector
from staylift.models.boosting import TreeSettings, fit_retention_model, build_tree_grid
from staylift.models.t_learner import out_of_fold_scores
from staylift.models.training_set import ColumnRoles, TrainingSet, fold
from staylift.models.trees import passes
from staylift.models.trees.binning import MAX_DISTINCT_VALUES, Binning, ValueHistogram
from tests.support import collect_sorted_rows

SETTINGS = TreeSettings(max_depth=3, n_trees=6)


@pytest.fixture(scope="module")
def training(spark):
    features = (
        "rand(1) AS need",
        "floor(rand(2) * 50) - 3 AS visits",
        "if(id % 7 = 0, NULL, randn(3)) AS noise",
    )
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "id AS member_id", "int(id % 2) AS outreach", *features
    )
    df = df.selectExpr("*", "int(rand(4) < need / 2) AS churn")
    return TrainingSet.of(df, ColumnRoles(["need", "visits", "noise"])).dealt()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def assert_matches_mllib(training: TrainingSet, params: TreeSettings) -> None:
    custom, mllib = (
        fit_retention_model(training, 0, learner)
        for learner in (params, params.estimator(training.seed))
    )
    scores = (
        mllib.predict(custom.predict(training.arm(0), "own"), "mllib")
        .select("own", "mllib")
        .toPandas()
    )
    assert list(scores.own) == pytest.approx(list(scores.mllib), abs=1e-9)
    assert custom.model.featureImportances.toArray() == pytest.approx(
        mllib.model.featureImportances.toArray()
    )


def test_trees_match_mllib(training):
    assert_matches_mllib(training, SETTINGS)


def test_all_folds_and_arms_share_one_job_per_tree_level(spark, training):
    one_tree_jobs = count_spark_jobs(
        spark,
        lambda: out_of_fold_scores(training, TreeSettings(max_depth=2, n_trees=1)),
    )
    ensemble_jobs = count_spark_jobs(
        spark,
        lambda: out_of_fold_scores(training, TreeSettings(max_depth=2, n_trees=11)),
    )
    assert ensemble_jobs - one_tree_jobs == pytest.approx(20, abs=3)


def test_partitioning_and_checkpointing_preserve_scores_without_leaking_cached_rdds(
    spark, training, monkeypatch
):
    expected = collect_sorted_rows(
        fit_retention_model(training, 0, SETTINGS).predict(training.rows, "p")
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    size_overrides = {
        "BLOCK_ROWS": 100,
        "LEAST_MARGINS_PER_TASK": 200,
        "TASKS_SUMMED_DIRECTLY": 2,
    }
    for name, value in (
        size_overrides | {"PASSES_PER_STORE": 2, "STORES_PER_CHECKPOINT": 2}
    ).items():
        monkeypatch.setattr(passes, name, value)
    assert (
        collect_sorted_rows(
            fit_retention_model(training, 0, SETTINGS).predict(training.rows, "p")
        )
        == expected
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_high_cardinality_bins_are_balanced_and_independent_of_partitioning():
    values = 1e9 + np.random.default_rng(1).normal(size=100_000)
    weights = np.ones(100_000, np.int64)
    hist = ValueHistogram.of(values, weights)
    merged = reduce(
        ValueHistogram.merge,
        map(ValueHistogram.of, np.array_split(values, 7), np.array_split(weights, 7)),
    )
    assert len(hist.values) <= MAX_DISTINCT_VALUES
    assert list(merged.split_points(100_000)) == list(hist.split_points(100_000))
    assert list(
        np.bincount(np.searchsorted(hist.split_points(100_000), values))
    ) == pytest.approx([3125] * 32, 0.03)


def test_fit_rejects_empty_subset_and_zero_trees(training):
    with pytest.raises(TrainingDataError, match="without any member"):
        fit_retention_model(training, 0, SETTINGS, fold(3) == 3)
    with pytest.raises(ValueError, match="needs a tree"):
        fit_retention_model(training, 0, TreeSettings(n_trees=0))


def test_task_count_matches_default_parallelism_for_forty_million_members():
    spark_stub = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert [
        passes._task_count(spark_stub, 5 * n_rows)
        for n_rows in (1000, 40_000_000, 400_000_000)
    ] == [1, 12, 72]


def test_trees_match_mllib_on_sparse_vectors(training):
    entries = "transform(array(need, visits, noise), (value, at) -> named_struct('index', 9 * at, 'value', value))"
    vector = sparse_vector(
        30, expr(f"filter({entries}, entry -> abs(entry.value) > 0.4)")
    )
    assert_matches_mllib(
        TrainingSet.of(
            training.rows.withColumn("counts", vector), ColumnRoles(["counts"])
        ),
        SETTINGS,
    )


def test_sparse_bin_storage_scales_with_nonzero_entries_not_vocabulary_size():
    n_rows, n_features = 5000, 20_000
    batch = pa.record_batch(
        {"values": [[1.0]] * n_rows, "indices": [[4 * i] for i in range(n_rows)]}
    )
    bins = Binning([np.array([0.5])] * n_features).apply(batch)
    assert len(pickle.dumps(bins)) < n_rows * n_features / 100
    assert list(bins.histogram(slice(None), np.ones(n_rows))[:4]) == [
        n_rows - 1,
        1,
        n_rows,
        0,
    ]


def test_single_task_and_distributed_fits_produce_identical_trees(
    spark, training, monkeypatch
):
    fit_specs = [
        (passes.Subset(arm, fold(3) != arm), build_tree_grid([2, 4], [0.1], [8]))
        for arm in (0, 1)
    ]
    trees = []

    def fit() -> None:
        trees.append(
            [
                [model.roots for model in models]
                for models in passes.fit_boosted_ensembles(training, fit_specs)
            ]
        )

    assert count_spark_jobs(spark, fit) < 10
    monkeypatch.setattr(passes, "MOST_VALUES_PER_TASK", 1000)
    assert count_spark_jobs(spark, fit) >= 32
    assert trees[0] == trees[1]


def test_fit_packs_each_member_once(spark, training, monkeypatch):
    packed_row_count = spark.sparkContext.accumulator(0)
    original_pack = passes._pack

    def counting_pack(batches):
        batches = list(batches)
        packed_row_count.add(sum(map(len, batches)))
        return original_pack(batches)

    monkeypatch.setattr(passes, "_pack", counting_pack)
    passes.fit_boosted_ensembles(
        training, [(passes.Subset(arm), [TreeSettings(n_trees=1)]) for arm in (0, 1)]
    )
    assert packed_row_count.value == training.sizes.members()
