"""Spark jobs for boosting: each pass over the binned rows adds a tree level for every arm, fold and candidate.

When models have too few rows to benefit from data parallelism, training is parallelized across models instead.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import cache, partial
from itertools import batched
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from staylift.errors import TrainingDataError
from staylift.functions.vectors import (
    MISSING_VALUE_SENTINEL,
    feature_arrays,
    feature_width,
)
from staylift.models.training_set import TrainingSet
from staylift.models.trees.binning import Binning, ValueHistogram, iter_feature_columns
from staylift.models.trees.growth import (
    Block,
    Ensemble,
    HistogramRequest,
    Tree,
    update_margins,
)
from staylift.session import shared_folder
from staylift.shipping import ship_library
from staylift.sources.folders import SharedPath

if TYPE_CHECKING:
    from staylift.models.boosting import TreeSettings

# A block's weights must sum exactly within a double's 53-bit significand.
BLOCK_ROWS, WEIGHT_BITS = 2**17, 36
BLOCK_BYTES = 8 * 1024 * 1024
# A task holds one margin per row and model: enough to amortize task startup, but few enough to cache.
LEAST_MARGINS_PER_TASK = 500_000
MOST_MARGINS_PER_TASK = 30_000_000
SCORES_PER_TASK = 1_000_000
# Persisting the margins costs more than reapplying the latest few trees in each pass.
PASSES_PER_STORE = 12
STORES_PER_CHECKPOINT = 10
TASKS_SUMMED_DIRECTLY = 64
# Each pass has a fixed overhead regardless of row count. At this many passes, repartitioning by model pays off.
MANY_PASSES = 32
MOST_VALUES_PER_TASK = 4_000_000

_ALL_MEMBERS = -1


class Subset(NamedTuple):
    """The members of an arm, optionally filtered by ``where``. An arm of None selects both arms."""

    arm: int | None
    where: Column | None = None

    def holds_member(self) -> Column:
        in_arm = lit(True) if self.arm is None else col("outreach") == self.arm
        return in_arm if self.where is None else in_arm & self.where


def fit_boosted_ensembles(
    training: TrainingSet, plan: Sequence[tuple[Subset, Sequence[TreeSettings]]]
) -> list[list[Ensemble]]:
    """Fit each subset's candidate models, using the class weights of its whole arm.

    Takes no more passes than the largest model would alone. All sums are exact, so each model is
    independent of the cluster configuration and of the other models in ``plan``.
    """
    spark = training.rows.sparkSession
    subsets = [subset for subset, _ in plan]
    num_tasks = _task_count(
        spark,
        sum(
            training.sizes.members(subset.arm) * len(candidates)
            for subset, candidates in plan
        ),
    )
    # Fitting and applying the bins both read these blocks. Rereading is far cheaper than rebuilding them.
    serialized = (
        _members(training, subsets, num_tasks)
        .mapInArrow(_pack, "block binary")
        .rdd.persist(StorageLevel.DISK_ONLY)
    )
    try:
        return _fit_ensembles(
            training,
            plan,
            serialized.flatMap(lambda row: _split_by_subset(pickle.loads(row.block))),
        )
    finally:
        serialized.unpersist().cleanShuffleDependencies()


def _fit_ensembles(
    training: TrainingSet,
    plan: Sequence[tuple[Subset, Sequence[TreeSettings]]],
    members: RDD,
) -> list[list[Ensemble]]:
    spark = training.rows.sparkSession
    subsets = [subset for subset, _ in plan]
    weights = [_class_weights(training, subset.arm) for subset in subsets]
    width = feature_width(training.rows, training.features)
    binnings = _fit_binnings(members, weights, width)

    models, model_ids_by_subset = [], []
    for (_, candidates), binning, (unit_weight, _) in zip(plan, binnings, weights):
        model_ids_by_subset.append(range(len(models), len(models) + len(candidates)))
        models += [
            Ensemble(candidate, binning, int(unit_weight)) for candidate in candidates
        ]

    def bin_block(keyed_block: tuple[int, pa.RecordBatch]) -> Block:
        subset, block = keyed_block
        margins = {
            model_id: np.zeros(len(block)) for model_id in model_ids_by_subset[subset]
        }
        return Block(
            binnings[subset].apply(block),
            block["stayed"].to_numpy(),
            weights[subset],
            margins,
        )

    if _should_fit_in_tasks(
        models, max(training.sizes.members(subset.arm) for subset in subsets), width
    ):
        models = _fit_in_tasks(models, model_ids_by_subset, members, bin_block)
    else:
        with closing(_CachedBlocks(spark, members.map(bin_block))) as blocks:
            _fit_distributed(models, blocks)
    return [
        [models[model_id] for model_id in model_ids]
        for model_ids in model_ids_by_subset
    ]


def staged_margins(
    training: TrainingSet, subset: Subset, stages: Sequence[tuple[Ensemble, int]]
) -> DataFrame:
    """Return each member's ``stayed`` label and ``margin`` at each ``stage``, given as a (model, tree count) pair.

    All models must have been fitted on the same subset, and each model's stages must be in ascending order.
    """
    binning = stages[0][0].binning
    trees = {id(model): model.trees for model, _ in stages}
    stage_specs = [(id(model), n_trees) for model, n_trees in stages]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_into_blocks(batches):
            bins = binning.apply(block)
            state_by_model = dict.fromkeys(trees, (0, np.zeros(len(block))))
            for stage, (model_id, n_trees) in enumerate(stage_specs):
                num_applied, margins = state_by_model[model_id]
                margins = update_margins(
                    margins, bins, trees[model_id][num_applied:n_trees]
                )
                state_by_model[model_id] = n_trees, margins
                stage_ids = np.full(len(block), stage, np.int32)
                yield pa.record_batch(
                    {"stage": stage_ids, "stayed": block["stayed"], "margin": margins}
                )

    num_tasks = math.ceil(
        training.sizes.members(subset.arm) * len(stages) / SCORES_PER_TASK
    )
    return _members(training, [subset], num_tasks).mapInArrow(
        score, "stage int, stayed tinyint, margin double"
    )


def _should_fit_in_tasks(models: Sequence[Ensemble], members: int, width: int) -> bool:
    """Return whether training needs many passes and each model's data is small enough for a single task."""
    num_passes = max(
        model.settings.n_trees * max(1, model.settings.max_depth) for model in models
    )
    return (
        num_passes >= MANY_PASSES
        and members <= LEAST_MARGINS_PER_TASK
        and members * width <= MOST_VALUES_PER_TASK
    )


def _fit_in_tasks(
    models: Sequence[Ensemble],
    model_ids_by_subset: Sequence[range],
    members: RDD,
    bin_block: Callable[[tuple[int, pa.RecordBatch]], Block],
) -> list[Ensemble]:
    """Fit all models in one job. Each task gets all rows of one subset and a shard of that subset's models."""
    tasks_per_subset = math.ceil(
        2 * members.context.defaultParallelism / len(model_ids_by_subset)
    )
    shards = [
        list(batched(ids, math.ceil(len(ids) / tasks_per_subset)))
        for ids in model_ids_by_subset
    ]
    partition_ids = {
        shard: i
        for i, shard in enumerate(
            shard for subset_shards in shards for shard in subset_shards
        )
    }

    def fit_shard(
        group: tuple[tuple[int, tuple[int, ...]], Iterable[pa.RecordBatch]],
    ) -> Iterator[tuple[int, Ensemble]]:
        (subset, shard), batches = group
        blocks = [bin_block((subset, block)) for block in _rebatch_into_blocks(batches)]
        return (
            (model_id, _fit_locally(models[model_id], model_id, blocks))
            for model_id in shard
        )

    replicated = members.flatMap(
        lambda entry: (((entry[0], shard), entry[1]) for shard in shards[entry[0]])
    )
    fitted = (
        replicated.groupByKey(len(partition_ids), lambda key: partition_ids[key[1]])
        .flatMap(fit_shard)
        .collectAsMap()
    )
    return [fitted[model_id] for model_id in range(len(models))]


def _fit_locally(model: Ensemble, model_id: int, blocks: Sequence[Block]) -> Ensemble:
    while not model.is_complete:
        num_cached_trees = len(model.trees)
        model.grow(
            sum(
                block.histograms(model_id, model.request(num_cached_trees))
                for block in blocks
            )
        )
        blocks = [
            _update_block_margins({model_id: model.trees[num_cached_trees:]}, block)
            for block in blocks
        ]
    return model


def _fit_distributed(models: Sequence[Ensemble], blocks: _CachedBlocks) -> None:
    num_cached_trees, num_passes = [0] * len(models), 0
    while active := {
        model_id: model
        for model_id, model in enumerate(models)
        if not model.is_complete
    }:
        if num_passes and num_passes % PASSES_PER_STORE == 0:
            new_trees = {
                model_id: model.trees[num_cached_trees[model_id] :]
                for model_id, model in active.items()
            }
            blocks.update(partial(_update_block_margins, new_trees))
            num_cached_trees = [len(model.trees) for model in models]
        requests = {
            model_id: model.request(num_cached_trees[model_id])
            for model_id, model in active.items()
        }
        for model_id, histograms in blocks.histograms(requests).items():
            active[model_id].grow(histograms)
        num_passes += 1


class _CachedBlocks:
    """A cached RDD of blocks, checkpointed periodically to truncate its lineage in case an executor is lost."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        shared_folder(spark)
        self._spark, self._updates = spark, 0
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        self._checkpointed = []
        self._depth = 1 if blocks.getNumPartitions() <= TASKS_SUMMED_DIRECTLY else 2

    def update(self, transform: Callable[[Block], Block]) -> None:
        self._cached.append(
            self._cached[-1].map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._updates += 1
        if self._updates % STORES_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()
            self._checkpointed.append(self._cached[-1])

    def histograms(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, np.ndarray]:
        sums = (
            self._cached[-1]
            .map(partial(_compute_histograms, requests))
            .treeReduce(_merge_histograms, self._depth)
        )
        self._release(keep=1)
        return sums

    def close(self) -> None:
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                SharedPath(self._spark, checkpoint_path).delete()


@cache
def _freeze_worker_gc() -> None:
    """Exclude existing objects from the worker's post-task GC. Scanning all imported modules is slower than a pass."""
    gc.collect()
    gc.freeze()


def _compute_histograms(
    requests: Mapping[int, HistogramRequest], block: Block
) -> dict[int, np.ndarray]:
    _freeze_worker_gc()
    return {
        model_id: block.histograms(model_id, requests[model_id])
        for model_id in block.margins
        if model_id in requests
    }


def _merge_histograms(
    some: dict[int, np.ndarray], others: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return some | {
        model_id: sums + some.get(model_id, 0) for model_id, sums in others.items()
    }


def _update_block_margins(trees: Mapping[int, Sequence[Tree]], block: Block) -> Block:
    active_ids = block.margins.keys() & trees.keys()
    return block._replace(
        margins={
            i: update_margins(block.margins[i], block.bins, trees[i])
            for i in active_ids
        }
    )


def _fit_binnings(
    members: RDD, class_weights: Sequence[np.ndarray], width: int
) -> list[Binning]:
    """Compute each subset's split points from all of its rows, using no rows outside the subset."""

    def build_value_histograms(
        keyed_block: tuple[int, pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], ValueHistogram]]:
        subset, block = keyed_block
        weights = class_weights[subset][block["stayed"].to_numpy()]
        yield (subset, _ALL_MEMBERS), ValueHistogram.of(
            np.zeros(1), weights.sum(keepdims=True)
        )
        for feature, rows, values in iter_feature_columns(block):
            yield (subset, feature), ValueHistogram.of(values, weights[rows])

    histograms = members.flatMap(build_value_histograms).reduceByKey(
        ValueHistogram.merge, members.getNumPartitions()
    )
    total_histograms = histograms.filter(
        lambda entry: entry[0][1] == _ALL_MEMBERS
    ).collect()
    totals = {
        subset: int(histogram.weights[0]) for (subset, _), histogram in total_histograms
    }
    if len(totals) < len(class_weights):
        raise TrainingDataError("a model is left without any member to learn from")
    points = histograms.map(
        lambda entry: (entry[0], entry[1].split_points(totals[entry[0][0]]))
    ).collectAsMap()
    no_points = np.empty(0)
    return [
        Binning([points.get((subset, feature), no_points) for feature in range(width)])
        for subset in sorted(totals)
    ]


def _class_weights(training: TrainingSet, arm: int | None) -> np.ndarray:
    """Return the churner and stayer weights, scaled to the largest integers whose sums stay exact."""
    sizes = training.sizes
    weights = np.array([sizes.stayers(arm), sizes.churners(arm)])
    bits = min(WEIGHT_BITS, 62 - sizes.members(arm).bit_length())
    return np.ceil(weights / weights.max() * 2**bits).astype(np.int64)


def _task_count(spark: SparkSession, margins: int) -> int:
    """Choose the number of tasks, preferring full waves because each pass waits for all of its tasks."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(margins / LEAST_MARGINS_PER_TASK),
        cores * math.ceil(margins / cores / MOST_MARGINS_PER_TASK),
    )


def _members(
    training: TrainingSet, subsets: Sequence[Subset], num_tasks: int
) -> DataFrame:
    """Repartition the training rows evenly and select a membership flag per subset, the label and the features."""
    ship_library(training.rows.sparkSession)
    df = (
        training.rows.filter(subsets[0].holds_member())
        if len(subsets) == 1
        else training.rows
    )
    # Add flags after the shuffle; before it, each would inline upstream expressions and exceed the JIT size limit.
    return df.repartition(num_tasks, "member_id").select(
        array(*(subset.holds_member().eqNullSafe(True) for subset in subsets)).alias(
            "subsets"
        ),
        (1 - col("churn")).cast("tinyint").alias("stayed"),
        *feature_arrays(df, training.features, MISSING_VALUE_SENTINEL),
    )


def _rebatch_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch into blocks of at most ``BLOCK_ROWS`` rows, flushing early once a block exceeds ``BLOCK_BYTES``."""
    buffer, num_rows, num_bytes = [], 0, 0
    for chunk in (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    ):
        if num_rows + len(chunk) > BLOCK_ROWS or num_bytes > BLOCK_BYTES:
            yield _concat_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
        buffer.append(chunk)
        num_rows = num_rows + len(chunk)
        num_bytes = num_bytes + chunk.nbytes
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    [block] = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return block


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"block": [pickle.dumps(block)]})
        for block in _rebatch_into_blocks(batches)
    )


def _split_by_subset(block: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    subset_mask = (
        block["subsets"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(block), -1)
    )
    for subset in np.flatnonzero(subset_mask.any(axis=0)).tolist():
        yield subset, block.drop_columns("subsets").filter(subset_mask[:, subset])
