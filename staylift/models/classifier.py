"""Wrapper for a fitted MLlib classifier and its feature columns."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from staylift.functions.vectors import (
    MISSING_VALUE_SENTINEL,
    feature_vector,
    feature_width,
)
from staylift.models.training_set import TrainingSet
from staylift.session import materialize
from staylift.sources.schemas import require_columns

# MLlib bins even sparse vectors densely, so per-task memory and compute scale with rows times features.
BYTES_PER_FIT_TASK = 16_800_000
BYTES_PER_ROW, BYTES_PER_VALUE = 140, 4


def get_missing_fill_value(learner: Params) -> float:
    """Return the value used to impute missing features for an estimator or model.

    Tree models get a sentinel below all other values, so a single split separates missing from 0.
    Other models get 0, because the sentinel would distort them.
    """
    return MISSING_VALUE_SENTINEL if learner.hasParam("maxDepth") else 0.0


def rows_per_fit_task(vector_size: int) -> int:
    return max(1, BYTES_PER_FIT_TASK // (BYTES_PER_ROW + BYTES_PER_VALUE * vector_size))


@dataclass(frozen=True)
class Classifier:
    """Scores any DataFrame that contains the ``features`` columns."""

    features: tuple[str, ...]
    model: ProbabilisticClassificationModel

    def __post_init__(self) -> None:
        self.model.setFeaturesCol("_features").setProbabilityCol("_probability")
        self.model.setRawPredictionCol("").setPredictionCol("")

    def predict(self, df: DataFrame, out_col: str) -> DataFrame:
        """Add the positive-class probability as ``out_col``. Requires no shuffle and supports streaming DataFrames."""
        require_columns(df.columns, self.features, "the table to score")
        features = feature_vector(df, self.features, get_missing_fill_value(self.model))
        scored = self.model.transform(df.withColumn("_features", features))
        return scored.withColumn(out_col, vector_to_array(col("_probability"))[1]).drop(
            "_features", "_probability"
        )


def build_instances(
    training: TrainingSet,
    arm: int | None,
    label: Column,
    weight: Column,
    where: Column | None = None,
    fill_value: float = 0.0,
) -> DataFrame:
    """Build ``_features``, ``label`` and ``weight`` for an arm's members, optionally filtered by ``where``.

    Training scans the data hundreds of times, so it is materialized in balanced partitions with the
    lineage truncated, to avoid serializing the query plan on every pass. Partitioning and row order
    depend only on the data, which makes MLlib's seeded split selection reproducible on any cluster.
    """
    df = training.arm(arm) if where is None else training.arm(arm).filter(where)
    num_partitions = math.ceil(
        training.sizes.members(arm)
        / rows_per_fit_task(feature_width(df, training.features))
    )
    return materialize(
        df.repartition(num_partitions, "member_id")
        .sortWithinPartitions("member_id")
        .select(
            feature_vector(df, training.features, fill_value).alias("_features"),
            label.cast("double").alias("label"),
            weight.alias("weight"),
        )
    )
