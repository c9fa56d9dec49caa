"""Class-balanced gradient-boosted trees for predicting retention."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    ProbabilisticClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from staylift.functions.vectors import MISSING_VALUE_SENTINEL
from staylift.models.classifier import (
    Classifier,
    build_instances,
    get_missing_fill_value,
)
from staylift.models.training_set import TrainingSet
from staylift.models.trees.export import to_mllib_model
from staylift.models.trees.passes import Subset, fit_boosted_ensembles
from staylift.session import parallel_map


@dataclass(frozen=True, order=True)
class TreeSettings:
    """Boosting hyperparameters. Field order breaks ties in a search in favour of the most conservative values.

    MLlib does not regularise leaf values. Instead, ``min_leaf_share``, the minimum fraction of the
    training weight per leaf, prevents leaves from overfitting to a few members.
    """

    learning_rate: float = 0.15
    max_depth: int = 2
    n_trees: int = 20
    min_leaf_share: float = 0.02

    def require_valid(self) -> None:
        """Raise ``ValueError`` if any hyperparameter is out of range."""
        has_valid_size = 0 <= self.max_depth <= 30 and self.n_trees >= 1
        if not (
            has_valid_size
            and 0 < self.learning_rate <= 1
            and 0 <= self.min_leaf_share < 0.5
        ):
            raise ValueError(
                f"{self} needs a tree, a depth up to 30, a rate in (0, 1] and a leaf share in [0, 0.5)"
            )

    def estimator(self, seed: int) -> GBTClassifier:
        """Build an MLlib ``GBTClassifier`` (log loss) with these hyperparameters."""
        return GBTClassifier(
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxIter=self.n_trees,
            minWeightFractionPerNode=self.min_leaf_share,
            seed=seed,
        )


# Any probabilistic MLlib classifier that supports sample weights can replace the boosted trees.
ModelSpec = TreeSettings | ProbabilisticClassifier


def build_tree_grid(
    max_depth: Sequence[int] = (2, 3, 4),
    learning_rate: Sequence[float] = (0.01, 0.05, 0.1),
    n_trees: Sequence[int] = (50, 100, 150),
    min_leaf_share: Sequence[float] = (TreeSettings.min_leaf_share,),
) -> tuple[TreeSettings, ...]:
    """Build a hyperparameter grid from all combinations of the given values."""
    return tuple(
        TreeSettings(*values)
        for values in product(learning_rate, max_depth, n_trees, min_leaf_share)
    )


DEFAULT_GRID = build_tree_grid()
# Grid for quick runs: compares only two depths, at a small fraction of the default grid's cost.
ROUTINE_GRID = (TreeSettings(max_depth=2), TreeSettings(max_depth=3))


def build_retention_instances(
    training: TrainingSet,
    arm: int | None,
    where: Column | None = None,
    unknown: float = MISSING_VALUE_SENTINEL,
) -> DataFrame:
    """Build instances labelled 1 for retention. Class weights come from the whole arm, regardless of ``where``."""
    return build_instances(
        training,
        arm,
        1 - col("churn"),
        training.sizes.balancing_weight(arm),
        where,
        unknown,
    )


def fit_retention_model(
    training: TrainingSet,
    arm: int | None = None,
    settings: ModelSpec = TreeSettings(),
    where: Column | None = None,
) -> Classifier:
    """Fit a retention model on one arm, or on both if ``arm`` is None."""
    return fit_retention_models(training, [(Subset(arm, where), settings)])[0]


def fit_retention_models(
    training: TrainingSet, fit_specs: Sequence[tuple[Subset, ModelSpec]]
) -> list[Classifier]:
    """Fit one retention model per subset. All ``TreeSettings`` models share their passes over the training data."""
    spark = training.rows.sparkSession
    training.sizes.require_both_classes(*(subset.arm for subset, _ in fit_specs))
    tree_specs = {
        i: (subset, [spec])
        for i, (subset, spec) in enumerate(fit_specs)
        if isinstance(spec, TreeSettings)
    }
    ensembles = (
        dict(
            zip(tree_specs, fit_boosted_ensembles(training, list(tree_specs.values())))
        )
        if tree_specs
        else {}
    )

    def build_classifier(index: int) -> Classifier:
        if index in ensembles:
            return Classifier(
                training.features,
                to_mllib_model(spark, ensembles[index][0], training.seed),
            )
        subset, spec = fit_specs[index]
        estimator = spec.copy().setParams(
            featuresCol="_features", labelCol="label", weightCol="weight"
        )
        instances = build_retention_instances(
            training, subset.arm, subset.where, get_missing_fill_value(spec)
        )
        return Classifier(training.features, estimator.fit(instances))

    return parallel_map(spark, build_classifier, range(len(fit_specs)))


def truncate_ensemble(
    spark: SparkSession, fitted: Classifier, n_trees: int
) -> Classifier:
    """Return the model truncated to its first ``n_trees`` trees, without refitting."""
    model = fitted.model
    if n_trees >= model.getNumTrees:
        return fitted
    # Only the JVM class can be constructed from existing trees.
    trees = model._java_obj.trees()[:n_trees]
    weights = model._java_obj.treeWeights()[:n_trees]
    jvm_cls = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    return Classifier(
        fitted.features,
        GBTClassificationModel(
            jvm_cls(model.uid, trees, weights, model.numFeatures, 2)
        ),
    )
