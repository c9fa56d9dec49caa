"""The two-model approach to uplift (the T-learner of Künzel et al., 2019).

One retention model is trained on the control arm and one on the treated arm. Every member is scored
by both, and the difference is the uplift.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from staylift.functions.arms import ARM_NAMES
from staylift.functions.scores import STAY_PROBABILITIES, uplift
from staylift.models.boosting import ModelSpec, TreeSettings, fit_retention_models
from staylift.models.training_set import OOF_FOLDS, TrainingSet, fold
from staylift.models.trees.passes import Subset
from staylift.operators.reshape import union_all
from staylift.session import parallel_map, materialize

ArmModelSpec = ModelSpec | Mapping[int, ModelSpec]


class RetentionModel(Protocol):
    """Interface for models that add a retention probability column to a DataFrame."""

    features: tuple[str, ...]

    def predict(self, df: DataFrame, out_col: str) -> DataFrame: ...


@dataclass(frozen=True)
class TLearner:
    """Uplift model with one retention model per arm."""

    control: RetentionModel
    treated: RetentionModel

    @property
    def features(self) -> tuple[str, ...]:
        return self.control.features

    def score(self, members: DataFrame) -> DataFrame:
        """Add ``p_stay_control``, ``p_stay_treated`` and ``uplift_score``. Labels are not used."""
        scored = self.treated.predict(
            self.control.predict(members, "p_stay_control"), "p_stay_treated"
        )
        return scored.withColumn("uplift_score", uplift())


def fit_t_learner(
    training: TrainingSet,
    settings: ArmModelSpec = TreeSettings(),
    where: Column | None = None,
) -> TLearner:
    """Fit both arms' models in parallel, with shared or per-arm settings."""
    return _fit_learners(training, settings, [where])[0]


def out_of_fold_scores(
    training: TrainingSet,
    settings: ArmModelSpec = TreeSettings(),
    folds: int = OOF_FOLDS,
) -> DataFrame:
    """Score every training member with models fitted on the other folds.

    Class weights, settings and risk titles are still derived from the full training set, so this
    leakage makes estimates based on these scores somewhat optimistic.
    """
    training = training.dealt()
    learners = _fit_learners(
        training, settings, [fold(folds) != fold_index for fold_index in range(folds)]
    )

    def score_fold(fold_index: int) -> DataFrame:
        scored = learners[fold_index].score(
            training.rows.filter(fold(folds) == fold_index)
        )
        return scored.select(
            "member_id",
            "outreach",
            "churn",
            lit(fold_index).alias("fold"),
            *STAY_PROBABILITIES,
            "uplift_score",
        )

    return materialize(
        union_all(parallel_map(training.rows.sparkSession, score_fold, range(folds)))
    )


def _fit_learners(
    training: TrainingSet, settings: ArmModelSpec, filters: Sequence[Column | None]
) -> list[TLearner]:
    """Fit one T-learner per filter on the matching members."""
    specs_by_arm = (
        settings
        if isinstance(settings, Mapping)
        else dict.fromkeys(ARM_NAMES, settings)
    )
    fit_specs = [
        (Subset(arm, where), specs_by_arm[arm])
        for where in filters
        for arm in ARM_NAMES
    ]
    return [
        TLearner(*pair)
        for pair in batched(fit_retention_models(training, fit_specs), len(ARM_NAMES))
    ]
