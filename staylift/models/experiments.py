"""Model design experiments: S-learner versus T-learner, and feature set comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from staylift.evaluation.targeting import topk_lift
from staylift.features.table import FEATURES
from staylift.functions.arms import ARM_NAMES
from staylift.functions.scores import (
    STAY_PROBABILITIES,
    observed_arm_stay_probability,
    uplift,
)
from staylift.models.boosting import TreeSettings, fit_retention_model
from staylift.models.t_learner import fit_t_learner
from staylift.models.training_set import TrainingSet
from staylift.operators.auc import exact_auc
from staylift.operators.lookup import lookup_join
from staylift.operators.reshape import union_all
from staylift.session import parallel_map, materialize

FEATURE_SETS = {
    "standard": FEATURES,
    "ratios": ("claims_per_day", "sessions_per_day", "risk_ratio"),
    "with_totals": (*FEATURES, "tenure_days", "total_web_visits"),
}


def s_learner_scores(
    training: TrainingSet, members: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a single model with outreach as a feature, and score ``members`` under both control and treatment."""
    with_treatment = replace(
        training, rows=training.rows.withColumn("_contacted", col("outreach"))
    )
    model = fit_retention_model(
        with_treatment.using([*training.features, "_contacted"]), settings=settings
    )
    for arm, name in ARM_NAMES.items():
        members = model.predict(
            members.withColumn("_contacted", lit(arm)), f"p_stay_{name}"
        )
    return members.drop("_contacted").withColumn("uplift_score", uplift())


def compare_feature_sets(
    training: TrainingSet,
    holdout: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score the holdout with one T-learner per feature set, and add each set's ROC-AUC as ``set_auc``."""

    def score_feature_set(name: str) -> DataFrame:
        scored = fit_t_learner(training.using(feature_sets[name]), settings).score(
            holdout
        )
        return scored.select(
            lit(name).alias("feature_set"),
            "member_id",
            "outreach",
            "churn",
            *STAY_PROBABILITIES,
        )

    scores = materialize(
        union_all(parallel_map(holdout.sparkSession, score_feature_set, feature_sets))
    )
    aucs = exact_auc(
        scores, observed_arm_stay_probability(), col("churn") == 0, ["feature_set"]
    )
    return lookup_join(
        scores, aucs.select("feature_set", col("auc").alias("set_auc")), ["feature_set"]
    )


def lift_by_feature_set(
    scores: DataFrame, set_names: Sequence[str] = tuple(FEATURE_SETS)
) -> DataFrame:
    """Compute top-k lift at each cutoff, pivoted to one column per feature set."""
    lifts = topk_lift(scores.withColumn("uplift_score", uplift()), by=["feature_set"])
    return (
        lifts.groupBy("percent", "n")
        .pivot("feature_set", list(set_names))
        .agg(F.max("lift"))
    )
