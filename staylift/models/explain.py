"""Model explainability: global feature importance and per-member feature attributions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from staylift.functions.scores import observed_arm_stay_probability
from staylift.functions.vectors import MISSING_VALUE_SENTINEL, impute_missing
from staylift.models.t_learner import TLearner
from staylift.models.training_set import DEFAULT_SEED, TrainingSet
from staylift.operators.auc import exact_auc
from staylift.operators.lookup import lookup_join
from staylift.operators.ordering import running_totals, with_rank
from staylift.operators.reshape import unpivot_features, fill_missing_keys
from staylift.session import materialize

# Exact Shapley values require scoring every subset of the used features. Above this limit, permutations are sampled.
MAX_EXACT_FEATURES = 10
SAMPLED_ORDERS = 64


def permutation_importance(
    learner: TLearner, holdout: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the ROC-AUC drop and mean absolute uplift change when each feature is permuted across members.

    Members are sorted randomly and the feature's values are cyclically shifted by one row. This
    permutes the whole table with one sort and one join on a unique key.
    """
    features = learner.features
    scored = learner.score(holdout).select(
        "member_id",
        "outreach",
        "churn",
        *features,
        observed_arm_stay_probability().alias("base_stay"),
        col("uplift_score").alias("base_uplift"),
    )
    ranked = with_rank(scored, [xxhash64("member_id", lit(seed)), "member_id"])
    donors = ranked.select(
        (col("rank") % col("members") + 1).alias("rank"),
        struct(*features).alias("donor"),
    )
    variants = ranked.join(donors, "rank").withColumn(
        "feature", explode(lit(list(features)))
    )
    swaps = {
        name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
        for name in features
    }
    uplift_shift = F.abs(col("uplift_score") - col("base_uplift"))
    rescored = materialize(
        learner.score(variants.withColumns(swaps)).select(
            "feature",
            "churn",
            observed_arm_stay_probability().alias("stay"),
            uplift_shift.alias("shift"),
        )
    )

    is_retained = col("churn") == 0
    base_auc = lit(exact_auc(ranked, col("base_stay"), is_retained).first().auc).cast(
        "double"
    )
    permuted_aucs = exact_auc(rescored, col("stay"), is_retained, ["feature"])
    mean_shifts = rescored.groupBy("feature").agg(
        count("*").alias("members"), avg("shift").alias("uplift_shift")
    )
    return fill_missing_keys(
        mean_shifts.join(permuted_aucs, "feature"), "feature", features, ["members"]
    ).select(
        "feature",
        "members",
        base_auc.alias("base_auc"),
        col("auc").alias("shuffled_auc"),
        (base_auc - col("auc")).alias("auc_drop"),
        "uplift_shift",
    )


def compute_feature_medians(training: TrainingSet) -> dict[str, float]:
    """Compute the exact lower median of each training feature, defaulting to 0 if all its values are null."""
    values = unpivot_features(training.rows, training.features).filter(
        col("value").isNotNull()
    )
    counts = values.groupBy("feature", "value").agg(count("*").alias("n"))
    upper_half = running_totals(counts, ["value"], ["n"], ["feature"]).filter(
        2 * col("running_n") >= col("total_n")
    )
    medians = dict(upper_half.groupBy("feature").agg(F.min("value")).collect())
    return {name: medians.get(name, 0.0) for name in training.features}


def uplift_contributions(
    learner: TLearner, members: DataFrame, baseline: Mapping[str, float]
) -> DataFrame:
    """Add a ``contributions`` struct with the Shapley values of each member's uplift.

    Features outside a coalition take their ``baseline`` value, so a member's contributions always sum
    to their uplift minus ``typical_uplift``. Values are exact if the models use at most
    ``MAX_EXACT_FEATURES`` features, and otherwise averaged over a fixed sample of feature permutations.

    Members are deduplicated by their feature values, binned at the trees' split thresholds, so each
    distinct pattern is explained once. Features that no tree uses contribute 0 and add no cost.
    """
    binned = _quantize_features(learner)
    binned_df = materialize(
        members.withColumn(
            "_pattern", struct(*(binned[name].alias(name) for name in binned))
        )
    )
    masks, weights = _build_shapley_coalitions(len(binned))

    def lookup_by_subset(values: np.ndarray) -> Column:
        """Index ``values`` by ``_subset``. One constant-folded string is far cheaper to send than many literals."""
        return split(lit(",".join(map(str, values.astype(float)))), ",").cast(
            "array<double>"
        )[col("_subset")]

    inputs = {name: lit(baseline[name]) for name in learner.features}
    contributions = {name: lit(0.0) for name in learner.features}
    for name, mask, weight in zip(binned, masks.T, weights.T):
        inputs[name] = when(
            lookup_by_subset(mask) == 1, col("_pattern")[name]
        ).otherwise(baseline[name])
        contributions[name] = F.sum(lookup_by_subset(weight) * col("uplift_score"))

    # Scoring is compute-heavy relative to the data size, so fix the partition count instead of deriving it from size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patterns = (
        binned_df.select("_pattern").distinct().repartition(num_partitions, "_pattern")
    )
    subsets = patterns.withColumn(
        "_subset", explode(sequence(lit(0), lit(len(weights) - 1)))
    )
    attributions = (
        learner.score(subsets.withColumns(inputs))
        .groupBy("_pattern")
        .agg(
            struct(*(expr.alias(name) for name, expr in contributions.items())).alias(
                "contributions"
            ),
            F.max(when(col("_subset") == 0, col("uplift_score"))).alias(
                "typical_uplift"
            ),
        )
    )
    return lookup_join(binned_df, attributions, ["_pattern"]).drop("_pattern")


def top_reasons(
    learner: TLearner,
    members: DataFrame,
    baseline: Mapping[str, float],
    reasons: int = 3,
) -> DataFrame:
    """Return each member's top ``reasons`` features by uplift contribution, one row per member and feature."""
    candidates = [
        struct(
            col("contributions")[name].alias("contribution"),
            lit(name).alias("feature"),
            col(name).cast("double").alias("feature_value"),
            lit(baseline[name]).alias("typical_value"),
        )
        for name in learner.features
    ]
    top_contributions = F.slice(sort_array(array(*candidates), asc=False), 1, reasons)
    passthrough_cols = [
        name for name in members.columns if name not in learner.features
    ]
    return (
        uplift_contributions(learner, members, baseline)
        .select(
            *passthrough_cols,
            "typical_uplift",
            posexplode(top_contributions).alias("place", "reason"),
        )
        .select(
            *passthrough_cols,
            "typical_uplift",
            (col("place") + 1).alias("reason_rank"),
            *(
                f"reason.{name}"
                for name in (
                    "feature",
                    "feature_value",
                    "typical_value",
                    "contribution",
                )
            ),
        )
    )


def _quantize_features(learner: TLearner) -> dict[str, Column]:
    """Return the used features. For trees, round values up to the next split threshold, which preserves scores."""
    dumps = [
        getattr(getattr(arm, "model", None), "toDebugString", None)
        for arm in (learner.control, learner.treated)
    ]
    if None in dumps:
        return {name: col(name).cast("double") for name in learner.features}
    thresholds: dict[str, set[float]] = {}
    for index, threshold in sorted(
        re.findall(r"feature (\d+) <= ([^)]+)", "".join(dumps))
    ):
        thresholds.setdefault(learner.features[int(index)], {np.inf}).add(
            float(threshold)
        )

    def round_up_to_threshold(name: str) -> Column:
        value = impute_missing(name, MISSING_VALUE_SENTINEL)
        return array_min(
            F.filter(
                lit(sorted(thresholds[name])), lambda threshold: value <= threshold
            )
        )

    return {name: round_up_to_threshold(name) for name in thresholds} or {
        learner.features[0]: lit(0.0)
    }


def _build_shapley_coalitions(features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return inclusion masks and Shapley weights, both shaped (coalitions, features), empty coalition first."""
    if features <= MAX_EXACT_FEATURES:
        masks = np.arange(2**features)[:, None] >> np.arange(features) & 1
        denominators = np.array(
            [features * comb(features - 1, size) for size in range(features)]
        )
        return (
            masks,
            (2 * masks - 1) / denominators[masks.sum(axis=1, keepdims=True) - masks],
        )
    # Antithetic sampling: adding each permutation's reverse gives exact values if interactions are at most pairwise.
    positions = (
        np.random.default_rng(DEFAULT_SEED)
        .random((SAMPLED_ORDERS // 2, 1, features))
        .argsort()
    )
    offsets = np.arange(features + 1)[:, None] - np.concatenate(
        [positions, features - 1 - positions]
    )
    weights = ((offsets == 1).astype(float) - (offsets == 0)) / SAMPLED_ORDERS
    return (offsets > 0).reshape(-1, features), weights.reshape(-1, features)
