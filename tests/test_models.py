"""Tests for model training, using synthetic members with a known treatment effect."""

from __future__ import annotations

import itertools
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, expr, isnull, sin

from staylift.errors import InputError, TrainingDataError
from staylift.models import explain
from staylift.models.boosting import (
    TreeSettings,
    truncate_ensemble,
    fit_retention_model,
)
from staylift.models.classifier import BYTES_PER_FIT_TASK, rows_per_fit_task
from staylift.models.elimination import eliminate_features
from staylift.models.explain import (
    permutation_importance,
    top_reasons,
    compute_feature_medians,
    uplift_contributions,
)
from staylift.models.t_learner import fit_t_learner, out_of_fold_scores
from staylift.models.training_set import (
    ColumnRoles,
    TrainingSet,
    fold,
    stratified_folds,
)
from staylift.session import create_local_df
from tests.support import sort_by_uplift, lift_gap, observed_lift, collect_sorted_rows

COLUMN_ROLES = ColumnRoles(("need", "noise", "constant"))
SMALL_TREE_SETTINGS = TreeSettings(n_trees=3)


@pytest.fixture(scope="module")
def members(spark):
    """Generate members where outreach lowers churn if need is high and raises it otherwise. 10% have null noise."""
    rng = np.random.default_rng(3)
    rows = []
    for member_id in range(2400):
        need = rng.random()
        treated = int(rng.random() < 0.45)
        p_churn = [[0.1, 0.35], [0.6, 0.15]][need > 0.5][treated]
        rows.append(
            (
                member_id,
                treated,
                int(rng.random() < p_churn),
                need,
                rng.random() if member_id % 10 else None,
                1,
            )
        )
    return create_local_df(
        spark,
        rows,
        "member_id bigint, outreach int, churn int, need double, noise double, constant int",
    )


@pytest.fixture(scope="module")
def training(members):
    return TrainingSet.of(members, COLUMN_ROLES).dealt()


@pytest.fixture(scope="module")
def learner(training):
    return fit_t_learner(training, replace(SMALL_TREE_SETTINGS, max_depth=3))


def test_folds_are_balanced_shuffled_and_deterministic(members, scattered):
    folds = stratified_folds(members).toPandas()
    for strata, fold_col, n_folds in (
        (["outreach"], "oof_fold", 5),
        (["outreach", "churn"], "tuning_fold", 3),
    ):
        for _, stratum in folds.groupby(strata):
            assert np.ptp(np.bincount(stratum[fold_col], minlength=n_folds)) <= 1
    for _, arm in folds.groupby("outreach"):
        assert (
            (arm.member_id < arm.member_id.median())
            .groupby(arm.oof_fold)
            .mean()
            .between(0.3, 0.7)
            .all()
        )
    assert collect_sorted_rows(
        stratified_folds(members.repartition(3))
    ) == collect_sorted_rows(stratified_folds(members))
    assert collect_sorted_rows(
        stratified_folds(members, seed=1)
    ) != collect_sorted_rows(stratified_folds(members))


def test_t_learner_recovers_known_treatment_effect(members, learner):
    scored = learner.score(members).toPandas()
    assert scored.uplift_score.notna().all()
    assert lift_gap(scored) > 0.55


def test_fit_is_independent_of_partitioning(members, learner, scattered):
    refitted = fit_t_learner(
        TrainingSet.of(members.repartition(7), COLUMN_ROLES),
        replace(SMALL_TREE_SETTINGS, max_depth=3),
    )
    assert collect_sorted_rows(refitted.score(members)) == collect_sorted_rows(
        learner.score(members)
    )


def test_truncated_ensemble_matches_model_with_fewer_trees(spark, members, training):
    truncated = truncate_ensemble(
        spark,
        fit_retention_model(training, 0, replace(SMALL_TREE_SETTINGS, n_trees=6)),
        3,
    )
    assert collect_sorted_rows(truncated.predict(members, "p")) == collect_sorted_rows(
        fit_retention_model(training, 0, SMALL_TREE_SETTINGS).predict(members, "p")
    )


def test_out_of_fold_scores_match_model_trained_on_other_folds(training):
    scores_df = out_of_fold_scores(training, SMALL_TREE_SETTINGS)
    assert scores_df.count() == scores_df.select("member_id").distinct().count() == 2400
    train_folds = replace(training, rows=training.rows.where(fold(5) != 2))
    expected_df = fit_t_learner(train_folds, SMALL_TREE_SETTINGS).score(
        training.rows.where(fold(5) == 2)
    )
    assert collect_sorted_rows(
        scores_df.where("fold = 2").select("member_id", "uplift_score")
    ) == collect_sorted_rows(expected_df.select("member_id", "uplift_score"))


@pytest.mark.parametrize(
    "kept, fit, complaint",
    [
        ("outreach = 0", fit_t_learner, "treated arm has 0 churner.* and 0 stayer"),
        (
            "outreach = 1 OR churn = 1",
            out_of_fold_scores,
            "control arm has .* and 0 stayer",
        ),
        ("churn = 0", fit_retention_model, "training set has 0 churner"),
    ],
)
def test_training_raises_when_a_class_is_missing(members, kept, fit, complaint):
    with pytest.raises(TrainingDataError, match=complaint):
        fit(TrainingSet.of(members.where(kept), COLUMN_ROLES))


def test_training_rejects_null_labels_and_labels_as_features(members):
    with pytest.raises(TrainingDataError, match="1 member.* other than 0 or 1"):
        TrainingSet.of(
            members.withColumn("churn", expr("if(member_id = 3, NULL, churn)")),
            COLUMN_ROLES,
        )
    with pytest.raises(TrainingDataError, match="churn cannot be used as a feature"):
        TrainingSet.of(members, ColumnRoles(["need", "churn"]))


def test_permutation_importance_is_high_only_for_informative_feature(members, learner):
    report = permutation_importance(learner, members).toPandas().set_index("feature")
    assert set(report.members) == {2400}
    assert report.auc_drop["need"] > 0.15 > report.auc_drop["noise"]
    assert report.auc_drop["constant"] == report.uplift_shift["constant"] == 0


def test_contributions_match_exact_shapley_values(spark, members, training, learner):
    medians = compute_feature_medians(training)
    members_pdf = members.toPandas()
    assert medians == {
        name: members_pdf[name].quantile(0.5, interpolation="lower")
        for name in COLUMN_ROLES.features
    }

    member = members_pdf.iloc[11]
    path_rows = [
        (
            path_id,
            step,
            order[step - 1],
            *(
                member[name] if name in order[:step] else medians[name]
                for name in COLUMN_ROLES.features
            ),
        )
        for path_id, order in enumerate(itertools.permutations(COLUMN_ROLES.features))
        for step in range(4)
    ]
    path_scores = learner.score(
        create_local_df(
            spark,
            path_rows,
            "path int, step int, added string, need double, noise double, constant double",
        )
    ).toPandas()
    shapley_values = (
        path_scores.groupby("path")
        .uplift_score.diff()
        .groupby(path_scores.added)
        .mean()
    )

    explained = (
        uplift_contributions(learner, learner.score(members), medians)
        .toPandas()
        .set_index("member_id")
    )
    contributions = pd.DataFrame(
        explained.contributions.tolist(), explained.index, COLUMN_ROLES.features
    )
    assert contributions.loc[11].to_dict() == pytest.approx(shapley_values.to_dict())
    assert np.allclose(
        contributions.sum(axis=1), explained.uplift_score - explained.typical_uplift
    )

    reasons = (
        top_reasons(learner, members, medians, reasons=2)
        .toPandas()
        .pivot(index="member_id", columns="reason_rank", values="contribution")
    )
    assert np.allclose(reasons, -np.sort(-contributions.sort_index())[:, :2])


def test_elimination_keeps_feature_that_drives_treatment_effect(training):
    trials = eliminate_features(training, SMALL_TREE_SETTINGS).toPandas()
    accepted = trials[trials.is_accepted]
    assert list(trials.index[trials.is_final]) == [accepted.index[-1]]
    assert "need" in accepted.features.iloc[-1]
    assert (accepted.saved.diff().dropna() > 0).all() and accepted.saved.iloc[
        -1
    ] == trials.saved.max()
    assert sorted(trials.dropped_feature[trials.step == 1]) == sorted(
        COLUMN_ROLES.features
    )

    ranked = sort_by_uplift(
        out_of_fold_scores(training, SMALL_TREE_SETTINGS, folds=5).toPandas()
    )
    sizes = [int(2400 * (percent / 100)) for percent in range(5, 101, 5)]
    assert trials.saved[0] == pytest.approx(
        max(observed_lift(ranked[:n]) * n for n in sizes)
    )


def test_elimination_drops_feature_that_masks_treatment_effect(spark):
    """A decision stump splits on the strongest churn predictor, so it misses the feature that drives uplift."""
    df = spark.range(1600).selectExpr(
        "id AS member_id",
        "id % 2 AS outreach",
        "id div 2 % 2 AS frail",
        "id div 4 % 2 AS need",
    )
    df = df.withColumn(
        "churn",
        expr("int(member_id div 8 % 10 < 1 + 6 * frail + if(need = outreach, 0, 2))"),
    )
    trials = eliminate_features(
        TrainingSet.of(df, ColumnRoles(["frail", "need"])),
        TreeSettings(max_depth=1, n_trees=1),
    )
    [final] = trials.where("is_final").collect()
    assert (final.dropped_feature, final.features, final.percent) == (
        "frail",
        ["need"],
        50,
    )
    assert final.saved == pytest.approx(0.2 * 800)


def test_trees_distinguish_null_from_zero(spark):
    df = spark.range(300).selectExpr(
        "id AS member_id", "id % 2 AS outreach", "nullif(id % 3, 2) AS rate"
    )
    df = df.withColumn("churn", isnull("rate").cast("int"))
    scored = (
        fit_t_learner(TrainingSet.of(df, ColumnRoles(["rate"])), SMALL_TREE_SETTINGS)
        .score(df)
        .toPandas()
    )
    for score_col in ("p_stay_control", "p_stay_treated"):
        assert list(scored[score_col] < 0.5) == list(scored.rate.isna())


@pytest.mark.parametrize(
    "third, complaint", [("4", "2 row.* member_id 4"), ("NULL", "member_id null")]
)
def test_training_rejects_duplicate_or_null_member_id(members, third, complaint):
    with pytest.raises(InputError, match=complaint):
        TrainingSet.of(
            members.withColumn(
                "member_id", expr(f"if(member_id = 3, {third}, member_id)")
            ),
            COLUMN_ROLES,
        )


def test_sampled_shapley_values_are_additive_for_many_features(
    spark, members, training, learner, monkeypatch
):
    def compute_contributions(model, df, baseline) -> pd.DataFrame:
        explained = (
            uplift_contributions(model, model.score(df), baseline)
            .toPandas()
            .set_index("member_id")
        )
        contributions = pd.DataFrame(
            explained.contributions.tolist(), explained.index
        ).sort_index()
        assert np.allclose(
            contributions.sum(axis=1)
            - explained.uplift_score
            + explained.typical_uplift,
            0,
        )
        return contributions

    features = [f"x{i}" for i in range(16)]
    wide_df = members.withColumns(
        {name: sin(col("need") * i) for i, name in enumerate(features)}
    )
    linear_model = fit_t_learner(
        TrainingSet.of(wide_df, ColumnRoles(features)), LogisticRegression(maxIter=3)
    )
    assert compute_contributions(
        linear_model, wide_df.where("member_id < 5"), dict.fromkeys(features, 0.0)
    ).shape == (5, 16)

    medians = compute_feature_medians(training)
    exact = compute_contributions(learner, members, medians)
    monkeypatch.setattr(explain, "MAX_EXACT_FEATURES", 0)
    assert np.allclose(compute_contributions(learner, members, medians), exact)


def test_fit_task_memory_is_bounded_for_any_feature_count():
    assert all(
        4 * width * rows_per_fit_task(width) <= BYTES_PER_FIT_TASK
        for width in (7, 1000, 100_000, 4_000_000)
    )
