"""Model quality tests on held-out members, for jobs whose scores cannot be reproduced in SQL."""

from __future__ import annotations

import inspect

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from staylift.features.table import FEATURES
from staylift.models import elimination
from staylift.models.boosting import ROUTINE_GRID, TreeSettings
from staylift.models.shelf import PolicyRegistry
from staylift.plans import steps, streams, training
from tests.support import (
    sort_by_uplift,
    lift_gap,
    observed_lift,
    observed_arm_auc,
    pairwise_auc,
    run_sql,
)


def join_holdout_labels(scores, data_dir: str) -> pd.DataFrame:
    """Join scores to the holdout labels, asserting exactly one valid row per member."""
    roster = pd.read_parquet(f"{data_dir}/test_churn_labels.parquet")
    predictions = scores.drop("churn", "outreach").toPandas()
    assert sorted(predictions.member_id) == sorted(roster.member_id)
    assert predictions.filter(like="p_stay").stack().between(
        0, 1
    ).all() and predictions.notna().all(axis=None)
    return roster.merge(predictions, on="member_id")


@pytest.mark.parametrize(
    "job",
    [
        training.s_learner_uplift,
        streams.stream_score_members,
        steps.score_counterfactuals,
    ],
)
def test_scores_predict_retention(spark, sample_dir, job):
    assert (
        observed_arm_auc(join_holdout_labels(job(spark, sample_dir), sample_dir))
        >= 0.65
    )


def test_weighted_classifier_scores_are_centred_between_classes(spark, sample_dir):
    scored = join_holdout_labels(
        training.weighted_classifier(spark, sample_dir), sample_dir
    )
    assert pairwise_auc(scored.p_stay, scored.churn == 0) >= 0.65
    assert 0.45 < scored.groupby("churn").p_stay.mean().mean() < 0.55


def test_holdout_reports_match_returned_scores(spark, large_dir, tmp_path):
    scored = join_holdout_labels(
        training.evaluate_holdout(spark, large_dir, str(tmp_path)), large_dir
    )
    auc = pairwise_auc(scored.prob_churn_actual, scored.churn)
    ranked = sort_by_uplift(scored)
    assert auc >= 0.7 and lift_gap(scored) >= 0.12

    def read_report(name: str) -> pd.DataFrame:
        return pd.read_parquet(tmp_path / f"{name}.parquet")

    assert read_report("baseline_comparison").set_index("metric").model[
        "roc_auc"
    ] == pytest.approx(auc)
    assert (
        read_report("classification_report").set_index("label").f1_score["accuracy"]
        == (scored.predicted_churn == scored.churn).mean()
    )
    assert list(read_report("top_persuadables").member_id) == list(
        ranked.member_id[:15]
    )
    assert list(read_report("sleeping_dogs").member_id) == list(ranked.member_id[-15:])
    assert list(read_report("topk_lift").lift) == pytest.approx(
        [observed_lift(ranked[:n]) for n in read_report("topk_lift").n]
    )


def test_out_of_fold_uplift_identifies_responsive_members(spark, large_dir):
    scored = training.oof_uplift(spark, large_dir).toPandas()
    assert observed_arm_auc(scored) >= 0.7 and lift_gap(scored) >= 0.12


def test_saved_policy_contacts_top_ranked_fraction(spark, sample_dir):
    ranked = sort_by_uplift(
        join_holdout_labels(
            training.score_with_saved_policy(spark, sample_dir), sample_dir
        )
    )
    assert observed_arm_auc(ranked) >= 0.65
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    assert list(ranked.index[ranked.contact]) == list(range(int(len(ranked) * 0.65)))


def test_sparse_count_features_predict_retention(spark, large_dir):
    scored = join_holdout_labels(
        training.sparse_count_uplift(spark, large_dir), large_dir
    )
    known_terms_sql = """
    WITH terms AS (SELECT member_id, 't' || title AS term FROM web_visits
                   UNION SELECT member_id, 'c' || icd_code FROM claims)
    SELECT member_id FROM terms WHERE term IN (SELECT term FROM terms JOIN churn_labels USING (member_id))"""
    active_feature_counts = (
        run_sql(large_dir, known_terms_sql).to_pandas().member_id.value_counts()
    )
    assert list(scored.active_features) == list(
        active_feature_counts.reindex(scored.member_id, fill_value=0)
    )
    assert observed_arm_auc(scored) >= 0.62


def test_comparison_metrics_are_computed_per_feature_set(spark, sample_dir, tmp_path):
    scores = training.feature_set_comparison(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    lifts = pd.read_parquet(tmp_path / "lift_by_feature_set.parquet")
    assert len(lifts) == 14 and set(scores.feature_set) == {
        "standard",
        "ratios",
        "with_totals",
    }
    scores["uplift_score"] = scores.p_stay_treated - scores.p_stay_control
    for name, scored in scores.groupby("feature_set"):
        assert (
            np.allclose(scored.set_auc, observed_arm_auc(scored))
            and observed_arm_auc(scored) >= 0.65
        )
        assert list(lifts[name]) == pytest.approx(
            [observed_lift(sort_by_uplift(scored)[:n]) for n in lifts.n]
        )


def test_risk_ratio_has_high_feature_importance(spark, sample_dir):
    report = (
        training.permutation_importance(spark, sample_dir)
        .toPandas()
        .set_index("feature")
    )
    assert (
        sorted(report.index) == sorted(FEATURES)
        and report.auc_drop["risk_ratio"] >= 0.02
    )
    importances = (
        steps.fit_t_learner(spark, sample_dir)
        .toPandas()
        .pivot(index="feature", columns="outreach", values="importance")
    )
    assert (
        np.allclose(importances.sum(), 1)
        and (importances.loc["risk_ratio"] > 0.1).all()
    )


def test_explanations_list_three_features_per_targeted_member(spark, small_dir):
    explanations = training.uplift_explanations(spark, small_dir).toPandas()
    targeted = (
        training.score_with_saved_policy(spark, small_dir).where("contact").toPandas()
    )
    assert explanations.groupby(
        ["member_id", "rank"]
    ).feature.nunique().to_dict() == dict.fromkeys(
        zip(targeted.member_id, targeted["rank"]), 3
    )


def test_backward_elimination_selects_features_for_default_model(
    spark, sample_dir, monkeypatch
):
    """Use a stub scorer that ranks by risk_ratio and inverts the ranking while total_claims is a feature."""
    scorer_calls = set()

    def stub_scorer(members, settings, folds):
        scorer_calls.add((settings, folds))
        sign = -1 if "total_claims" in members.features else 1
        return members.rows.withColumn("uplift_score", sign * col("risk_ratio"))

    monkeypatch.setattr(elimination, "out_of_fold_scores", stub_scorer)
    [final_step] = (
        training.backward_feature_elimination(spark, sample_dir)
        .where("is_final")
        .collect()
    )
    assert scorer_calls == {(TreeSettings(), 5)}
    assert (
        final_step.features == [name for name in FEATURES if name != "total_claims"]
        and final_step.gain > 0
    )


def test_refreshed_policy_is_promoted_only_if_it_retains_more_members(
    spark, sample_dir, tmp_path
):
    versions = dict(
        list(
            training.refresh_policy(spark, sample_dir, str(tmp_path))
            .toPandas()
            .groupby("version")
        )
    )
    for scored in versions.values():
        targeted = sort_by_uplift(
            scored.assign(uplift_score=scored.p_stay_treated - scored.p_stay_control)
        )
        targeted = targeted[: int(len(scored) * 0.65)]
        assert (
            np.allclose(scored.saved, observed_lift(targeted) * len(targeted))
            and observed_arm_auc(scored) >= 0.65
        )
    best_version = 2 if versions[2].saved.max() > versions[1].saved.max() else 1
    assert [
        version for version, scored in versions.items() if scored.is_live.any()
    ] == [best_version]
    assert (
        PolicyRegistry(spark, str(tmp_path / "policies")).live_version() == best_version
    )
    training_sizes = [set(scored.trained_on) for scored in versions.values()]
    assert (
        training_sizes[0]
        == {len(pd.read_parquet(f"{sample_dir}/churn_labels.parquet"))}
        != training_sizes[1]
    )
