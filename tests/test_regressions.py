"""Compare logistic and isotonic fits with independent solvers. The optima are unique, so results must match."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from staylift.errors import TrainingDataError
from staylift.models import logistic
from staylift.models.isotonic import Recalibration
from staylift.plans import scoring, training
from staylift.plans.common import features_sql, training_features
from staylift.sources.tables import read_table
from tests.support import collect_sorted_rows, run_sql

TOLERANCE = 1e-9


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_member_features(
    data_dir: str, roster_table: str = "churn_labels"
) -> pd.DataFrame:
    return run_sql(
        data_dir, f"{features_sql(roster_table)} ORDER BY member_id"
    ).to_pandas()


def build_design_matrix(members: pd.DataFrame) -> np.ndarray:
    log_counts = np.log1p(
        members[["total_sessions", "total_claims", "unique_diagnoses"]]
    )
    return np.column_stack([np.ones(len(members)), log_counts, members.risk_ratio])


def probabilities(members: pd.DataFrame, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-build_design_matrix(members) @ coefficients))


def solve_ridge(
    members: pd.DataFrame, target: pd.Series, weight: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit ridge logistic regression by bound optimisation, which is slow but needs no line search and cannot overshoot."""
    x = build_design_matrix(members)
    penalty = np.diag([0.0, 1, 1, 1, 1])
    coefficients = np.zeros(5)
    inv_hessian_bound = np.linalg.inv((x.T * weight) @ x / 4 + penalty)
    for _ in range(400):
        residual = weight * (1 / (1 + np.exp(-x @ coefficients)) - target.to_numpy())
        coefficients -= inv_hessian_bound @ (x.T @ residual + penalty @ coefficients)
    return coefficients


def test_propensity_scores_match_reference(spark, data_dir):
    members = load_member_features(data_dir)
    expected = probabilities(members, solve_ridge(members, members.outreach))
    actual = (
        training.propensity_scores(spark, data_dir).toPandas().sort_values("member_id")
    )
    np.testing.assert_allclose(actual.propensity, expected, rtol=TOLERANCE)
    np.testing.assert_allclose(
        actual.weight,
        1 / np.where(members.outreach == 1, expected, 1 - expected),
        rtol=TOLERANCE,
    )
    assert actual.propensity.sum() == pytest.approx(
        members.outreach.sum(), rel=TOLERANCE
    )


def test_logistic_t_learner_matches_reference(spark, data_dir, tmp_path):
    members = load_member_features(data_dir)
    holdout = load_member_features(data_dir, "test_churn_labels")
    actual = (
        training.logistic_t_learner(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("member_id")
    )
    saved_coefficients = (
        pd.read_parquet(tmp_path / "coefficients.parquet")
        .set_index(["outreach", "term"])
        .coefficient
    )
    for (treatment, arm), column in zip(
        members.groupby("outreach"), ("p_stay_control", "p_stay_treated")
    ):
        coefficients = solve_ridge(
            arm,
            1 - arm.churn,
            np.where(arm.churn == 1, 1, arm.churn.sum() / (1 - arm.churn).sum()),
        )
        np.testing.assert_allclose(
            actual[column], probabilities(holdout, coefficients), rtol=TOLERANCE
        )
        np.testing.assert_allclose(
            saved_coefficients[treatment][["intercept", *logistic.PREDICTORS]],
            coefficients,
            atol=TOLERANCE,
        )


def test_doubly_robust_rates_match_reference(spark, data_dir):
    members = load_member_features(data_dir)
    propensity = probabilities(members, solve_ridge(members, members.outreach))
    for (treatment, arm), actual in zip(
        members.groupby("outreach"),
        collect_sorted_rows(training.doubly_robust_effect(spark, data_dir)),
        strict=True,
    ):
        predicted_churn = probabilities(members, solve_ridge(arm, arm.churn))
        weight = (members.outreach == treatment) / (
            propensity if treatment else 1 - propensity
        )
        doubly_robust_rate = np.mean(
            predicted_churn + weight * (members.churn - predicted_churn)
        )
        expected = (
            treatment,
            len(arm),
            arm.churn.mean(),
            np.average(members.churn, weights=weight),
            predicted_churn.mean(),
            doubly_robust_rate,
        )
        assert actual == pytest.approx(expected, rel=TOLERANCE)


@pytest.mark.parametrize(
    "fit",
    [
        logistic.propensity_scores,
        logistic.fit_logistic_t_learner,
        logistic.doubly_robust_rates,
    ],
)
def test_logistic_fits_raise_on_empty_arm(spark, odd_dir, fit):
    with pytest.raises(TrainingDataError, match="treated arm"):
        fit(training_features(spark, odd_dir).where("outreach = 0"))


def isotonic_values(
    arm: pd.DataFrame, score_col: str, query_scores: pd.Series
) -> np.ndarray:
    """Fit isotonic regression with the max-min formula and evaluate it at `query_scores`.

    Each fitted value is the maximum, over start indices, of the minimum mean of an interval containing the point.
    """
    points = (1 - arm.churn).groupby(arm[score_col]).agg(["sum", "size"])
    fitted = np.full(len(points), -np.inf)
    for start in range(len(points)):
        means = (
            points["sum"].to_numpy()[start:].cumsum()
            / points["size"].to_numpy()[start:].cumsum()
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted[
        np.maximum(np.searchsorted(points.index, query_scores, side="right") - 1, 0)
    ]


def test_isotonic_recalibration_matches_reference(spark, data_dir, scattered, tmp_path):
    scored_df = read_table(spark, data_dir, "past_campaign")
    members = scored_df.toPandas().sort_values("member_id")
    result_df = scoring.isotonic_recalibration(spark, data_dir, str(tmp_path))
    actual = result_df.toPandas().sort_values("member_id")
    for (_, arm), arm_name in zip(members.groupby("outreach"), ("control", "treated")):
        expected = isotonic_values(
            arm, f"p_stay_{arm_name}", members[f"p_stay_{arm_name}"]
        )
        np.testing.assert_allclose(
            actual[f"calibrated_{arm_name}"], expected, atol=TOLERANCE
        )
    restored = Recalibration.from_steps(
        spark.read.parquet(str(tmp_path / "calibration_steps.parquet"))
    )
    assert collect_sorted_rows(
        restored.apply(scored_df).select(*result_df.columns)
    ) == collect_sorted_rows(result_df)


def test_recalibration_is_null_for_an_empty_arm(spark, odd_dir):
    retained_df = read_table(spark, odd_dir, "past_campaign").where(
        "outreach = 0 AND churn = 0"
    )
    calibrated_df = Recalibration.fit(retained_df).apply(retained_df)
    assert collect_sorted_rows(
        calibrated_df.select("calibrated_control", "calibrated_treated").distinct()
    ) == [(1.0, None)]
