"""Tests that compare sketch and bootstrap estimates with exact results."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from staylift.analysis.engagement import (
    find_heavy_hitter_members,
    estimate_reach_between,
)
from staylift.evaluation.approximate import auc_from_sketches, score_sketches
from staylift.plans import analysis, scoring, targeting
from staylift.plans.common import RANKED_SQL, SCORED_SQL, auc_sql, feature_values_sql
from staylift.sources.schemas import LOGS
from staylift.sources.tables import Logs
from tests.support import observed_lift, collect_sorted_rows, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def ranking(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, f"{RANKED_SQL} ORDER BY rank").to_pandas()


def is_within_rank_error(
    value: float, sorted_values: np.ndarray, fraction: float, relative_error: float
) -> bool:
    ranks = np.flatnonzero(sorted_values == value) + 1
    return (
        np.abs(ranks - fraction * len(sorted_values))
        <= relative_error * len(sorted_values) + 1
    ).any()


def test_approx_outreach_list_selects_members_at_or_above_threshold(
    spark, data_dir, tmp_path
):
    members = ranking(data_dir)
    targeted = targeting.approx_outreach_list(spark, data_dir, str(tmp_path)).toPandas()
    threshold = pd.read_parquet(tmp_path / "threshold.parquet").min_uplift.item()
    assert is_within_rank_error(threshold, members.uplift_score, 0.4, 0.001)
    assert sorted(targeted.member_id) == sorted(
        members.member_id[members.uplift_score >= threshold]
    )


def test_approx_net_saved_curve_is_exact_at_each_threshold(spark, data_dir):
    members = ranking(data_dir)
    curve = collect_sorted_rows(targeting.approx_net_saved_curve(spark, data_dir))
    thresholds = [row[1] for row in curve]
    assert len(curve) == 20 and thresholds == sorted(thresholds, reverse=True)
    assert thresholds[-1] == members.uplift_score.min()
    for percent, threshold, n_treated, n_control, net_saved in curve:
        targeted = members[members.uplift_score >= threshold]
        assert is_within_rank_error(
            threshold, members.uplift_score, percent / 100, 0.001
        )
        assert (n_treated, n_control) == (
            targeted.outreach.sum(),
            (1 - targeted.outreach).sum(),
        )
        assert net_saved == (
            pytest.approx(observed_lift(targeted) * len(targeted))
            if min(n_treated, n_control) > 20
            else None
        )


def test_approx_auc_is_within_tolerance_per_cohort(spark, data_dir):
    year_expr = "coalesce(year(signup_date)::VARCHAR, 'unknown')"
    cohorts_sql = (
        f"SELECT *, unnest(['all', {year_expr}]) AS cohort FROM ({SCORED_SQL})"
    )
    exact = collect_sorted_rows(
        run_sql(data_dir, auc_sql(cohorts_sql, "p_churn", "cohort"))
    )
    assert collect_sorted_rows(scoring.approx_roc_auc(spark, data_dir)) == [
        (*row, pytest.approx(auc, abs=0.002)) for *row, auc in exact
    ]


def test_approx_title_reach_is_within_tolerance(spark, data_dir, tmp_path):
    visits_sql = """
    SELECT *, date_trunc('week', event_time)::DATE::VARCHAR AS week FROM web_visits
    WHERE member_id IS NOT NULL AND title IS NOT NULL AND event_time IS NOT NULL"""

    def assert_reach_close(estimates, query: str) -> None:
        actual, exact = (
            pd.DataFrame(collect_sorted_rows(result), columns=estimates.columns)
            for result in (estimates, run_sql(data_dir, query))
        )
        pd.testing.assert_frame_equal(
            actual.drop(columns="members"), exact.drop(columns="members")
        )
        assert (
            (actual.members - exact.members).abs()
            <= np.maximum(0.05 * exact.members, 2)
        ).all()

    count_exprs = "count(*), count(DISTINCT member_id)"
    assert_reach_close(
        analysis.approx_title_reach(spark, data_dir, str(tmp_path)),
        f"SELECT title, coalesce(week, 'all'), {count_exprs} FROM ({visits_sql}) GROUP BY title, ROLLUP (week)",
    )
    assert_reach_close(
        estimate_reach_between(
            spark.read.parquet(str(tmp_path / "reach_sketches.parquet")),
            date(2025, 6, 2),
            date(2025, 6, 16),
        ),
        f"SELECT title, {count_exprs} FROM ({visits_sql}) WHERE week BETWEEN '2025-06-02' AND '2025-06-16' GROUP BY title",
    )


def test_approx_feature_quantiles_are_within_rank_error(spark, data_dir):
    values = (
        run_sql(data_dir, feature_values_sql())
        .to_pandas()
        .dropna()
        .groupby(["outreach", "feature"])
        .value
    )
    actual = collect_sorted_rows(analysis.approx_feature_quantiles(spark, data_dir))
    assert len(actual) == 2 * 7 * 7
    for arm, feature, percent, member_count, quantile in actual:
        sorted_values = np.sort(values.get_group((arm, feature)))
        assert member_count == len(sorted_values) and is_within_rank_error(
            quantile, sorted_values, percent / 100, 0.005
        )


def assert_heavy_hitters(actual: pd.DataFrame, ids: pd.Series) -> None:
    exact = ids.value_counts()
    assert (
        set(exact.index[exact > 0.001 * len(ids)])
        <= set(actual.member_id)
        <= set(exact.index[exact >= 0.0005 * len(ids)])
    )
    assert (actual.log_rows == len(ids)).all()
    assert (
        np.abs(actual.estimated_rows.to_numpy() - exact[actual.member_id].to_numpy())
        <= 0.0005 * len(ids)
    ).all()


def test_finds_heavy_hitters_in_each_log(spark, data_dir):
    actual = analysis.approx_heavy_members(spark, data_dir).toPandas()
    for log in LOGS:
        ids = (
            run_sql(
                data_dir, f"SELECT member_id FROM {log} WHERE member_id IS NOT NULL"
            )
            .to_pandas()
            .member_id
        )
        assert_heavy_hitters(actual[actual.log_name == log], ids)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    member_id_expr = "CASE WHEN id % 990 = 0 THEN -1 WHEN id % 2010 = 1 THEN -2 WHEN id % 3 = 2 THEN -3 ELSE id END"
    log_df = spark.range(900_000, numPartitions=9).selectExpr(
        f"{member_id_expr} AS member_id"
    )
    actual = find_heavy_hitter_members(
        Logs(log_df, log_df.limit(0), log_df.limit(0))
    ).toPandas()
    assert sorted(actual.member_id) == [-3, -1]
    assert_heavy_hitters(actual, log_df.toArrow().to_pandas().member_id)


def test_bootstrap_lift_intervals_match_normal_approximation(spark, sample_dir):
    members = ranking(sample_dir)
    actual = collect_sorted_rows(targeting.bootstrap_lift_intervals(spark, sample_dir))
    assert actual == collect_sorted_rows(
        targeting.bootstrap_lift_intervals(spark, sample_dir)
    )
    assert [row[:2] for row in actual] == [
        (percent, int(len(members) * (percent / 100))) for percent in range(10, 101, 10)
    ]
    for _, n, lift, lower, upper in actual:
        arms = members[:n].groupby("outreach").churn
        std_error = np.sqrt((arms.var(ddof=0) / arms.size()).sum())
        assert lift == pytest.approx(observed_lift(members[:n]))
        assert (lower, upper) == pytest.approx(
            (lift - 1.96 * std_error, lift + 1.96 * std_error), abs=std_error / 4
        )


def test_aggregated_bootstrap_matches_member_level_bootstrap(spark, sample_dir):
    members = ranking(sample_dir)
    actual = targeting.bootstrap_cutoff_stability(spark, sample_dir).toPandas()
    weights = np.random.default_rng(0).poisson(1, (1500, len(members)))

    def compute_churn_rates(arm: int) -> np.ndarray:
        arm_weights = weights * (members.outreach == arm).to_numpy()
        churn_weights = arm_weights * members.churn.to_numpy()
        return (
            churn_weights.cumsum(axis=1)[:, actual.n - 1]
            / arm_weights.cumsum(axis=1)[:, actual.n - 1]
        )

    best_cutoffs = (
        (compute_churn_rates(0) - compute_churn_rates(1)) * actual.n.to_numpy()
    ).argmax(axis=1)
    assert actual.win_share.sum() == pytest.approx(1)
    np.testing.assert_allclose(
        actual.win_share,
        np.bincount(best_cutoffs, minlength=20) / len(best_cutoffs),
        atol=0.06,
    )


def test_estimates_handle_empty_input(spark, empty_dir):
    empty_result_jobs = (
        targeting.approx_outreach_list,
        scoring.approx_roc_auc,
        scoring.isotonic_recalibration,
        analysis.approx_title_reach,
        analysis.approx_feature_quantiles,
        analysis.approx_heavy_members,
    )
    for job in empty_result_jobs:
        assert collect_sorted_rows(job(spark, empty_dir)) == []
    assert {
        row[1:]
        for row in collect_sorted_rows(
            targeting.approx_net_saved_curve(spark, empty_dir)
        )
    } == {(None, 0, 0, None)}
    assert {
        row[1:]
        for row in collect_sorted_rows(
            targeting.bootstrap_lift_intervals(spark, empty_dir)
        )
    } == {(0, None, None, None)}
    assert collect_sorted_rows(
        targeting.bootstrap_cutoff_stability(spark, empty_dir).where("win_share > 0")
    ) == [(40, 0, 1.0)]
