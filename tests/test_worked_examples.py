"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest

from staylift.analysis.effects import matched_controls
from staylift.analysis.validation import validate_inputs
from staylift.evaluation.feed import compare_challenger_scores
from staylift.evaluation.qini import qini_coefficient
from staylift.evaluation.targeting import campaign_curve, policy_value, profit_curve
from staylift.features.titles import title_correlation
from staylift.functions.scores import uplift
from staylift.sources.tables import Logs, read_logs, read_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    create_input_df,
    utc,
)
from tests.test_targeting import create_campaign_df


@pytest.fixture
def four_members(spark):
    """Return scored members with positive uplift (1 and 2) and negative uplift (3 and 4).

    Their predicted churn risks under their observed treatment arms are 0.25, 0.75, 0.5 and 0.5.
    """
    rows = [
        (1, 0, 1, 0.0, 0.75),
        (2, 1, 0, 0.25, 0.75),
        (3, 1, 1, 0.75, 0.5),
        (4, 0, 0, 0.5, 0.0),
    ]
    members = create_input_df(
        spark, "past_campaign", [(member, None, *rest) for member, *rest in rows]
    )
    return members.withColumn("uplift_score", uplift())


def test_qini_coefficient(four_members):
    """Cumulative gains of 0, 1, 1 and 0 give an area of 1/2, with a random baseline of 0 and two treated members."""
    assert collect_sorted_rows(qini_coefficient(four_members)) == [(4, 0.25)]


def test_policy_value_for_each_targeting_policy(four_members):
    assert collect_sorted_rows(policy_value(four_members, 0.5)) == [
        ("everybody", 4, 0.5),
        ("nobody", 0, 0.5),
        ("positive_uplift", 2, 0.0),
        ("top_risk", 2, 0.0),
        ("top_uplift", 2, 0.0),
    ]
    assert collect_sorted_rows(policy_value(four_members, 0.75))[3:] == [
        ("top_risk", 3, None),
        ("top_uplift", 3, 1.5 / 4),
    ]


def test_challenger_comparison_uses_only_members_scored_by_both_models(
    spark, four_members
):
    old_ts = utc("2025-07-01")
    new_ts = utc("2025-07-02")
    rows = [
        (9, 1, old_ts, 0.0, 1.0),
        (1, 1, new_ts, 1.0, 0.25),
        (2, 2, new_ts, 0.75, 1.0),
        (3, 3, new_ts, 0.0, 0.0),
    ]
    deliveries = create_input_df(
        spark, "score_deliveries", [*rows, (4, 4, new_ts, 1.5, 0.5)]
    )
    expected = [("challenger", 3, 0.5, 1 / 3, 0), ("incumbent", 3, 1, 2 / 3, 2)]
    assert_same_rows(compare_challenger_scores(four_members, deliveries, 0.7), expected)


def test_optimal_campaign_size_per_cost_scenario(spark):
    """Contacting 60, 80 or 100 members prevents churn for half of them, the highest rate of any campaign size."""
    scenarios = [("cheap", 1.0, 10.0), ("even", 5.0, 10.0), ("unpriced", None, 10.0)]
    profits = profit_curve(
        campaign_curve(create_campaign_df(spark)),
        create_input_df(spark, "campaign_costs", scenarios),
    )
    assert collect_sorted_rows(profits.filter("is_best")) == [
        ("cheap", 1.0, 10.0, 50, 100, 50.0, 400.0, True)
    ]
    assert collect_sorted_rows(
        profits.filter("percent = 100").select("scenario", "profit")
    ) == [("cheap", -200), ("even", -1000)]


def test_matched_controls(spark):
    """Members 3 and 2 signed up two days before and after member 1. Member 4's signup is closer, but has a claim."""
    rows = [
        (1, 10, 0, 1),
        (2, 12, 1, 0),
        (3, 8, 0, 0),
        (4, 10, 0, 0),
        (5, 20, 1, 1),
        (6, 10, 0, 1),
    ]
    roster = [
        (member, date(2025, 1, day), churn, arm) for member, day, churn, arm in rows
    ] + [(7, None, 0, 1)]
    sessions = create_input_df(
        spark, "app_usage", [(6, "session", None), (1, None, None)]
    )
    claims = create_input_df(spark, "claims", [(4, "I10", None), (5, "E11.9", None)])
    assert collect_sorted_rows(
        matched_controls(
            create_input_df(spark, "churn_labels", roster), sessions, claims
        )
    ) == [
        (1, 2, 2, 1),
        (5, 4, 10, -1),
        (6, None, None, None),
        (7, None, None, None),
    ]


def test_all_27_validation_rules(spark):
    signup_date = date(2025, 6, 1)
    end_ts = utc("2025-07-15")
    late_date = date(2025, 7, 16)
    training = create_input_df(
        spark,
        "churn_labels",
        [(1, signup_date, 0, 0), (2, None, 0, 0), (3, late_date, 0, 0)],
    )
    holdout = create_input_df(spark, "churn_labels", [(3, signup_date, 0, 0)])
    sessions = [(1, "session", end_ts)] * 3 + [
        (1, "Session", utc("2025-07-15 00:00:01")),
        (None, None, None),
    ]
    text_fields = [(None, "t", None), ("", "t", None), (None, "t", "")]
    text_fields += [("a,b", "t", "c"), ("a", "b,t", "c"), (None, "t", None)]
    visits = [(1, *fields, end_ts) for fields in text_fields] + [
        (9, "u", "", "d", None)
    ]
    claims = [
        (3, "E11.9", signup_date),
        (3, "e11.9", date(2025, 5, 31)),
        (2, "I10", late_date),
        (8, "I10 ", signup_date),
    ]
    logs = Logs(
        *(
            create_input_df(spark, *log)
            for log in zip(Logs._fields, (sessions, visits, claims))
        )
    )

    roster_rules = ["null_time", "after_end", "in_both_rosters"]
    log_rules = [
        "null_time",
        "after_end",
        "null_member",
        "unknown_member",
        "before_signup",
        "repeated_row",
        "bad_text",
    ]
    expected = [
        ("churn_labels", roster_rules, [1, 1, 1], 3),
        ("test_churn_labels", roster_rules, [0, 0, 1], 1),
        ("app_usage", log_rules, [1, 1, 1, 0, 0, 2, 2], 5),
        ("web_visits", log_rules, [1, 0, 0, 1, 0, 1, 1], 7),
        ("claims", log_rules, [0, 1, 0, 1, 1, 0, 2], 4),
    ]
    assert collect_sorted_rows(validate_inputs(training, holdout, logs)) == sorted(
        (table, rule, count, total)
        for table, rules, counts, total in expected
        for rule, count in zip(rules, counts)
    )


def test_validation_avoids_shuffling_long_text_and_correlation_scans_visits_once(
    spark, odd_dir
):
    roster = read_table(spark, odd_dir, "churn_labels")
    logs = read_logs(spark, odd_dir)
    plan_lines = get_physical_plan(validate_inputs(roster, roster, logs)).splitlines()
    shuffle_agg_plan = "".join(
        line for line in plan_lines if "Exchange" in line or "Aggregate" in line
    )
    assert (
        "member_id" in shuffle_agg_plan
        and "url" not in shuffle_agg_plan
        and "description" not in shuffle_agg_plan
    )
    assert (
        get_physical_plan(title_correlation(roster, logs.web_visits)).count(
            "title:string"
        )
        == 1
    )
