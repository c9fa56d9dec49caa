"""Tests for campaign sizing and metrics, using data with known expected results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit
from staylift.evaluation.targeting import (
    campaign_curve,
    select_cutoff,
    curve_zones,
    outreach_list,
    sleeping_dogs,
    top_persuadables,
)
from staylift.functions.scores import uplift
from staylift.session import create_local_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    create_input_df,
)


def create_campaign_df(spark, n_members=200):
    """Build a campaign where outreach lowers the churn rate by 0.5 for the first 100 members and raises it by 0.5 for the rest."""
    rows = [
        (
            n,
            None,
            int(n % 4 == (0 if n <= 100 else 1)),
            n % 2,
            0.5,
            0.5 + (100 - n) / 1000,
        )
        for n in range(1, n_members + 1)
    ]
    return create_input_df(spark, "past_campaign", rows).withColumn(
        "uplift_score", uplift()
    )


def test_curve_requires_more_than_twenty_members_per_arm(spark):
    expected_saved = [24, 30, 34, 40, 44, 50, 44, 40, 34, 30, 24, 20, 14, 10, 4, 0]
    curve_df = campaign_curve(create_campaign_df(spark))
    assert_same_rows(
        curve_zones(curve_df).select("percent", "saved"),
        list(zip(range(25, 101, 5), expected_saved)),
    )
    assert collect_sorted_rows(select_cutoff(curve_df)) == [(200, 50, 100, 50.0, False)]


def test_cutoff_falls_back_to_forty_percent_with_too_few_members(spark):
    curve_df = campaign_curve(create_campaign_df(spark, 40))
    assert curve_zones(curve_df).isEmpty()
    assert collect_sorted_rows(select_cutoff(curve_df)) == [(40, 40, 16, 0.0, True)]


def test_cutoff_breaks_ties_by_smallest_campaign_size(spark):
    assert (
        select_cutoff(
            campaign_curve(create_campaign_df(spark).withColumn("churn", lit(0)))
        )
        .first()
        .percent
        == 25
    )


def test_cutoff_selects_maximum_when_all_lift_is_negative(spark):
    negative_lift_df = create_campaign_df(spark).withColumn("churn", col("outreach"))
    assert collect_sorted_rows(select_cutoff(campaign_curve(negative_lift_df))) == [
        (200, 25, 50, -50.0, False)
    ]


def test_outreach_list_size_truncates_floating_point_product(spark):
    assert outreach_list(create_campaign_df(spark, 90), 0.7).count() == 62
    with pytest.raises(ValueError, match="between 0 and 1"):
        outreach_list(create_campaign_df(spark, 90), 70)


def test_top_and_bottom_n_break_ties_by_id_without_global_sort(spark):
    tied_df = (
        create_campaign_df(spark)
        .repartition(4)
        .withColumn("p_stay_treated", col("p_stay_control"))
    )
    assert collect_sorted_rows(
        top_persuadables(tied_df, 2).select("member_id", "rank")
    ) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(
        sleeping_dogs(tied_df, 2).select("member_id", "rank")
    ) == [(199, 199), (200, 200)]
    assert "TakeOrderedAndProject" in get_physical_plan(sleeping_dogs(tied_df))
    assert sleeping_dogs(create_campaign_df(spark, 3)).count() == 3


@pytest.fixture
def five_members(spark):
    rows = [(1, 0.1), (1, 0.5), (0, 0.5), (0, 0.4), (0, 0.9)]
    members_df = create_local_df(spark, rows, "churn int, p_stay_control double")
    return members_df.withColumns({"outreach": lit(0), "p_stay_treated": lit(0.0)})
