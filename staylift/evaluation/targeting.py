"""Uplift ranking and campaign cutoff selection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    forall,
    inline,
    isnull,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from staylift.functions.arms import (
    ARM_COUNTS,
    MIN_ARM_SIZE,
    arm_counts,
    lift,
    lift_std_error,
    members_saved,
    rates_and_lift,
)
from staylift.functions.scores import list_size, score_columns
from staylift.operators.ordering import with_rank
from staylift.operators.reshape import fill_missing_keys
from staylift.sources.outreach_csv import write_outreach_list

# Candidate campaign sizes and lift reporting cutoffs, as percentages of all members.
CURVE_PERCENTS = tuple(range(5, 101, 5))
LIFT_PERCENTS = (10, 20, 30, 40, 45, 50, 55, 60, 65, 70, 75, 80, 90, 100)
DECILE_PERCENTS = tuple(range(10, 101, 10))

# Campaign size to use when no cutoff has a large enough sample for an estimate.
FALLBACK_PERCENT = 40
DEFAULT_TOP_K_MEMBERS = 15


def rank_by_uplift(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = "uplift_score",
    name: str = "rank",
) -> DataFrame:
    """Add a unique ``rank`` by descending score, breaking ties by lowest ID, and the ``members`` count."""
    return with_rank(scored_df, [col(score).desc(), "member_id"], by, name)


def is_in_top_share(share: float, rank: str = "rank") -> Column:
    """Return whether a member ranks in the top ``share`` of members."""
    if not 0 <= share <= 1:
        raise ValueError(f"the share to contact must lie between 0 and 1, not {share}")
    return col(rank) <= list_size(col("members"), share)


def decide_contacts(scored_df: DataFrame, share: float) -> DataFrame:
    """Add ``rank`` and a ``contact`` flag that is true for the top ``share`` of members."""
    return (
        rank_by_uplift(scored_df)
        .withColumn("contact", is_in_top_share(share))
        .drop("members")
    )


def outreach_list(scored_df: DataFrame, share: float) -> DataFrame:
    """Return the top ``share`` of members, regardless of the sign of their uplift."""
    targeted_df = decide_contacts(
        scored_df.select("member_id", "uplift_score"), share
    ).filter("contact")
    return targeted_df.select(
        "member_id", col("uplift_score").alias("prioritization_score"), "rank"
    )


def publish_outreach_list(scored_df: DataFrame, share: float, folder: str) -> DataFrame:
    """Write the ``outreach_list`` into a folder as ``outreach_list.csv``, and return it as read back."""
    return write_outreach_list(
        outreach_list(scored_df, share), f"{folder}/outreach_list.csv", is_sorted=True
    )


def top_persuadables(scored_df: DataFrame, k: int = DEFAULT_TOP_K_MEMBERS) -> DataFrame:
    """Return the ``k`` members with the highest predicted uplift."""
    return _take_ordered(
        scored_df, -col("uplift_score"), col("member_id"), k, rank=col("place") + 1
    )


def sleeping_dogs(scored_df: DataFrame, k: int = DEFAULT_TOP_K_MEMBERS) -> DataFrame:
    """Return the ``k`` members with the lowest predicted uplift, for whom outreach is most likely to cause churn."""
    rank = scored_df.agg(count("*")).scalar() - col("place")
    # Bitwise NOT reverses the ID sort order and, unlike negation, cannot overflow.
    return _take_ordered(
        scored_df, col("uplift_score"), bitwise_not("member_id"), k, rank
    )


def _take_ordered(
    scored_df: DataFrame, score: Column, tiebreaker: Column, k: int, rank: Column
) -> DataFrame:
    """Return the ``k`` rows with the lowest ``score``. Each task keeps only ``k`` rows, avoiding a global sort."""
    output_cols = [
        "outreach",
        "prob_churn_if_ignored",
        "prob_churn_if_treated",
        "uplift_score",
        "actual_churn",
    ]
    candidates_df = scored_df.withColumns(score_columns()).select(
        score.alias("score"), tiebreaker.alias("tie_break"), "member_id", *output_cols
    )
    top_k_df = (
        candidates_df.orderBy("score", "tie_break")
        .limit(k)
        .agg(sort_array(collect_list(struct("*"))).alias("rows"))
    )
    indexed_df = top_k_df.select(posexplode("rows").alias("place", "row")).select(
        "place", "row.*"
    )
    return indexed_df.select(
        "member_id", rank.cast("bigint").alias("rank"), *output_cols
    ).orderBy("rank")


def rank_band(percents: Sequence[int]) -> Column:
    """Return the smallest cutoff in ``percents`` that includes a ranked member, or null if none does."""
    return coalesce(
        *(when(is_in_top_share(percent / 100), percent) for percent in sorted(percents))
    )


def cumulative_arm_stats(
    scored_df: DataFrame,
    percents: Sequence[int] = CURVE_PERCENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the size ``n`` and cumulative ``ARM_COUNTS`` at each ``percent`` cutoff of the ranking.

    Members are counted once, in the band between consecutive cutoffs, and the bands are summed per cutoff.
    Each group has one output row per percent, with its ``members`` count, even if that is 0.
    """
    ranked_df = rank_by_uplift(
        scored_df.select(*by, "member_id", "uplift_score", "outreach", "churn"), by
    )
    bands_df = ranked_df.groupBy(*by, rank_band(percents).alias("band")).agg(
        count("*").alias("members"), *arm_counts()
    )
    groups_df = bands_df.groupBy(*by).agg(
        coalesce(F.sum("members"), lit(0)).alias("members"),
        collect_list(struct("band", *ARM_COUNTS)).alias("bands"),
    )

    def sum_to_cutoff(count_col: str) -> Column:
        included_bands = F.filter("bands", lambda band: band["band"] <= col("percent"))
        return aggregate(
            included_bands,
            lit(0).cast("bigint"),
            lambda acc, band: acc + band[count_col],
        ).alias(count_col)

    n = list_size(col("members"), col("percent") / 100).alias("n")
    cutoffs_df = groups_df.withColumn("percent", explode(lit(list(percents))))
    return cutoffs_df.select(
        *by, "members", "percent", n, *map(sum_to_cutoff, ARM_COUNTS)
    )


def topk_lift(
    scored_df: DataFrame,
    percents: Sequence[int] = LIFT_PERCENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the observed lift among top-ranked members at each cutoff, null if either arm is empty."""
    return cumulative_arm_stats(scored_df, percents, by).select(
        *by, "percent", "n", "n_treated", "n_control", *rates_and_lift()
    )


def campaign_curve(
    scored_df: DataFrame, by: Sequence[str] = (), min_arm_size: int = MIN_ARM_SIZE
) -> DataFrame:
    """Estimate members ``saved`` at each campaign size, null if either arm is too small.

    ``is_chosen`` flags the size that maximizes ``saved`` in each group, even if the maximum is negative.
    Ties go to the smallest size, and ``FALLBACK_PERCENT`` is used if no size has an estimate.
    """
    points_df = cumulative_arm_stats(scored_df, CURVE_PERCENTS, by).withColumn(
        "saved", members_saved(min_arm_size)
    )
    selection_key = when(col("saved").isNotNull(), struct("saved", -col("percent")))
    point = struct("members", "percent", "n", "n_treated", "n_control", "saved")
    curves_df = points_df.groupBy(*by).agg(
        coalesce(max_by("percent", selection_key), lit(FALLBACK_PERCENT)).alias(
            "chosen_percent"
        ),
        sort_array(collect_list(point)).alias("points"),
    )
    is_chosen = col("percent") == col("chosen_percent")
    return curves_df.select(*by, inline("points"), "chosen_percent").withColumn(
        "is_chosen", is_chosen
    )


def select_cutoff(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the chosen ``campaign_curve`` row per group. Fallback rows are flagged and report 0 saved."""
    saved = coalesce("saved", lit(0.0)).alias("saved")
    return curve_df.filter("is_chosen").select(
        *by, "members", "percent", "n", saved, isnull("saved").alias("used_fallback")
    )


def curve_zones(curve_df: DataFrame) -> DataFrame:
    """Return the ``campaign_curve`` points that have an estimate, flagged by position relative to the optimum."""
    percent = col("percent")
    optimum = col("chosen_percent")
    zone_flags = {
        "is_optimum": percent == optimum,
        "in_value_zone": percent <= optimum,
        "in_diminishing_zone": percent >= optimum,
    }
    return (
        curve_df.filter(col("saved").isNotNull())
        .withColumns(zone_flags)
        .drop("members", "chosen_percent", "is_chosen")
    )


def profit_curve(curve_df: DataFrame, scenarios_df: DataFrame) -> DataFrame:
    """Compute profit per ``campaign_curve`` size for each ``scenario`` of ``contact_cost`` and ``member_value``.

    ``is_best`` flags each scenario's most profitable size (the smallest in a tie), provided its profit is
    positive. Scenarios with a null, negative or non-finite amount are dropped.
    """
    point = struct("percent", "n", "saved")
    points = curve_df.filter(col("saved").isNotNull()).agg(collect_list(point)).scalar()
    has_valid_amounts = forall(
        array("contact_cost", "member_value"),
        lambda amount: (amount >= 0) & (amount < math.inf),
    )
    valid_scenarios_df = scenarios_df.filter(has_valid_amounts).withColumn(
        "points", points
    )
    scenario_points_df = valid_scenarios_df.select(
        "scenario", "contact_cost", "member_value", inline("points")
    )
    profit = col("saved") * col("member_value") - col("n") * col("contact_cost")
    profit_rank = row_number().over(
        Window.partitionBy("scenario").orderBy(profit.desc(), "percent")
    )
    return scenario_points_df.withColumns(
        {"profit": profit, "is_best": (profit_rank == 1) & (profit > 0)}
    )


def uplift_deciles(scored_df: DataFrame) -> DataFrame:
    """Compare predicted uplift with observed lift in each decile of the ranking."""
    ranked_df = rank_by_uplift(
        scored_df.select("member_id", "uplift_score", "outreach", "churn")
    )
    deciles_df = ranked_df.groupBy(
        (rank_band(DECILE_PERCENTS) / 10).cast("int").alias("decile")
    ).agg(*arm_counts(), avg("uplift_score").alias("predicted_uplift"))
    return fill_missing_keys(deciles_df, "decile", range(1, 11), ARM_COUNTS).select(
        "decile",
        "n_treated",
        "n_control",
        "predicted_uplift",
        lift().alias("observed_lift"),
        lift_std_error().alias("std_error"),
    )


def policy_value(scored_df: DataFrame, share: float) -> DataFrame:
    """Estimate the churn rate under five contact policies from a randomized campaign.

    The rate for members a policy would contact is estimated from the treated members among them,
    and the rate for the rest from the control members among them.
    """
    ranked_df = rank_by_uplift(
        scored_df.select(
            "member_id", "outreach", "churn", "uplift_score", "p_stay_control"
        )
    )
    ranked_df = with_rank(ranked_df, ["p_stay_control", "member_id"], name="risk_rank")
    policies = {
        "nobody": lit(False),
        "everybody": lit(True),
        "positive_uplift": col("uplift_score") > 0,
        "top_uplift": is_in_top_share(share),
        "top_risk": is_in_top_share(share, "risk_rank"),
    }

    def estimate_churners(in_segment: Column, arm: int) -> Column:
        rate = avg(when(in_segment & (col("outreach") == arm), col("churn")))
        return when(count_if(in_segment) == 0, 0.0).otherwise(
            count_if(in_segment) * rate
        )

    def evaluate_policy(name: str, is_targeted: Column) -> Column:
        rate = try_divide(
            estimate_churners(is_targeted, 1) + estimate_churners(~is_targeted, 0),
            count("*"),
        )
        return struct(
            lit(name).alias("policy"),
            count_if(is_targeted).alias("contacted"),
            rate.alias("churn_rate"),
        )

    return ranked_df.agg(
        array(*(evaluate_policy(*policy) for policy in policies.items())).alias("rows")
    ).select(inline("rows"))
