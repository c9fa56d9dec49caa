"""Evaluation of an external score feed that may contain late, duplicate or invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from staylift.evaluation.targeting import is_in_top_share, rank_by_uplift
from staylift.functions.arms import arm_counts, members_saved
from staylift.functions.scores import (
    STAY_PROBABILITIES,
    observed_arm_churn_probability,
    predicted_churn,
    uplift,
)
from staylift.operators.auc import exact_auc
from staylift.operators.reshape import fill_missing_keys
from staylift.session import materialize, run_concurrently


def rejection_reason() -> Column:
    """Return the reason a delivery fails validation, or null if it is valid."""
    in_range = col("p_stay_control").between(0, 1) & col("p_stay_treated").between(0, 1)
    return (
        when(isnull("member_id"), "null_member")
        .when(isnull("scored_at"), "null_time")
        .when(~in_range.eqNullSafe(True), "bad_probability")
    )


def latest_delivery() -> Column:
    """Return an aggregate that selects the latest delivery by ``scored_at``, breaking ties by highest ID."""
    return F.max(
        struct(
            "scored_at",
            "delivery_id",
            *STAY_PROBABILITIES,
            uplift().alias("uplift_score"),
        )
    )


def with_current_delivery(members_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Add each member's latest valid delivery as the struct ``current``, or null if there is none."""
    latest_df = (
        deliveries_df.filter(rejection_reason().isNull())
        .groupBy("member_id")
        .agg(latest_delivery().alias("current"))
    )
    return members_df.join(latest_df, "member_id", "left")


def attach_scores(roster_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return each member's outcome with the ID and uplift score of their latest valid delivery."""
    joined_df = with_current_delivery(roster_df, deliveries_df)
    return joined_df.select(
        "member_id", "outreach", "churn", "current.delivery_id", "current.uplift_score"
    )


def compare_challenger_scores(
    scored_df: DataFrame, deliveries_df: DataFrame, share: float
) -> DataFrame:
    """Evaluate the incumbent scores and the feed's challenger scores on members present in both."""
    scorer_prefixes = {"incumbent": "", "challenger": "current."}
    score_structs = [
        struct(
            lit(scorer).alias("scorer"),
            *(col(prefix + name).alias(name) for name in STAY_PROBABILITIES),
        )
        for scorer, prefix in scorer_prefixes.items()
    ]
    matched_df = with_current_delivery(scored_df, deliveries_df).filter(
        col("current").isNotNull()
    )
    stacked_df = materialize(
        matched_df.select(
            "member_id", "outreach", "churn", inline(array(*score_structs))
        )
    )

    accuracy_df = stacked_df.groupBy("scorer").agg(
        count("*").alias("members"),
        avg((predicted_churn() == col("churn")).cast("int")).alias("accuracy"),
    )
    uplift_df = stacked_df.withColumn("uplift_score", uplift()).drop(
        *STAY_PROBABILITIES
    )
    auc_df, ranked_df = run_concurrently(
        scored_df.sparkSession,
        lambda: exact_auc(
            stacked_df, observed_arm_churn_probability(), col("churn") == 1, ["scorer"]
        ),
        lambda: rank_by_uplift(uplift_df, ["scorer"]),
    )
    targeted_df = ranked_df.filter(is_in_top_share(share))
    saved_df = (
        targeted_df.groupBy("scorer")
        .agg(*arm_counts())
        .withColumn("saved", members_saved(min_arm_size=0))
    )
    report_df = accuracy_df.join(auc_df, "scorer").join(saved_df, "scorer", "left")
    return fill_missing_keys(report_df, "scorer", scorer_prefixes, ["members"]).select(
        "scorer", "members", "auc", "accuracy", "saved"
    )


def outreach_list_changes(
    scored_df: DataFrame, deliveries_df: DataFrame, share: float
) -> DataFrame:
    """Return members added to or dropped from the outreach list when feed scores override existing scores."""
    new_score = coalesce("current.uplift_score", "uplift_score").alias("new_score")
    comparison_df = with_current_delivery(scored_df, deliveries_df).select(
        "member_id", "uplift_score", new_score
    )
    ranked_df = rank_by_uplift(
        rank_by_uplift(comparison_df, name="old_rank"),
        score="new_score",
        name="new_rank",
    )
    was_targeted = is_in_top_share(share, "old_rank")
    is_targeted = is_in_top_share(share, "new_rank")
    change_type = when(is_targeted, "added").otherwise("dropped").alias("list_change")
    return ranked_df.filter(was_targeted != is_targeted).select(
        "member_id", change_type, "old_rank", "new_rank"
    )
