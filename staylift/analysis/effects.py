"""Observed treatment effects of outreach by member segment and cohort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    datediff,
    desc,
    explode,
    last,
    least,
    lit,
    struct,
    when,
)

from staylift.features.activity import claim_facts, aggregate_facts, session_facts
from staylift.features.table import fill_defaults
from staylift.functions.arms import (
    CONTROL,
    TREATED,
    arm_counts,
    lift_std_error,
    rates_and_lift,
)
from staylift.functions.scores import response_segment
from staylift.functions.times import quarter_cohort
from staylift.operators.lookup import lookup_join
from staylift.operators.reshape import union_all
from staylift.session import materialize

# ICD-10 codes for type 2 diabetes, essential hypertension and dietary counselling.
PRIORITY_DIAGNOSES = ("E11.9", "I10", "Z71.3")


def treatment_effect_by(members: DataFrame, *keys: str) -> DataFrame:
    """Compute each arm's size and churn rate, the lift and its standard error per group."""
    counts = members.groupBy(*keys).agg(*arm_counts())
    return counts.select(
        *keys,
        "n_treated",
        "n_control",
        *rates_and_lift(),
        lift_std_error().alias("std_error"),
    )


def response_segments(scored: DataFrame) -> DataFrame:
    """Compute the observed effect per uplift segment (persuadables, sleeping dogs, sure things, lost causes)."""
    return treatment_effect_by(
        scored.withColumn("segment", response_segment()), "segment"
    )


def effect_by_signup_quarter(rosters: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the treatment effect for each roster (``dataset``), per signup quarter and overall ('all')."""
    members = union_all(
        roster.withColumn("dataset", lit(name)) for name, roster in rosters.items()
    )
    cohorts = array(quarter_cohort(col("signup_date")), lit("all"))
    return treatment_effect_by(
        members.withColumn("cohort", explode(cohorts)), "dataset", "cohort"
    )


def diagnosis_cohorts(
    claims: DataFrame, codes: Sequence[str] = PRIORITY_DIAGNOSES
) -> DataFrame:
    """Return distinct pairs of member and ICD code (``cohort``) for claims that exactly match one of ``codes``."""
    diagnosed = claims.filter(
        col("member_id").isNotNull() & col("icd_code").isin(*codes)
    )
    return diagnosed.select("member_id", col("icd_code").alias("cohort")).distinct()


def clinical_cohort_effect(
    roster: DataFrame, claims: DataFrame, codes: Sequence[str] = PRIORITY_DIAGNOSES
) -> DataFrame:
    """Compute the treatment effect per diagnosis cohort, grouping unmatched members under 'none'."""
    members = roster.join(diagnosis_cohorts(claims, codes), "member_id", "left")
    return treatment_effect_by(members.fillna({"cohort": "none"}), "cohort")


def matched_controls(
    roster: DataFrame, app_usage: DataFrame, claims: DataFrame
) -> DataFrame:
    """Match each treated member to the control with the same activity counts and the nearest signup date.

    Members with the same match keys and signup date get the same control, so matching runs on one
    row per key and date. This bounds each window partition by the number of dates, even for skewed keys.
    """
    match_keys = ["total_sessions", "total_claims"]
    activity = aggregate_facts(session_facts(app_usage), claim_facts(claims)).select(
        "member_id", *match_keys
    )
    members = materialize(fill_defaults(roster.join(activity, "member_id", "left")))

    candidate = when(
        col("outreach") == CONTROL, struct("member_id", "churn", "signup_date")
    )
    daily_controls = (
        members.filter(col("signup_date").isNotNull())
        .groupBy(*match_keys, "signup_date")
        .agg(F.min(candidate).alias("control"))
    )
    neighbours = []
    for direction in (asc, desc):
        window = Window.partitionBy(*match_keys).orderBy(direction("signup_date"))
        control = last("control", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        gap = F.abs(datediff("signup_date", control["signup_date"])).cast("bigint")
        neighbours.append(
            when(
                control.isNotNull(),
                struct(gap.alias("gap_days"), control.alias("control")),
            )
        )
    nearest = daily_controls.select(
        *match_keys, "signup_date", least(*neighbours).alias("match")
    )

    return lookup_join(
        members.filter(col("outreach") == TREATED),
        nearest,
        [*match_keys, "signup_date"],
    ).select(
        "member_id",
        col("match.control.member_id").alias("control_member_id"),
        "match.gap_days",
        (col("match.control.churn") - col("churn")).alias("churn_difference"),
    )
