"""Column expressions over a member's stay probabilities, ``p_stay_control`` and ``p_stay_treated``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, when

from staylift.functions.arms import TREATED

STAY_PROBABILITIES = ("p_stay_control", "p_stay_treated")
CHURN_THRESHOLD = 0.5


def uplift() -> Column:
    """Return the increase in stay probability due to outreach."""
    return col("p_stay_treated") - col("p_stay_control")


def observed_arm_stay_probability() -> Column:
    """Return the stay probability under the member's observed treatment arm."""
    return when(col("outreach") == TREATED, col("p_stay_treated")).otherwise(
        col("p_stay_control")
    )


def observed_arm_churn_probability() -> Column:
    """Return the churn probability under the member's observed treatment arm."""
    return 1 - observed_arm_stay_probability()


def predicted_churn(threshold: float = CHURN_THRESHOLD) -> Column:
    """Return 1 if the observed-arm churn probability is strictly above ``threshold``, else 0."""
    return (observed_arm_churn_probability() > threshold).cast("int")


def score_columns() -> dict[str, Column]:
    """Return the report columns for labelled, scored members, keyed by column name."""
    return {
        "actual_churn": col("churn"),
        "uplift_score": uplift(),
        "prob_churn_if_ignored": 1 - col("p_stay_control"),
        "prob_churn_if_treated": 1 - col("p_stay_treated"),
        "prob_churn_actual": observed_arm_churn_probability(),
        "predicted_churn": predicted_churn(),
    }


def response_segment() -> Column:
    """Assign each member an uplift segment based on predicted churn under control and treatment."""
    churns_if_control, churns_if_treated = (
        col(name) < 0.5 for name in STAY_PROBABILITIES
    )
    return (
        when(churns_if_control & churns_if_treated, "lost_cause")
        .when(churns_if_control, "persuadable")
        .when(churns_if_treated, "sleeping_dog")
        .otherwise("sure_thing")
    )


def list_size(member_count: Column, fraction: Column | float) -> Column:
    """Return the list size for a ``fraction`` of the members, computed in double precision and rounded down."""
    return floor(member_count.cast("double") * fraction)
