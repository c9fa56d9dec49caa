"""Expressions for comparing a campaign's treated (contacted) and control (not contacted) arms.

The four ``ARM_COUNTS`` summarize any set of members. They are additive across disjoint sets, and
every rate and treatment effect in this module is derived from them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, least, sqrt, try_divide, when

CONTROL, TREATED = 0, 1
ARM_NAMES = {CONTROL: "control", TREATED: "treated"}
ARM_COUNTS = ("n_treated", "n_control", "treated_churners", "control_churners")

# Both arms must exceed this size for members saved to be reported.
MIN_ARM_SIZE = 20


def arm_counts() -> list[Column]:
    """Return aggregate expressions that compute ``ARM_COUNTS`` from ``outreach`` and ``churn``."""
    is_treated = col("outreach") == TREATED
    is_control = col("outreach") == CONTROL
    is_churner = col("churn") == 1
    conditions = (
        is_treated,
        is_control,
        is_treated & is_churner,
        is_control & is_churner,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(ARM_COUNTS, conditions)
    ]


def total_arm_size() -> Column:
    """Return the total number of members across both arms."""
    return col("n_treated") + col("n_control")


def churn_rate(arm: str) -> Column:
    """Return the churn rate of the 'treated' or 'control' arm, or null if it is empty."""
    return try_divide(f"{arm}_churners", f"n_{arm}")


def lift() -> Column:
    """Return the control churn rate minus the treated churn rate, or null if either arm is empty."""
    return churn_rate("control") - churn_rate("treated")


def rates_and_lift() -> list[Column]:
    """Return the report columns ``treated_rate``, ``control_rate`` and ``lift``."""
    return [
        *(churn_rate(arm).alias(f"{arm}_rate") for arm in ("treated", "control")),
        lift().alias("lift"),
    ]


def lift_std_error() -> Column:
    """Return the standard error of the lift as a difference of two independent proportions."""
    treated_variance, control_variance = (
        try_divide(churn_rate(arm) * (1 - churn_rate(arm)), f"n_{arm}")
        for arm in ("treated", "control")
    )
    return sqrt(treated_variance + control_variance)


def members_saved(min_arm_size: int = MIN_ARM_SIZE) -> Column:
    """Estimate incremental members retained if all are contacted; null unless both arms exceed ``min_arm_size``."""
    return when(
        least("n_treated", "n_control") > min_arm_size, lift() * total_arm_size()
    )
