"""The Qini curve (Radcliffe, 2007): incremental gain from outreach at every score threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, try_divide

from staylift.functions.arms import ARM_COUNTS, arm_counts, total_arm_size
from staylift.operators.correlation import to_wide_integer
from staylift.operators.ordering import running_totals


def qini_curve(scored_df: DataFrame) -> DataFrame:
    """Compute cumulative outcomes and gains at each distinct uplift score, grouping tied members."""
    counts_df = _cumulative_arm_counts(scored_df).select(
        "min_uplift", *(col(f"running_{name}").alias(name) for name in ARM_COUNTS)
    )
    curve_df = counts_df.withColumn("qini", _qini_gain(*map(col, ARM_COUNTS)))
    return curve_df.withColumn(
        "saved", try_divide(col("qini") * total_arm_size(), "n_treated")
    )


def qini_coefficient(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the area between the Qini curve and the random targeting baseline.

    The axes are normalized by the total and treated member counts, so datasets of any size are
    comparable. Ties are linearly interpolated, and the gain is 0 until the first control member.
    """
    end_counts = [col(f"running_{name}") for name in ARM_COUNTS]
    start_counts = [
        running_total - col(name) for running_total, name in zip(end_counts, ARM_COUNTS)
    ]
    start_gain, end_gain = (
        coalesce(_qini_gain(*counts), lit(0.0)) for counts in (start_counts, end_counts)
    )
    n_members = F.sum(total_arm_size())
    area_above_baseline = (
        F.sum(total_arm_size() * (start_gain + end_gain) / 2) / n_members
        - min_by(end_gain, "min_uplift") / 2
    )
    coefficient = try_divide(area_above_baseline, F.sum("n_treated"))
    return (
        _cumulative_arm_counts(scored_df, by)
        .groupBy(*by)
        .agg(n_members.alias("members"), coefficient.alias("qini_coefficient"))
    )


def _cumulative_arm_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    score_counts_df = scored_df.groupBy(
        *by, col("uplift_score").alias("min_uplift")
    ).agg(*arm_counts())
    return running_totals(score_counts_df, [col("min_uplift").desc()], ARM_COUNTS, by)


def _qini_gain(
    n_treated: Column,
    n_control: Column,
    treated_churners: Column,
    control_churners: Column,
) -> Column:
    """Return the treated churners expected at the control churn rate minus the treated churners observed."""
    scaled_gain = (
        to_wide_integer(control_churners) * n_treated
        - to_wide_integer(treated_churners) * n_control
    )
    return try_divide(scaled_gain.cast("double"), n_control)
