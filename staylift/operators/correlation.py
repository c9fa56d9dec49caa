"""Pearson correlations of sparse count matrices in long format.

A missing (member, item) row is an implicit zero. Zeros contribute nothing to any sum, so sums
are computed from the existing rows, and only the member count comes from the roster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sqrt, try_divide


def to_wide_integer(value: Column | int) -> Column:
    """Cast to ``decimal(38,0)`` so that products of counts neither overflow nor lose precision."""
    return lit(value).cast("decimal(38,0)")


def scaled_covariance(
    n: Column | int, sum_x: Column, sum_y: Column | int, sum_xy: Column
) -> Column:
    """Return the covariance times n squared. The result is an exact integer, so its sign is reliable."""
    return to_wide_integer(n) * to_wide_integer(sum_xy) - to_wide_integer(
        sum_x
    ) * to_wide_integer(sum_y)


def pearson(covariance: Column, variance_x: Column, variance_y: Column) -> Column:
    """Compute Pearson's r from equally scaled moments; null if either variable is constant."""
    return try_divide(
        covariance.cast("double"),
        sqrt(variance_x.cast("double") * variance_y.cast("double")),
    )


def member_item_counts(
    events: DataFrame, item_col: str, count_col: str = "x"
) -> DataFrame:
    """Count rows per non-null member and item. This aggregation reduces skew from high-volume accounts."""
    valid_events = events.filter(
        col("member_id").isNotNull() & col(item_col).isNotNull()
    )
    return valid_events.groupBy("member_id", item_col).agg(count("*").alias(count_col))


def churn_moments(
    counts: DataFrame, roster: DataFrame, item_col: str, every_item: bool = False
) -> DataFrame:
    """Aggregate per-item sums for correlating ``x`` with churn. ``every_item`` keeps items no roster member has."""
    members = roster.select("member_id", "churn", lit(1).alias("on_roster"))
    x = col("x") * col("on_roster")
    return (
        counts.join(members, "member_id", "left" if every_item else "inner")
        .groupBy(item_col)
        .agg(
            count("on_roster").alias("members"),
            F.sum("churn").alias("churners"),
            F.sum(x).alias("sum_x"),
            F.sum(to_wide_integer(x) * x).alias("sum_xx"),
            F.sum(x * col("churn")).alias("sum_xy"),
        )
    )


@dataclass(frozen=True)
class ChurnTotals:
    """A roster's member and churner counts, used to compute correlations from ``churn_moments`` output."""

    members: int
    churners: int

    @classmethod
    def of(cls, roster: DataFrame) -> ChurnTotals:
        return cls(*roster.agg(count("churn"), count_if(col("churn") == 1)).first())

    def covariance(self) -> Column:
        """Return an item's exact scaled covariance with churn."""
        return scaled_covariance(
            self.members, col("sum_x"), self.churners, col("sum_xy")
        )

    def correlation(self) -> Column:
        """Return an item's correlation with churn; null if either is constant."""
        count_variance = scaled_covariance(
            self.members, col("sum_x"), col("sum_x"), col("sum_xx")
        )
        churn_variance = lit(float(self.churners * (self.members - self.churners)))
        return pearson(self.covariance(), count_variance, churn_variance)
