"""Page titles correlated with churn. Matching is exact: case, whitespace and Unicode normalization form matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from staylift.operators.correlation import (
    ChurnTotals,
    churn_moments,
    member_item_counts,
    scaled_covariance,
)
from staylift.operators.lookup import lookup_join
from staylift.session import materialize


def title_crosstab(web_visits_df: DataFrame) -> DataFrame:
    """Count ``visits`` per member and title, in long format with one row per non-zero count."""
    return member_item_counts(web_visits_df, "title", "visits")


def labelled_title_counts(roster_df: DataFrame, web_visits_df: DataFrame) -> DataFrame:
    """Return each member's label with parallel arrays of ``titles`` (in code point order) and ``visits``.

    Each array has one entry per distinct title the member visited, regardless of the number of visits.
    """
    title_counts_df = (
        title_crosstab(web_visits_df)
        .groupBy("member_id")
        .agg(sort_array(collect_list(struct("title", "visits"))).alias("cells"))
    )
    return roster_df.join(title_counts_df, "member_id", "left").select(
        "member_id",
        "churn",
        coalesce("cells.title", array()).alias("titles"),
        coalesce("cells.visits", array()).alias("visits"),
    )


def title_correlation(roster_df: DataFrame, web_visits_df: DataFrame) -> DataFrame:
    """Correlate each title's visit count with churn across the whole roster, including non-visitors.

    ``kind`` is 'risk' for a positive covariance, 'health' otherwise, and null if the
    correlation is undefined, for example when no roster member visited the title.
    """
    totals = ChurnTotals.of(roster_df)
    counts_df = (
        web_visits_df.filter(col("title").isNotNull())
        .groupBy("member_id", "title")
        .agg(count("*").alias("x"))
    )
    kind = when(totals.covariance() > 0, "risk").otherwise("health")
    return churn_moments(counts_df, roster_df, "title", every_item=True).select(
        "title",
        col("members").alias("visitors"),
        coalesce("sum_x", lit(0)).alias("visits"),
        totals.correlation().alias("correlation"),
        when(totals.correlation().isNotNull(), kind).alias("kind"),
    )


def learn_risk_titles(roster_df: DataFrame, web_visits_df: DataFrame) -> DataFrame:
    """Return titles whose visit counts have a strictly positive covariance with churn, with no minimum support."""
    moments_df = churn_moments(
        member_item_counts(web_visits_df, "title"), roster_df, "title"
    )
    return moments_df.filter(ChurnTotals.of(roster_df).covariance() > 0).select("title")


def flag_visits(web_visits_df: DataFrame, risk_titles_df: DataFrame) -> DataFrame:
    """Add ``is_risk`` and its complement ``is_health``. Null and unmatched titles count as health visits."""
    risk_lookup_df = (
        risk_titles_df.select("title").distinct().withColumn("is_risk", lit(1))
    )
    is_risk = coalesce("is_risk", lit(0))
    joined_df = lookup_join(web_visits_df, risk_lookup_df, ["title"])
    return joined_df.select(
        *web_visits_df.columns,
        is_risk.alias("is_risk"),
        (1 - is_risk).alias("is_health"),
    )


def risk_ratio() -> Column:
    """Return the share of a member's visits that went to risk titles, smoothed for low visit counts."""
    return col("total_risk_visits") / (col("total_web_visits") + 1)


def out_of_fold_risk_ratio(
    roster_df: DataFrame, web_visits_df: DataFrame, n_folds: int = 5
) -> DataFrame:
    """Compute each member's risk ratio using titles learned on the other folds, to prevent target leakage.

    Folds are assigned by member ID modulo ``n_folds``. Out-of-fold sums are the overall sums
    minus the in-fold sums, so the log is scanned once regardless of the number of folds.
    """
    members_df = roster_df.select(
        "member_id", "churn", pmod("member_id", lit(n_folds)).cast("int").alias("fold")
    )
    fold_counts = (
        members_df.groupBy("fold")
        .agg(count("*").alias("members"), F.sum("churn").alias("churners"))
        .collect()
    )

    def count_out_of_fold(count_col: str) -> Column:
        out_of_fold_counts = [
            sum(row[count_col] for row in fold_counts if row.fold != fold)
            for fold in range(n_folds)
        ]
        return lit(out_of_fold_counts)[col("fold")]

    def sum_out_of_fold(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("title")) - col(col_name)

    counts_df = materialize(title_crosstab(web_visits_df).join(members_df, "member_id"))
    covariance = scaled_covariance(
        count_out_of_fold("members"),
        sum_out_of_fold("sum_x"),
        count_out_of_fold("churners"),
        sum_out_of_fold("sum_xy"),
    )
    risk_flags_df = (
        counts_df.groupBy("title", "fold")
        .agg(
            F.sum("visits").alias("sum_x"),
            F.sum(col("visits") * col("churn")).alias("sum_xy"),
        )
        .select("title", "fold", (covariance > 0).cast("int").alias("is_risk"))
    )
    visit_totals_df = (
        lookup_join(counts_df, risk_flags_df, ["title", "fold"])
        .groupBy("member_id")
        .agg(
            F.sum("visits").alias("total_web_visits"),
            F.sum(col("visits") * col("is_risk")).alias("total_risk_visits"),
        )
    )
    joined_df = members_df.drop("churn").join(visit_totals_df, "member_id", "left")
    return joined_df.fillna(0, ["total_web_visits", "total_risk_visits"]).withColumn(
        "risk_ratio", risk_ratio()
    )
