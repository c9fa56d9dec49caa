"""Shared job inputs and their reference SQL equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylift.features.table import (
    FEATURES,
    FittedFeatures,
    build_features,
    fit_features,
)
from staylift.features.titles import learn_risk_titles
from staylift.functions.scores import uplift
from staylift.sources.tables import (
    has_holdout_logs,
    read_holdout_logs,
    read_logs,
    read_table,
)

# Fraction of members to contact when a job does not select its own.
DEFAULT_SHARE = 0.65


def scored_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the past campaign and add an uplift score computed from the supplied probabilities."""
    return read_table(spark, data_dir, "past_campaign").withColumn(
        "uplift_score", uplift()
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training features, for jobs that only need the training roster."""
    roster = read_table(spark, data_dir, "churn_labels")
    logs = read_logs(spark, data_dir)
    return build_features(roster, logs, learn_risk_titles(roster, logs.web_visits))


def fitted_features(spark: SparkSession, data_dir: str) -> FittedFeatures:
    """Learn the risk titles from the training members and use them to summarize the logs."""
    return fit_features(
        read_table(spark, data_dir, "churn_labels"), read_logs(spark, data_dir)
    )


def get_holdout_fitted_features(
    spark: SparkSession, data_dir: str, fitted: FittedFeatures
) -> FittedFeatures:
    """Return fitted features for the hold-out, reusing the stored summary if both rosters share the logs."""
    return (
        fitted.over(read_holdout_logs(spark, data_dir))
        if has_holdout_logs(spark, data_dir)
        else fitted
    )


def training_and_holdout_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build the training and hold-out features using the risk titles learned from the training members."""
    fitted = fitted_features(spark, data_dir)
    holdout = read_table(spark, data_dir, "test_churn_labels")
    return fitted.training, get_holdout_fitted_features(spark, data_dir, fitted).apply(
        holdout
    )


def days_before_sql(ts_expr: str, as_of: str = "DATE '2025-07-15'") -> str:
    return f"floor((epoch_us({as_of}) - epoch_us({ts_expr})) / 86400e6)::BIGINT"


def title_correlation_sql(roster: str = "churn_labels") -> str:
    """Build a query that correlates each title's visits with churn over the dense member-by-title matrix."""
    return f"""
    SELECT title, count(*) FILTER (x > 0) AS visitors, sum(x)::BIGINT AS visits,
           CASE WHEN min(x) < max(x) AND min(churn) < max(churn) THEN corr(x, churn) END AS correlation,
           count(*) * sum(x * churn) > sum(x) * sum(churn) AS is_risk
    FROM (SELECT title, churn, coalesce(n, 0) AS x
          FROM {roster}
          CROSS JOIN (SELECT DISTINCT title FROM web_visits WHERE title IS NOT NULL)
          LEFT JOIN (SELECT member_id, title, count(*) AS n FROM web_visits GROUP BY ALL) USING (member_id, title))
    GROUP BY title"""


RISK_TITLES_SQL = f"SELECT title FROM ({title_correlation_sql()}) WHERE is_risk"
WATCHED_TITLES_SQL = "SELECT title FROM watch_titles WHERE title IS NOT NULL"

APP_ACTIVITY_SQL = f"""
SELECT member_id, count(event_type) AS total_sessions,
       {days_before_sql("max(event_time)")} AS days_since_last_session
FROM app_usage WHERE member_id IS NOT NULL GROUP BY member_id"""

CLAIM_ACTIVITY_SQL = f"""
SELECT member_id, count(icd_code) AS total_claims, count(DISTINCT icd_code) AS unique_diagnoses,
       {days_before_sql("max(diagnosis_date)")} AS days_since_last_claim
FROM claims WHERE member_id IS NOT NULL GROUP BY member_id"""


def web_activity_sql(titles: str) -> str:
    return f"""
    SELECT member_id, count(title) AS total_web_visits, count(*) FILTER (is_risk) AS total_risk_visits,
           count(*) FILTER (NOT is_risk) AS total_health_visits,
           {days_before_sql("max(event_time)")} AS days_since_last_web
    FROM (SELECT *, coalesce(title IN ({titles}), false) AS is_risk FROM web_visits)
    WHERE member_id IS NOT NULL GROUP BY member_id"""


def member_master_sql(roster: str, titles: str) -> str:
    return f"""
    SELECT member_id, outreach, churn, {days_before_sql("signup_date")} AS tenure_days,
           coalesce(total_sessions, 0) AS total_sessions,
           coalesce(days_since_last_session, 999) AS days_since_last_session,
           coalesce(total_claims, 0) AS total_claims,
           coalesce(unique_diagnoses, 0) AS unique_diagnoses,
           coalesce(days_since_last_claim, 999) AS days_since_last_claim,
           coalesce(total_web_visits, 0) AS total_web_visits,
           coalesce(total_risk_visits, 0) AS total_risk_visits,
           coalesce(total_health_visits, 0) AS total_health_visits,
           coalesce(days_since_last_web, 999) AS days_since_last_web
    FROM {roster}
    LEFT JOIN ({APP_ACTIVITY_SQL}) USING (member_id)
    LEFT JOIN ({CLAIM_ACTIVITY_SQL}) USING (member_id)
    LEFT JOIN ({web_activity_sql(titles)}) USING (member_id)"""


def features_sql(roster: str = "churn_labels", titles: str = RISK_TITLES_SQL) -> str:
    return f"""
    SELECT member_id, outreach, churn, total_sessions, days_since_last_session, total_claims, unique_diagnoses,
           total_claims / nullif(tenure_days + 1, 0) AS claims_per_day,
           total_sessions / nullif(tenure_days + 1, 0) AS sessions_per_day,
           total_risk_visits / (total_web_visits + 1) AS risk_ratio
    FROM ({member_master_sql(roster, titles)})"""


def feature_values_sql(roster: str = "churn_labels") -> str:
    """Build a query that unpivots the features to one row per member and feature."""
    return f"""
    SELECT outreach, churn, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    FROM ({features_sql(roster)})"""


SCORED_SQL = """
SELECT *, p_stay_treated - p_stay_control AS uplift_score,
       1 - CASE outreach WHEN 1 THEN p_stay_treated ELSE p_stay_control END AS p_churn
FROM past_campaign"""

RANKED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY uplift_score DESC, member_id) AS rank, count(*) OVER () AS members
FROM ({SCORED_SQL})"""

# Treatment effect aggregates, usable with any grouping of members.
EFFECT_SQL = """
count(*) FILTER (outreach = 1) AS n_treated, count(*) FILTER (outreach = 0) AS n_control,
avg(churn) FILTER (outreach = 1) AS treated_rate, avg(churn) FILTER (outreach = 0) AS control_rate,
control_rate - treated_rate AS lift,
sqrt(treated_rate * (1 - treated_rate) / n_treated + control_rate * (1 - control_rate) / n_control) AS std_error"""

USABLE_DELIVERIES_SQL = """
SELECT DISTINCT *, p_stay_treated - p_stay_control AS uplift_score FROM score_deliveries
WHERE member_id IS NOT NULL AND scored_at IS NOT NULL
  AND p_stay_control BETWEEN 0 AND 1 AND p_stay_treated BETWEEN 0 AND 1"""

CURRENT_DELIVERIES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY member_id) AS deliveries FROM ({USABLE_DELIVERIES_SQL})
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY scored_at DESC, delivery_id DESC) = 1"""


def auc_sql(source_sql: str, score: str, by: str) -> str:
    """Build a query for the AUC of ``score`` against ``churn``, using the Mann-Whitney statistic with mid-ranks."""
    return f"""
    SELECT {by}, count({score}) FILTER (churn = 1) AS churners, count({score}) FILTER (churn = 0) AS stayers,
           (sum(mid_rank) FILTER (churn = 1 AND {score} IS NOT NULL) - churners * (churners + 1) / 2)
               / nullif(churners * stayers, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY {score} NULLS LAST)
                    + (count(*) OVER (PARTITION BY {by}, {score}) - 1) / 2 AS mid_rank
          FROM ({source_sql}))
    GROUP BY {by}"""
