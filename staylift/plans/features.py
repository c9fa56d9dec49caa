"""Jobs that build activity summaries, title statistics and feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from staylift.features import activity, backfill, table, titles
from staylift.functions.times import OBSERVATION_END
from staylift.plans import common
from staylift.plans.common import (
    WATCHED_TITLES_SQL,
    days_before_sql,
    features_sql,
    title_correlation_sql,
)
from staylift.session import new_work_folder
from staylift.sources.tables import (
    read_holdout_logs,
    read_logs,
    read_table,
    table_path,
    write_table,
)

BACKFILL_DATES = tuple(
    OBSERVATION_END - timedelta(weeks=weeks) for weeks in (3, 2, 1, 0)
)


def app_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and days since the last app event for each member in the app log."""
    return activity.app_activity(read_table(spark, data_dir, "app_usage"))


APP_ACTIVITY_SQL = common.APP_ACTIVITY_SQL


def claim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the claim count, distinct diagnoses and days since the last diagnosis for each member with a claim."""
    return activity.claim_activity(read_table(spark, data_dir, "claims"))


CLAIM_ACTIVITY_SQL = common.CLAIM_ACTIVITY_SQL


def web_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's visit counts (total, watch list and other) and days since the last visit."""
    return activity.web_activity(
        read_table(spark, data_dir, "web_visits"),
        read_table(spark, data_dir, "watch_titles"),
    )


WEB_ACTIVITY_SQL = common.web_activity_sql(WATCHED_TITLES_SQL)


def flag_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each page view as a risk visit if its title is on the watch list, or as a health visit otherwise."""
    visits = read_table(spark, data_dir, "web_visits").select(
        "member_id", "title", "event_time"
    )
    return titles.flag_visits(visits, read_table(spark, data_dir, "watch_titles"))


FLAG_VISITS_SQL = f"""
SELECT member_id, title, event_time, is_risk, 1 - is_risk AS is_health
FROM (SELECT *, coalesce(title IN ({WATCHED_TITLES_SQL}), false)::INT AS is_risk FROM web_visits)"""


def title_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the member-by-title matrix of visit counts in long format."""
    return titles.title_crosstab(read_table(spark, data_dir, "web_visits"))


TITLE_CROSSTAB_SQL = """
SELECT member_id, title, count(*) AS visits FROM web_visits
WHERE member_id IS NOT NULL AND title IS NOT NULL GROUP BY ALL"""


def labelled_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per training member with their churn label and sparse per-title visit counts."""
    return titles.labelled_title_counts(
        read_table(spark, data_dir, "churn_labels"),
        read_table(spark, data_dir, "web_visits"),
    )


LABELLED_TITLE_COUNTS_SQL = f"""
SELECT member_id, churn,
       coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS titles,
       coalesce(list(visits ORDER BY title) FILTER (title IS NOT NULL), []) AS visits
FROM churn_labels LEFT JOIN ({TITLE_CROSSTAB_SQL}) USING (member_id) GROUP BY member_id, churn"""


def title_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each title's visits with churn and classify the title as risk or health."""
    return titles.title_correlation(
        read_table(spark, data_dir, "churn_labels"),
        read_table(spark, data_dir, "web_visits"),
    )


TITLE_CORRELATION_SQL = f"""
SELECT title, visitors, visits, correlation,
       CASE WHEN correlation IS NULL THEN NULL WHEN is_risk THEN 'risk' ELSE 'health' END AS kind
FROM ({title_correlation_sql()})"""


def member_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table of training members' tenure, activity counts and recency, with defaults filled in."""
    summary = activity.summarize_logs(
        read_logs(spark, data_dir), read_table(spark, data_dir, "watch_titles")
    )
    return table.build_member_master(
        read_table(spark, data_dir, "churn_labels"), summary
    )


MEMBER_MASTER_SQL = common.member_master_sql("churn_labels", WATCHED_TITLES_SQL)


def features_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn the risk titles, build the training features, and write ``risk_titles`` and ``features``."""
    output = output or new_work_folder(spark, "features")
    roster = read_table(spark, data_dir, "churn_labels")
    logs = read_logs(spark, data_dir)
    risk_titles = write_table(
        titles.learn_risk_titles(roster, logs.web_visits),
        table_path(output, "risk_titles"),
    )
    return write_table(
        table.build_features(roster, logs, risk_titles), table_path(output, "features")
    )


FEATURES_FIT_SQL = features_sql()


def features_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hold-out features using the training set's risk titles and feature column order."""
    return common.training_and_holdout_features(spark, data_dir)[1]


FEATURES_APPLY_SQL = f"SELECT * EXCLUDE (churn, outreach), churn, outreach FROM ({features_sql('test_churn_labels')})"


def features_from_title_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for members without churn labels, using the watch list as the risk titles."""
    roster = read_table(spark, data_dir, "test_churn_labels").drop("churn")
    return table.build_features(
        roster,
        read_holdout_logs(spark, data_dir),
        read_table(spark, data_dir, "watch_titles"),
    )


FEATURES_FROM_TITLE_LIST_SQL = f"""
SELECT * EXCLUDE (churn) FROM ({features_sql('test_churn_labels', WATCHED_TITLES_SQL)})"""


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Backfill point-in-time features using only events before each date, and write one partition per date."""
    roster = read_table(spark, data_dir, "churn_labels")
    watch_titles = read_table(spark, data_dir, "watch_titles")
    features = backfill.backfill_features(
        roster, read_logs(spark, data_dir), watch_titles, dates
    )
    return backfill.write_backfill(
        features,
        dates,
        table_path(output or new_work_folder(spark, "backfill"), "feature_history"),
    )


FEATURE_BACKFILL_SQL = f"""
SELECT as_of, member_id, total_sessions,
       coalesce({days_before_sql("last_at", "as_of")}, 999) AS days_since_last_session,
       total_claims, unique_diagnoses, total_claims / (as_of - signup_date + 1) AS claims_per_day,
       total_sessions / (as_of - signup_date + 1) AS sessions_per_day, risk_visits / (visits + 1) AS risk_ratio
FROM unnest({[str(day) for day in BACKFILL_DATES]}::DATE[]) AS dates(as_of)
JOIN churn_labels m ON signup_date <= as_of,
LATERAL (SELECT count(event_type) AS total_sessions, max(event_time) AS last_at FROM app_usage
         WHERE member_id = m.member_id AND epoch_us(event_time) < epoch_us(as_of)),
LATERAL (SELECT count(icd_code) AS total_claims, count(DISTINCT icd_code) AS unique_diagnoses FROM claims
         WHERE member_id = m.member_id AND diagnosis_date < as_of),
LATERAL (SELECT count(title) AS visits, count(*) FILTER (is_risk = 1) AS risk_visits FROM ({FLAG_VISITS_SQL})
         WHERE member_id = m.member_id AND epoch_us(event_time) < epoch_us(as_of))"""


def out_of_fold_risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training member's risk ratio from titles learned on the other folds, to avoid label leakage."""
    return titles.out_of_fold_risk_ratio(
        read_table(spark, data_dir, "churn_labels"),
        read_table(spark, data_dir, "web_visits"),
    )


def _one_fold_sql(fold: int) -> str:
    out_of_fold_sql = title_correlation_sql(
        f"(FROM churn_labels WHERE (member_id % 5 + 5) % 5 <> {fold})"
    )
    return f"""
    SELECT member_id, {fold} AS fold, total_web_visits, total_risk_visits,
           total_risk_visits / (total_web_visits + 1) AS risk_ratio
    FROM ({common.member_master_sql("churn_labels", f"SELECT title FROM ({out_of_fold_sql}) WHERE is_risk")})
    WHERE (member_id % 5 + 5) % 5 = {fold}"""


OUT_OF_FOLD_RISK_RATIO_SQL = " UNION ALL ".join(map(_one_fold_sql, range(5)))
