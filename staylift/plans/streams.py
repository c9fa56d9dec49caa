"""Structured Streaming jobs over the input tables.

Each job processes the available files and returns the persisted result. Rerunning with the same
``output`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylift.functions.scores import STAY_PROBABILITIES
from staylift.models.policy import Policy
from staylift.models.t_learner import fit_t_learner
from staylift.models.training_set import TrainingSet
from staylift.plans.common import (
    CURRENT_DELIVERIES_SQL,
    DEFAULT_SHARE,
    EFFECT_SQL,
    SCORED_SQL,
    WATCHED_TITLES_SQL,
    features_sql,
    fitted_features,
    title_correlation_sql,
)
from staylift.session import new_work_folder
from staylift.sources.folders import SharedPath
from staylift.sources.schemas import LOGS
from staylift.sources.tables import Logs, read_holdout_logs, read_table, stream_table
from staylift.streaming.campaign import CampaignLift, LatestScores
from staylift.streaming.inactivity import InactivityAlerts
from staylift.streaming.member_features import MemberFeatures, MemberScorer
from staylift.streaming.web_traffic import DailyRiskTraffic, TitleCorrelations


def stream_member_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each training member's seven features from the three log streams."""
    job = MemberFeatures(spark, output or new_work_folder(spark, "live-features"))
    streams = Logs(*(stream_table(spark, data_dir, log) for log in LOGS))
    members_df = read_table(spark, data_dir, "churn_labels")
    watch_list_df = read_table(spark, data_dir, "watch_titles")
    job.start(streams, members_df, watch_list_df).awaitTermination()
    return job.read()


STREAM_MEMBER_FEATURES_SQL = f"SELECT * EXCLUDE (outreach, churn) FROM ({features_sql(titles=WATCHED_TITLES_SQL)})"


def stream_daily_risk_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the web visit stream into daily traffic counts, overall and for titles on the watch list."""
    job = DailyRiskTraffic(spark, output or new_work_folder(spark, "risk-traffic"))
    watch_list_df = read_table(spark, data_dir, "watch_titles")
    job.start(
        stream_table(spark, data_dir, "web_visits"), watch_list_df
    ).awaitTermination()
    return job.read()


STREAM_DAILY_RISK_TRAFFIC_SQL = f"""
SELECT make_timestamp(epoch_us(event_time))::DATE AS visit_date, count(*) AS visits,
       count(*) FILTER (is_risk) AS risk_visits, count(DISTINCT member_id) AS members,
       count(DISTINCT member_id) FILTER (is_risk) AS risk_members
FROM (SELECT *, title IN ({WATCHED_TITLES_SQL}) AS is_risk FROM web_visits)
WHERE event_time IS NOT NULL GROUP BY visit_date"""


def stream_title_correlation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update title-churn correlations and the resulting risk titles from the web visit stream."""
    job = TitleCorrelations(spark, output or new_work_folder(spark, "live-titles"))
    members_df = read_table(spark, data_dir, "churn_labels")
    job.start(
        stream_table(spark, data_dir, "web_visits"), members_df
    ).awaitTermination()
    return job.read()


STREAM_TITLE_CORRELATION_SQL = (
    f"SELECT * EXCLUDE (visits) FROM ({title_correlation_sql()}) WHERE visitors > 0"
)


def stream_latest_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each member's latest scores from a feed with late, duplicate and invalid records."""
    job = LatestScores(spark, output or new_work_folder(spark, "latest-scores"))
    for query in job.start(stream_table(spark, data_dir, "score_deliveries")):
        query.awaitTermination()
    return job.read()


STREAM_LATEST_SCORES_SQL = f"""
SELECT member_id, delivery_id, scored_at, uplift_score, deliveries FROM ({CURRENT_DELIVERIES_SQL})"""


def stream_campaign_lift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a running campaign's observed lift above each score threshold as outcomes arrive."""
    job = CampaignLift(spark, output or new_work_folder(spark, "campaign-lift"))
    job.start(stream_table(spark, data_dir, "past_campaign")).awaitTermination()
    return job.read()


STREAM_CAMPAIGN_LIFT_SQL = f"""
WITH banded AS (SELECT *, floor(20 * uplift_score)::INT AS own_band FROM ({SCORED_SQL}))
SELECT band, band_members, n_treated, n_control, if(is_backed, lift, NULL) AS lift,
       if(is_backed, lift * (n_treated + n_control), NULL) AS saved
FROM (SELECT band, count(*) FILTER (own_band = band) AS band_members, {EFFECT_SQL},
             n_treated > 20 AND n_control > 20 AS is_backed
      FROM (SELECT DISTINCT own_band AS band FROM banded) JOIN banded ON own_band >= band GROUP BY band)"""


def stream_inactivity_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Open an alert when a member has no app activity for over 14 days, and close it when activity resumes."""
    job = InactivityAlerts(spark, output or new_work_folder(spark, "inactivity"))
    job.start(stream_table(spark, data_dir, "app_usage")).awaitTermination()
    return job.read()


STREAM_INACTIVITY_GAPS_SQL = """
SELECT member_id, event_time AS last_seen_at,
       lead(event_time) OVER (PARTITION BY member_id ORDER BY event_time) AS returned_at
FROM (SELECT DISTINCT member_id, event_time FROM app_usage
      WHERE member_id IS NOT NULL AND epoch_us(event_time) <= epoch_us(DATE '2025-07-15'))
QUALIFY coalesce(epoch_us(returned_at), epoch_us(DATE '2025-07-15')) - epoch_us(last_seen_at) > 14 * 86400000000"""


def stream_score_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score holdout members as their records arrive, using a policy that is fitted on the first run only."""
    output = output or new_work_folder(spark, "live-scores")
    policy_path = f"{output}/trained_policy"
    if not SharedPath(spark, policy_path).exists():
        features = fitted_features(spark, data_dir)
        Policy(
            fit_t_learner(TrainingSet.of(features.training)),
            features.risk_titles,
            DEFAULT_SHARE,
        ).save(policy_path)
    job = MemberScorer(spark, output)
    member_stream = stream_table(spark, data_dir, "test_churn_labels")
    job.start(
        member_stream, policy_path, read_holdout_logs(spark, data_dir)
    ).awaitTermination()
    return job.read().select(
        "member_id", "total_sessions", "risk_ratio", *STAY_PROBABILITIES, "uplift_score"
    )
