"""Individual steps of the larger jobs, exposed for debugging intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylift.evaluation import targeting
from staylift.evaluation.targeting import CURVE_PERCENTS
from staylift.features import activity, table, titles
from staylift.functions import times
from staylift.functions.arms import ARM_NAMES, rates_and_lift
from staylift.functions.scores import (
    STAY_PROBABILITIES,
    observed_arm_churn_probability,
    predicted_churn,
)
from staylift.models import t_learner, training_set
from staylift.models.policy import save_learner
from staylift.models.training_set import TrainingSet
from staylift.plans import common, features
from staylift.plans.features import (
    CLAIM_ACTIVITY_SQL,
    MEMBER_MASTER_SQL,
    WEB_ACTIVITY_SQL,
)
from staylift.plans.ingest import PARSED_LINES_SQL
from staylift.plans.scoring import UPLIFT_SCORES_SQL
from staylift.plans.targeting import NET_SAVED_CURVE_SQL, list_effects_sql
from staylift.session import create_local_df, new_work_folder
from staylift.sources import deliveries
from staylift.sources.tables import read_table


def parse_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its parsed UTC value, which is null if parsing fails."""
    lines_df = deliveries.bind_fields(read_table(spark, data_dir, "export_lines"))
    time_text = col("event_time_text")
    return lines_df.filter((col("line_no") > 1) & col("fits_header")).select(
        "file_name",
        "line_no",
        time_text.alias("time_text"),
        times.parse_utc(time_text).alias("event_time"),
    )


PARSE_UTC_SQL = f"""
SELECT file_name, line_no, time_text, event_time FROM ({PARSED_LINES_SQL})
WHERE outcome NOT IN ('header', 'empty', 'field_count')"""


def days_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whole days from each app event to the end of the observation window (negative for later events)."""
    events_df = read_table(spark, data_dir, "app_usage")
    return events_df.select(
        "member_id",
        "event_time",
        times.days_before(col("event_time")).alias("days_before"),
    )


DAYS_BEFORE_SQL = f"SELECT member_id, event_time, {common.days_before_sql('event_time')} AS days_before FROM app_usage"


def member_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training member's arm, label and tenure."""
    return table.build_member_base(read_table(spark, data_dir, "churn_labels"))


MEMBER_BASE_SQL = (
    f"SELECT member_id, outreach, churn, tenure_days FROM ({MEMBER_MASTER_SQL})"
)


def claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims and distinct diagnoses per member."""
    return features.claim_activity(spark, data_dir).drop("days_since_last_claim")


CLAIM_COUNTS_SQL = (
    f"SELECT * EXCLUDE (days_since_last_claim) FROM ({CLAIM_ACTIVITY_SQL})"
)


def claim_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since each member's last diagnosis."""
    agg_df = activity.aggregate_facts(
        activity.claim_facts(read_table(spark, data_dir, "claims"))
    ).drop("total_claims")
    return activity.with_recencies(agg_df)


CLAIM_RECENCY_SQL = (
    f"SELECT member_id, days_since_last_claim FROM ({CLAIM_ACTIVITY_SQL})"
)


def web_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's total visits, visits to the learned risk titles and visits to other pages."""
    visits_df = read_table(spark, data_dir, "web_visits")
    return activity.web_activity(visits_df, risk_titles(spark, data_dir)).drop(
        "days_since_last_web"
    )


WEB_COUNTS_SQL = f"SELECT * EXCLUDE (days_since_last_web) FROM ({common.web_activity_sql(common.RISK_TITLES_SQL)})"


def web_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since each member's last page view."""
    return activity.web_activity(read_table(spark, data_dir, "web_visits")).drop(
        "total_web_visits"
    )


WEB_RECENCY_SQL = f"SELECT member_id, days_since_last_web FROM ({WEB_ACTIVITY_SQL})"


def attach_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim and visit counts and recencies before imputation; recency is null if a member has no dated row."""
    claims_df = read_table(spark, data_dir, "claims")
    visits_df = read_table(spark, data_dir, "web_visits")
    return activity.with_recencies(
        activity.aggregate_facts(
            activity.claims_by_code(claims_df), activity.visit_facts(visits_df)
        )
    )


ATTACH_RECENCY_SQL = f"""
SELECT member_id, coalesce(total_claims, 0) AS total_claims, coalesce(unique_diagnoses, 0) AS unique_diagnoses,
       days_since_last_claim, coalesce(total_web_visits, 0) AS total_web_visits, days_since_last_web
FROM ({CLAIM_ACTIVITY_SQL}) FULL JOIN ({WEB_ACTIVITY_SQL}) USING (member_id)"""


def risk_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page titles correlated with churn among the training members."""
    return titles.learn_risk_titles(
        read_table(spark, data_dir, "churn_labels"),
        read_table(spark, data_dir, "web_visits"),
    )


RISK_TITLES_SQL = common.RISK_TITLES_SQL


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training member's app activity, defaulting to 0 sessions and 999 days if they have none."""
    members_df = read_table(spark, data_dir, "churn_labels").select("member_id")
    return table.fill_defaults(
        members_df.join(features.app_activity(spark, data_dir), "member_id", "left")
    )


FILL_DEFAULTS_SQL = f"SELECT member_id, total_sessions, days_since_last_session FROM ({MEMBER_MASTER_SQL})"


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model's features from the wide member table, using the watch list as the risk titles."""
    return table.select_features(features.member_master(spark, data_dir))


SELECT_FEATURES_SQL = common.features_sql(titles=common.WATCHED_TITLES_SQL)


def per_day_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training member's claims and sessions per day of membership."""
    sessions_df = read_table(spark, data_dir, "app_usage")
    claims_df = read_table(spark, data_dir, "claims")
    activity_df = activity.aggregate_facts(
        activity.session_facts(sessions_df), activity.claim_facts(claims_df)
    )
    rate_columns = table.per_day_rates()
    return (
        table.build_member_master(
            read_table(spark, data_dir, "churn_labels"), activity_df
        )
        .withColumns(rate_columns)
        .select("member_id", *rate_columns)
    )


PER_DAY_RATES_SQL = (
    f"SELECT member_id, claims_per_day, sessions_per_day FROM ({SELECT_FEATURES_SQL})"
)


def risk_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed fraction of each visitor's page views that match the learned risk titles."""
    return web_counts(spark, data_dir).select(
        "member_id", titles.risk_ratio().alias("risk_ratio")
    )


RISK_RATIO_SQL = f"SELECT member_id, total_risk_visits / (total_web_visits + 1) AS risk_ratio FROM ({WEB_COUNTS_SQL})"


def arm_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churners and stayers per arm and compute the stayer weight that balances the classes."""
    return training_set.arm_class_weights(read_table(spark, data_dir, "churn_labels"))


ARM_CLASS_WEIGHTS_SQL = """
SELECT outreach, count(*) FILTER (churn = 1) AS churners, count(*) FILTER (churn = 0) AS stayers,
       churners / nullif(stayers, 0) AS stay_weight
FROM churn_labels GROUP BY outreach"""


def fit_t_learner(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a tree model per arm, save both under ``models``, and return their gain-based feature importances."""
    learner = t_learner.fit_t_learner(
        TrainingSet.of(common.training_features(spark, data_dir))
    )
    save_learner(
        spark, learner, f"{output or new_work_folder(spark, 'learner')}/models"
    )
    rows = [
        (arm, feature, importance)
        for arm, arm_model in zip(ARM_NAMES, (learner.control, learner.treated))
        for feature, importance in zip(
            arm_model.features, arm_model.model.featureImportances.toArray()
        )
    ]
    return create_local_df(
        spark, rows, "outreach int, feature string, importance double"
    )


def score_counterfactuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout member's stay probability under control and treatment, regardless of observed arm."""
    train_df, holdout_df = common.training_and_holdout_features(spark, data_dir)
    return (
        t_learner.fit_t_learner(TrainingSet.of(train_df))
        .score(holdout_df)
        .select("member_id", *STAY_PROBABILITIES)
    )


def factual_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn probability and predicted label for each member's observed arm."""
    return read_table(spark, data_dir, "past_campaign").select(
        "member_id",
        observed_arm_churn_probability().alias("prob_churn_actual"),
        predicted_churn().alias("predicted_churn"),
    )


FACTUAL_PREDICTION_SQL = (
    f"SELECT member_id, prob_churn_actual, predicted_churn FROM ({UPLIFT_SCORES_SQL})"
)


def prefix_arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative member counts and churn rates per arm at every campaign size, with no minimum sample size."""
    stats_df = targeting.cumulative_arm_stats(common.scored_campaign(spark, data_dir))
    return stats_df.select(
        "percent", "n", "n_treated", "n_control", *rates_and_lift()
    ).drop("lift")


PREFIX_ARM_STATS_SQL = (
    f"SELECT * EXCLUDE (lift, std_error) FROM ({list_effects_sql(CURVE_PERCENTS)})"
)


def curve_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members-saved curve for plotting, flagging the optimum and the value and diminishing-returns zones."""
    curve_df = targeting.campaign_curve(common.scored_campaign(spark, data_dir))
    return targeting.curve_zones(curve_df).drop("n", "n_treated", "n_control")


CURVE_ZONES_SQL = (
    f"SELECT * EXCLUDE (n, n_treated, n_control) FROM ({NET_SAVED_CURVE_SQL})"
)


def write_outreach_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full ranking as CSV for consumers that apply their own cutoff, then read it back."""
    output = output or new_work_folder(spark, "ranking")
    return targeting.publish_outreach_list(
        common.scored_campaign(spark, data_dir), 1.0, output
    )


WRITE_OUTREACH_LIST_SQL = f"SELECT member_id, uplift_score AS prioritization_score, rank FROM ({common.RANKED_SQL})"
