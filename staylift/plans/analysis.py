"""Jobs that analyze the inputs, the features and the effect of outreach without fitting a churn model."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from staylift.analysis import (
    effects,
    engagement,
    intents,
    screening,
    title_pairs,
    validation,
)
from staylift.analysis.effects import PRIORITY_DIAGNOSES
from staylift.analysis.engagement import HEALTH_TOPICS
from staylift.features.table import FEATURES
from staylift.plans.common import (
    EFFECT_SQL,
    WATCHED_TITLES_SQL,
    auc_sql,
    feature_values_sql,
    member_master_sql,
    training_and_holdout_features,
    training_features,
)
from staylift.session import new_work_folder
from staylift.sources.schemas import LOGS
from staylift.sources.tables import Logs, read_logs, read_table, table_path, write_table


def validate_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count violations of the documented schemas in both rosters and the logs, and write ``validation_report``."""
    # Infer schemas from the files, because an explicit schema would hide a missing column.
    training, holdout, *logs = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("churn_labels", "test_churn_labels", *LOGS)
    )
    report = validation.validate_inputs(training, holdout, Logs(*logs))
    return write_table(
        report,
        table_path(output or new_work_folder(spark, "validation"), "validation_report"),
    )


def _violations_sql(table: str, ts_col: str, rules: dict[str, str]) -> str:
    checks = {
        "null_time": f"{ts_col} IS NULL",
        "after_end": f"epoch_us({ts_col}) > epoch_us(DATE '2025-07-15')",
        **rules,
    }
    return " UNION ALL ".join(
        f"SELECT '{table}', '{rule}', (SELECT count(*) FROM {table} t WHERE {predicate}), (SELECT count(*) FROM {table})"
        for rule, predicate in checks.items()
    )


def _log_violations_sql(log: str, ts_col: str, valid_text_predicate: str) -> str:
    first_signup = "SELECT min(signup_date) FROM members WHERE member_id = t.member_id"
    rules = {
        "null_member": "member_id IS NULL",
        "unknown_member": "member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)",
        "before_signup": f"epoch_us({ts_col}) < epoch_us(({first_signup}))",
        "bad_text": f"({valid_text_predicate}) IS NOT TRUE",
    }
    duplicates_sql = f"SELECT '{log}', 'repeated_row', count(*) - count(DISTINCT t), count(*) FROM {log} t"
    return f"{_violations_sql(log, ts_col, rules)} UNION ALL {duplicates_sql}"


_ON_BOTH_SQL = {
    "in_both_rosters": "member_id IN (SELECT member_id FROM members GROUP BY ALL HAVING count(*) = 2)"
}

VALIDATE_INPUTS_SQL = f"""
WITH members AS (FROM churn_labels UNION ALL FROM test_churn_labels)
FROM ({_violations_sql("churn_labels", "signup_date", _ON_BOTH_SQL)}
      UNION ALL {_violations_sql("test_churn_labels", "signup_date", _ON_BOTH_SQL)}
      UNION ALL {_log_violations_sql("app_usage", "event_time", "event_type = 'session'")}
      UNION ALL {_log_violations_sql("web_visits", "event_time", "title <> ''")}
      UNION ALL {_log_violations_sql("claims", "diagnosis_date", f"icd_code ~ '{validation.ICD_CODE_PATTERN}'")}
) AS report(table_name, rule, violations, total_rows)"""


def response_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size and observed lift per uplift segment: persuadables, sleeping dogs, sure things and lost causes."""
    return effects.response_segments(read_table(spark, data_dir, "past_campaign"))


RESPONSE_SEGMENTS_SQL = f"""
SELECT if(p_stay_control < 0.5, if(p_stay_treated < 0.5, 'lost_cause', 'persuadable'),
          if(p_stay_treated < 0.5, 'sleeping_dog', 'sure_thing')) AS segment, {EFFECT_SQL}
FROM past_campaign GROUP BY segment"""


def effect_by_signup_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates and the average treatment effect in both rosters, overall and by signup quarter."""
    return effects.effect_by_signup_quarter(
        {
            "train": read_table(spark, data_dir, "churn_labels"),
            "test": read_table(spark, data_dir, "test_churn_labels"),
        }
    )


EFFECT_BY_SIGNUP_QUARTER_SQL = f"""
SELECT dataset, cohort, {EFFECT_SQL}
FROM (SELECT *, unnest(['all', coalesce(year(signup_date) || '-Q' || quarter(signup_date), 'unknown')]) AS cohort
      FROM (SELECT 'train' AS dataset, * FROM churn_labels UNION ALL SELECT 'test', * FROM test_churn_labels))
GROUP BY dataset, cohort"""

_COHORTS_SQL = f"""
SELECT DISTINCT member_id, icd_code AS cohort FROM claims
WHERE member_id IS NOT NULL AND icd_code IN {PRIORITY_DIAGNOSES}"""


def clinical_cohort_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates and the treatment effect in the three priority diagnosis cohorts."""
    return effects.clinical_cohort_effect(
        read_table(spark, data_dir, "churn_labels"),
        read_table(spark, data_dir, "claims"),
    )


CLINICAL_COHORT_EFFECT_SQL = f"""
SELECT coalesce(cohort, 'none') AS cohort, {EFFECT_SQL}
FROM churn_labels LEFT JOIN ({_COHORTS_SQL}) USING (member_id) GROUP BY cohort"""


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each treated member to the nearest control, for use when outreach was not randomized."""
    logs = read_logs(spark, data_dir)
    return effects.matched_controls(
        read_table(spark, data_dir, "churn_labels"), logs.app_usage, logs.claims
    )


MATCHED_CONTROLS_SQL = f"""
WITH members AS ({member_master_sql("churn_labels", WATCHED_TITLES_SQL)})
SELECT t.member_id, c.member_id AS control_member_id, abs(t.tenure_days - c.tenure_days) AS gap_days,
       c.churn - t.churn AS churn_difference
FROM (FROM members WHERE outreach = 1) t
LEFT JOIN (FROM members WHERE outreach = 0 AND tenure_days IS NOT NULL) c
       ON t.total_sessions = c.total_sessions AND t.total_claims = c.total_claims AND t.tenure_days IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.member_id ORDER BY gap_days, c.member_id) = 1"""


def arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check covariate balance between the treated and control arms, which comparing their churn rates assumes."""
    return screening.arm_balance(training_features(spark, data_dir))


ARM_BALANCE_SQL = f"""
SELECT feature, count(value) FILTER (outreach = 1) AS n_treated, count(value) FILTER (outreach = 0) AS n_control,
       avg(value) FILTER (outreach = 1) AS treated_mean, avg(value) FILTER (outreach = 0) AS control_mean,
       (treated_mean - control_mean) / nullif(sqrt(
           (var_samp(value) FILTER (outreach = 1) + var_samp(value) FILTER (outreach = 0)) / 2), 0) AS std_difference
FROM unnest({list(FEATURES)}) AS features(feature) LEFT JOIN ({feature_values_sql()}) USING (feature)
GROUP BY feature"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between training and hold-out members."""
    return screening.feature_drift(*training_and_holdout_features(spark, data_dir))


FEATURE_DRIFT_SQL = f"""
SELECT feature, count(value) FILTER (side = 1) AS n_train, count(value) FILTER (side = 0) AS n_test,
       avg(value) FILTER (side = 1) AS train_mean, avg(value) FILTER (side = 0) AS test_mean,
       max(abs(train_share - test_share)) AS ks_distance
FROM unnest({list(FEATURES)}) AS features(feature)
LEFT JOIN (SELECT *, sum(side) OVER below / nullif(sum(side) OVER whole, 0) AS train_share,
                  sum(1 - side) OVER below / nullif(sum(1 - side) OVER whole, 0) AS test_share
           FROM (SELECT *, 1 AS side FROM ({feature_values_sql()})
                 UNION ALL SELECT *, 0 FROM ({feature_values_sql("test_churn_labels")}))
           WHERE value IS NOT NULL
           WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY value)) USING (feature)
GROUP BY feature"""


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC against churn in each arm."""
    return screening.feature_auc_screen(training_features(spark, data_dir))


FEATURE_AUC_SCREEN_SQL = auc_sql(feature_values_sql(), "value", "outreach, feature")


def feature_uplift_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in five quantile bins per feature to detect heterogeneous treatment effects."""
    return screening.feature_uplift_bins(training_features(spark, data_dir))


FEATURE_UPLIFT_BINS_SQL = f"""
SELECT feature, bin, min_value, max_value, n_treated, n_control, lift
FROM (SELECT feature, bin, min(value) AS min_value, max(value) AS max_value, {EFFECT_SQL}
      FROM (SELECT *, if(value IS NULL, -1, 5 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
                                            // greatest(count(value) OVER (PARTITION BY feature), 1))::INT AS bin
            FROM ({feature_values_sql()}))
      GROUP BY feature, bin)"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature per arm."""
    return screening.approx_feature_quantiles(training_features(spark, data_dir))


def diagnosis_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen diagnosis codes for correlation with churn, using the same method as for page titles."""
    return screening.diagnosis_correlation(
        read_table(spark, data_dir, "churn_labels"),
        read_table(spark, data_dir, "claims"),
    )


def _dense_counts_sql(log: str, item: str) -> str:
    return f"""
    WITH counts AS (SELECT member_id, {item}, count(*) AS n FROM {log} SEMI JOIN churn_labels USING (member_id)
                    WHERE {item} IS NOT NULL GROUP BY ALL)
    SELECT member_id, churn, {item}, coalesce(n, 0) AS x
    FROM churn_labels CROSS JOIN (SELECT DISTINCT {item} FROM counts) LEFT JOIN counts USING (member_id, {item})"""


DIAGNOSIS_CORRELATION_SQL = f"""
SELECT icd_code, count(*) FILTER (x > 0) AS members, sum(x)::BIGINT AS total_claims,
       avg(churn) FILTER (x > 0) AS churn_rate,
       CASE WHEN min(x) < max(x) AND min(churn) < max(churn) THEN corr(x, churn) END AS correlation
FROM ({_dense_counts_sql("claims", "icd_code")}) GROUP BY icd_code"""


def title_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise title correlations to find pages visited by the same members."""
    return title_pairs.title_pair_correlation(
        read_table(spark, data_dir, "churn_labels"),
        read_table(spark, data_dir, "web_visits"),
    )


TITLE_PAIR_CORRELATION_SQL = f"""
WITH dense AS ({_dense_counts_sql("web_visits", "title")})
SELECT a.title AS title_a, b.title AS title_b, count(*) FILTER (a.x > 0 AND b.x > 0) AS shared_members,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM dense a JOIN dense b ON a.member_id = b.member_id AND a.title < b.title
GROUP BY a.title, b.title HAVING shared_members > 0"""


def title_intent_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages into intents by text and shared visitors, and report each cluster's association with churn."""
    return intents.cluster_title_intents(
        read_table(spark, data_dir, "churn_labels"),
        read_table(spark, data_dir, "web_visits"),
    )


def cohort_topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the priority diagnosis cohorts engage with the health topics that target them."""
    return engagement.cohort_topic_engagement(
        read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "web_visits")
    )


_KEYWORD_ROWS = ", ".join(
    str((topic, keyword))
    for topic, keywords in HEALTH_TOPICS.items()
    for keyword in keywords
)

COHORT_TOPIC_ENGAGEMENT_SQL = f"""
WITH keywords(topic, keyword) AS (VALUES {_KEYWORD_ROWS}),
pages AS (SELECT member_id, row_number() OVER () AS visit,
                 translate(concat(title, '|', description), '{ascii_uppercase}', '{ascii_lowercase}') AS words
          FROM web_visits),
hits AS (SELECT DISTINCT member_id, visit, topic FROM pages JOIN keywords ON contains(words, keyword))
SELECT cohort, topic, count(DISTINCT member_id) AS cohort_members,
       count(DISTINCT hits.member_id) AS engaged_members, count(visit) AS visits
FROM unnest({list(PRIORITY_DIAGNOSES)}) AS codes(cohort) CROSS JOIN (SELECT DISTINCT topic FROM keywords)
LEFT JOIN ({_COHORTS_SQL}) USING (cohort) LEFT JOIN hits USING (member_id, topic)
GROUP BY cohort, topic"""


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's rolling 7-day app usage with the prior 7 days to detect declining engagement."""
    return engagement.engagement_trend(read_table(spark, data_dir, "app_usage"))


ENGAGEMENT_TREND_SQL = """
WITH days AS (
    SELECT member_id, make_timestamp(epoch_us(event_time))::DATE AS activity_date, count(*) AS sessions FROM app_usage
    WHERE member_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT d.member_id, d.activity_date, d.sessions,
       sum(if(d.activity_date - e.activity_date BETWEEN 0 AND 6, e.sessions, 0))::BIGINT AS last_7_days,
       sum(if(d.activity_date - e.activity_date BETWEEN 7 AND 13, e.sessions, 0))::BIGINT AS prior_7_days
FROM days d JOIN days e USING (member_id) GROUP BY ALL"""


def approx_title_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per title, weekly and overall, and write the weekly ``reach_sketches``."""
    sketches = engagement.weekly_reach_sketches(
        read_table(spark, data_dir, "web_visits")
    )
    return engagement.title_reach(
        write_table(
            sketches,
            table_path(output or new_work_folder(spark, "reach"), "reach_sketches"),
        )
    )


def approx_heavy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the logs, such as shared or automated accounts that skew the features."""
    return engagement.find_heavy_hitter_members(read_logs(spark, data_dir))
