"""Jobs that evaluate supplied scores against the past campaign's outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staylift.evaluation import approximate, classification, feed
from staylift.functions.scores import score_columns
from staylift.functions.times import year_cohort
from staylift.models.isotonic import Recalibration
from staylift.plans.common import (
    CURRENT_DELIVERIES_SQL,
    DEFAULT_SHARE,
    SCORED_SQL,
    auc_sql,
    scored_campaign,
)
from staylift.session import new_work_folder
from staylift.sources.tables import read_table, table_path, write_table


def uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's uplift, churn probability under each arm, and prediction for their observed arm."""
    columns = score_columns()
    return (
        read_table(spark, data_dir, "past_campaign")
        .withColumns(columns)
        .select("member_id", "outreach", *columns)
    )


UPLIFT_SCORES_SQL = f"""
SELECT member_id, outreach, churn AS actual_churn, uplift_score, 1 - p_stay_control AS prob_churn_if_ignored,
       1 - p_stay_treated AS prob_churn_if_treated, p_churn AS prob_churn_actual,
       (p_churn > 0.5)::INT AS predicted_churn
FROM ({SCORED_SQL})"""


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join members and their outcomes to the latest scores from the external score feed."""
    return feed.attach_scores(
        read_table(spark, data_dir, "past_campaign"),
        read_table(spark, data_dir, "score_deliveries"),
    )


ATTACH_SCORES_SQL = f"""
SELECT member_id, outreach, churn, delivery_id, uplift_score
FROM past_campaign LEFT JOIN ({CURRENT_DELIVERIES_SQL}) USING (member_id)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of the observed-arm churn probability, overall and per arm."""
    return classification.roc_auc(scored_campaign(spark, data_dir))


_SCOPED_SQL = f"SELECT *, unnest(['all', if(outreach = 1, 'treated', 'control')]) AS scope FROM ({SCORED_SQL})"

ROC_AUC_SQL = f"""
SELECT scope, coalesce(churners, 0) AS churners, coalesce(stayers, 0) AS stayers, auc
FROM unnest(['all', 'control', 'treated']) AS scopes(scope)
LEFT JOIN ({auc_sql(_SCOPED_SQL, "p_churn", "scope")}) USING (scope)"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""
    return classification.classification_report(scored_campaign(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT label,
           coalesce(avg((churn = class)::INT) FILTER ((p_churn > 0.5)::INT = class), 0) AS precision_score,
           coalesce(avg(((p_churn > 0.5)::INT = class)::INT) FILTER (churn = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (churn = class) AS support
    FROM (VALUES ('no_churn', 0), ('churn', 1)) AS names(label, class) LEFT JOIN ({SCORED_SQL}) ON true
    GROUP BY label)
FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg(((p_churn > 0.5)::INT = churn)::INT), 0), count(*)
          FROM ({SCORED_SQL})
UNION ALL SELECT 'macro_avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted_avg', sum(COLUMNS('_score') * support) / greatest(sum(support), 1), sum(support)::BIGINT
          FROM classes"""


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's ROC-AUC and classification metrics with the supplied baseline."""
    return classification.baseline_comparison(
        scored_campaign(spark, data_dir),
        read_table(spark, data_dir, "baseline_metrics"),
    )


BASELINE_COMPARISON_SQL = f"""
SELECT metric, model, metric_value AS baseline, model - metric_value AS delta
FROM (SELECT 'roc_auc' AS metric, auc AS model FROM ({ROC_AUC_SQL}) WHERE scope = 'all'
      UNION ALL
      SELECT if(label = 'accuracy', label, replace(label, '_avg', '') || '_' || score), model
      FROM (SELECT label, unnest(['precision', 'recall', 'f1']) AS score,
                   unnest([precision_score, recall_score, f1_score]) AS model
            FROM ({CLASSIFICATION_REPORT_SQL}))
      WHERE model IS NOT NULL)
LEFT JOIN baseline_metrics USING (metric)"""


def random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a random classifier's metrics on the holdout set, using the ``baseline_metrics`` schema."""
    return classification.random_baseline(
        read_table(spark, data_dir, "test_churn_labels")
    )


RANDOM_BASELINE_SQL = f"""
WITH past_campaign AS (
    SELECT *, ('0x' || md5('42:' || member_id)[:8])::BIGINT / 2 ** 32 AS p_stay_control,
           p_stay_control AS p_stay_treated
    FROM test_churn_labels)
SELECT metric, model AS metric_value FROM ({BASELINE_COMPARISON_SQL})"""


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted churn probabilities with observed churn rates, in ten bins per arm."""
    return classification.probability_calibration(scored_campaign(spark, data_dir))


PROBABILITY_CALIBRATION_SQL = f"""
SELECT outreach, least(floor(10 * p_churn), 9)::INT AS bin, count(*) AS members, avg(p_churn) AS mean_predicted,
       avg(churn) AS churn_rate, avg((p_churn - churn) ** 2) AS brier
FROM ({SCORED_SQL}) GROUP BY ALL"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curve points at every churn threshold."""
    return classification.threshold_sweep(scored_campaign(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold) = 1 AS is_best
FROM (SELECT threshold, hits::BIGINT AS true_positives, alarms::BIGINT AS false_positives,
             hits / greatest(hits + alarms, 1) AS precision_score, hits / greatest(churners, 1) AS recall_score,
             alarms / greatest(stayers, 1) AS false_positive_rate,
             2 * hits / greatest(hits + alarms + churners, 1) AS f1_score
      FROM (SELECT DISTINCT p_churn AS threshold, sum(churn) OVER () AS churners, sum(1 - churn) OVER () AS stayers,
                   churners - sum(churn) OVER (ORDER BY p_churn) AS hits,
                   stayers - sum(1 - churn) OVER (ORDER BY p_churn) AS alarms
            FROM ({SCORED_SQL})))"""


def challenger_comparison(
    spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Compare challenger (feed) and incumbent scores on the same members by ROC-AUC, accuracy and members saved."""
    return feed.compare_challenger_scores(
        scored_campaign(spark, data_dir),
        read_table(spark, data_dir, "score_deliveries"),
        share,
    )


CHALLENGER_COMPARISON_SQL = f"""
WITH stacked AS (
    SELECT member_id, outreach, churn, unnest(['incumbent', 'challenger']) AS scorer,
           unnest([own.p_stay_control, fresh.p_stay_control]) AS control,
           unnest([own.p_stay_treated, fresh.p_stay_treated]) AS treated
    FROM past_campaign own JOIN ({CURRENT_DELIVERIES_SQL}) fresh USING (member_id)),
judged AS (
    SELECT *, 1 - if(outreach = 1, treated, control) AS p_churn,
           row_number() OVER (PARTITION BY scorer ORDER BY treated - control DESC, member_id)
               <= count(*) OVER (PARTITION BY scorer) * 0.65::DOUBLE AS listed
    FROM stacked)
SELECT scorer, count(member_id) AS members, max(auc) AS auc, avg(((p_churn > 0.5)::INT = churn)::INT) AS accuracy,
       (avg(churn) FILTER (listed AND outreach = 0) - avg(churn) FILTER (listed AND outreach = 1))
           * count(*) FILTER (listed) AS saved
FROM unnest(['incumbent', 'challenger']) AS scorers(scorer)
LEFT JOIN judged USING (scorer) LEFT JOIN ({auc_sql("FROM judged", "p_churn", "scorer")}) USING (scorer)
GROUP BY scorer"""


def approx_roc_auc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable ``score_sketches`` and use them to approximate ROC-AUC per signup year and overall."""
    scored_df = scored_campaign(spark, data_dir).withColumn(
        "cohort", year_cohort(col("signup_date"))
    )
    path = table_path(output or new_work_folder(spark, "auc"), "score_sketches")
    yearly_sketches_df = write_table(
        approximate.score_sketches(scored_df, "cohort"), path
    )
    overall_df = approximate.merge_score_sketches(
        yearly_sketches_df.withColumn("cohort", lit("all")), "cohort"
    )
    return approximate.auc_from_sketches(
        yearly_sketches_df.unionByName(overall_df), "cohort"
    )


def isotonic_recalibration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate both arms' stay probabilities and write ``calibration_steps`` for reuse on new scores."""
    scored_df = read_table(spark, data_dir, "past_campaign")
    recalibration = Recalibration.fit(scored_df)
    write_table(
        recalibration.steps(spark),
        table_path(
            output or new_work_folder(spark, "calibration"), "calibration_steps"
        ),
    )
    return recalibration.apply(scored_df).select(
        "member_id", "calibrated_control", "calibrated_treated"
    )
