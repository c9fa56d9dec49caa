"""Jobs that rank the past campaign's members and size the next campaign."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit

from staylift.evaluation import approximate, bootstrap, feed, qini, targeting
from staylift.evaluation.targeting import CURVE_PERCENTS, LIFT_PERCENTS
from staylift.functions.times import year_cohort
from staylift.plans.common import (
    CURRENT_DELIVERIES_SQL,
    DEFAULT_SHARE,
    EFFECT_SQL,
    RANKED_SQL,
    SCORED_SQL,
    scored_campaign,
)
from staylift.session import create_local_df, new_work_folder
from staylift.sources.tables import read_table, table_path, write_table


def list_effects_sql(percents: Sequence[int]) -> str:
    """Build SQL for the treatment effect among the top-ranked members at each percentage cutoff."""
    return f"""
    SELECT percent, n, {EFFECT_SQL}
    FROM (SELECT percent, floor((SELECT count(*) FROM past_campaign) * (percent / 100))::BIGINT AS n
          FROM unnest({list(percents)}) AS sizes(percent))
    LEFT JOIN ({RANKED_SQL}) ON rank <= n GROUP BY percent, n"""


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored member a unique rank by uplift."""
    scores_df = scored_campaign(spark, data_dir).select("member_id", "uplift_score")
    return targeting.rank_by_uplift(scores_df).drop("members")


GLOBAL_RANK_SQL = f"SELECT member_id, uplift_score, rank FROM ({RANKED_SQL})"

_EXTREMES_SQL = f"""
SELECT member_id, rank, outreach, 1 - p_stay_control AS prob_churn_if_ignored,
       1 - p_stay_treated AS prob_churn_if_treated, uplift_score, churn AS actual_churn
FROM ({RANKED_SQL})"""


def top_persuadables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 members with the highest predicted uplift."""
    return targeting.top_persuadables(scored_campaign(spark, data_dir))


TOP_PERSUADABLES_SQL = f"{_EXTREMES_SQL} WHERE rank <= 15"


def sleeping_dogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 members with the lowest predicted uplift, for whom outreach is most likely to cause churn."""
    return targeting.sleeping_dogs(scored_campaign(spark, data_dir))


SLEEPING_DOGS_SQL = f"{_EXTREMES_SQL} WHERE rank > members - 15"


def outreach_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Publish the ranked list of members to contact as CSV, then read it back."""
    output = output or new_work_folder(spark, "list")
    return targeting.publish_outreach_list(
        scored_campaign(spark, data_dir), share, output
    )


OUTREACH_LIST_SQL = f"""
SELECT member_id, uplift_score AS prioritization_score, rank FROM ({RANKED_SQL}) WHERE rank <= members * 0.65::DOUBLE"""


def net_saved_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate members saved at each campaign size, flagging the optimum and the zones on either side of it."""
    return targeting.curve_zones(
        targeting.campaign_curve(scored_campaign(spark, data_dir))
    )


NET_SAVED_CURVE_SQL = f"""
SELECT percent, n, n_treated, n_control, saved, percent = best AS is_optimum,
       percent <= best AS in_value_zone, percent >= best AS in_diminishing_zone
FROM (SELECT *, lift * n AS saved, first(percent) OVER (ORDER BY lift * n DESC, percent) AS best
      FROM ({list_effects_sql(CURVE_PERCENTS)}) WHERE n_treated > 20 AND n_control > 20)"""


def optimal_cutoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the campaign size that maximizes members saved and write the underlying ``campaign_curve``."""
    curve_df = targeting.campaign_curve(scored_campaign(spark, data_dir))
    stored_curve_df = write_table(
        curve_df,
        table_path(output or new_work_folder(spark, "cutoff"), "campaign_curve"),
    )
    return targeting.select_cutoff(stored_curve_df).drop("members")


OPTIMAL_CUTOFF_SQL = f"""
SELECT percent, n, saved, false AS used_fallback FROM ({NET_SAVED_CURVE_SQL}) WHERE is_optimum
UNION ALL SELECT 40, floor(count(*) * 0.4::DOUBLE)::BIGINT, 0, true FROM past_campaign
ORDER BY used_fallback LIMIT 1"""


def campaign_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit by campaign size for each ``campaign_costs`` scenario and flag the most profitable size."""
    curve_df = targeting.campaign_curve(scored_campaign(spark, data_dir))
    return targeting.profit_curve(
        curve_df, read_table(spark, data_dir, "campaign_costs")
    )


CAMPAIGN_PROFIT_CURVE_SQL = f"""
SELECT scenario, contact_cost, member_value, percent, n, saved, member_value * saved - contact_cost * n AS profit,
       profit > 0 AND row_number() OVER (PARTITION BY scenario ORDER BY profit DESC, percent) = 1 AS is_best
FROM ({NET_SAVED_CURVE_SQL}), campaign_costs
WHERE contact_cost >= 0 AND member_value >= 0 AND isfinite(contact_cost + member_value)"""


def cutoff_by_signup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a separate campaign size for each yearly signup cohort."""
    scored_df = scored_campaign(spark, data_dir).withColumn(
        "cohort", year_cohort(col("signup_date"))
    )
    return targeting.select_cutoff(
        targeting.campaign_curve(scored_df, ["cohort"]), ["cohort"]
    )


CUTOFF_BY_SIGNUP_YEAR_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY uplift_score DESC, member_id) AS rank,
           count(*) OVER (PARTITION BY cohort) AS members
    FROM (SELECT *, coalesce(year(signup_date)::VARCHAR, 'unknown') AS cohort FROM ({SCORED_SQL}))),
points AS (
    SELECT cohort, members, percent, floor(members * (percent / 100))::BIGINT AS n, {EFFECT_SQL}
    FROM ranked JOIN unnest({list(CURVE_PERCENTS)}) AS sizes(percent) ON rank <= members * (percent / 100)
    GROUP BY cohort, members, percent)
FROM (SELECT cohort, members, percent, n, lift * n AS saved, false AS used_fallback
      FROM points WHERE n_treated > 20 AND n_control > 20
      UNION SELECT cohort, members, 40, floor(members * 0.4::DOUBLE)::BIGINT, 0, true FROM ranked)
QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY used_fallback, saved DESC, percent) = 1"""


def topk_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed lift from outreach among the top-ranked members at 14 list sizes."""
    return targeting.topk_lift(scored_campaign(spark, data_dir))


TOPK_LIFT_SQL = f"SELECT * EXCLUDE (std_error) FROM ({list_effects_sql(LIFT_PERCENTS)})"


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Qini curve, with cumulative outcomes and gains at every score threshold."""
    return qini.qini_curve(scored_campaign(spark, data_dir))


def _qini_curve_sql(score: str) -> str:
    return f"""
    SELECT *, (control_churners * n_treated - treated_churners * n_control) / nullif(n_control, 0) AS qini,
           (control_churners / nullif(n_control, 0) - treated_churners / nullif(n_treated, 0))
               * (n_treated + n_control) AS saved
    FROM (SELECT DISTINCT {score} AS min_uplift,
                 (sum(outreach) OVER above)::BIGINT AS n_treated, (sum(1 - outreach) OVER above)::BIGINT AS n_control,
                 (sum(outreach * churn) OVER above)::BIGINT AS treated_churners,
                 (sum((1 - outreach) * churn) OVER above)::BIGINT AS control_churners
          FROM ({SCORED_SQL}) WINDOW above AS (ORDER BY {score} DESC))"""


QINI_CURVE_SQL = _qini_curve_sql("uplift_score")


def qini_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Qini coefficient, which is independent of campaign size, for the uplift and churn-risk rankings."""
    scores = create_map(
        lit("uplift"), "uplift_score", lit("risk"), -col("p_stay_control")
    )
    long_df = scored_campaign(spark, data_dir).select(
        "outreach", "churn", explode(scores).alias("ranking", "score")
    )
    return qini.qini_coefficient(
        long_df.withColumnRenamed("score", "uplift_score"), ["ranking"]
    )


QINI_COEFFICIENT_SQL = f"""
SELECT ranking, max(n) AS members,
       (sum(trapezium) / max(n) - arg_max(gain, n) / 2) / nullif(max(n_treated), 0) AS qini_coefficient
FROM (SELECT *, (n - lag(n, 1, 0) OVER along) * (gain + lag(gain, 1, 0) OVER along) / 2 AS trapezium
      FROM (SELECT *, n_treated + n_control AS n, coalesce(qini, 0) AS gain
            FROM (SELECT 'uplift' AS ranking, * FROM ({QINI_CURVE_SQL})
                  UNION ALL SELECT 'risk', * FROM ({_qini_curve_sql("-p_stay_control")})))
      WINDOW along AS (PARTITION BY ranking ORDER BY n))
GROUP BY ranking"""


def uplift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed uplift for each decile of the ranking."""
    return targeting.uplift_deciles(scored_campaign(spark, data_dir))


UPLIFT_DECILES_SQL = f"""
SELECT decile::INT AS decile, n_treated, n_control, predicted_uplift, lift AS observed_lift, std_error
FROM (SELECT decile, avg(uplift_score) AS predicted_uplift, {EFFECT_SQL}
      FROM range(1, 11) AS deciles(decile)
      LEFT JOIN ({RANKED_SQL}) ON rank > members * ((decile - 1) / 10) AND rank <= members * (decile / 10)
      GROUP BY decile)"""


def policy_value(
    spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Estimate the churn rate under five contact policies to compare uplift-based and risk-based targeting."""
    return targeting.policy_value(scored_campaign(spark, data_dir), share)


POLICY_VALUE_SQL = f"""
SELECT policy, count(*) FILTER (chosen) AS contacted,
       (if(contacted = 0, 0, contacted * avg(churn) FILTER (chosen AND outreach = 1))
        + if(contacted = count(chosen), 0,
             (count(chosen) - contacted) * avg(churn) FILTER (NOT chosen AND outreach = 0)))
       / nullif(count(chosen), 0) AS churn_rate
FROM (SELECT *, CASE policy WHEN 'nobody' THEN rank < 0 WHEN 'everybody' THEN rank > 0
                            WHEN 'positive_uplift' THEN uplift_score > 0
                            WHEN 'top_uplift' THEN rank <= members * 0.65::DOUBLE
                            ELSE risk_rank <= members * 0.65::DOUBLE END AS chosen
      FROM unnest(['nobody', 'everybody', 'positive_uplift', 'top_uplift', 'top_risk']) AS policies(policy)
      LEFT JOIN (SELECT *, row_number() OVER (ORDER BY p_stay_control, member_id) AS risk_rank
                 FROM ({RANKED_SQL})) ON true)
GROUP BY policy"""


def outreach_list_changes(
    spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Return the members added to or dropped from the outreach list after applying the feed's latest scores."""
    return feed.outreach_list_changes(
        scored_campaign(spark, data_dir),
        read_table(spark, data_dir, "score_deliveries"),
        share,
    )


OUTREACH_LIST_CHANGES_SQL = f"""
SELECT member_id, if(new_rank <= n, 'added', 'dropped') AS list_change, old_rank, new_rank
FROM (SELECT member_id, members * 0.65::DOUBLE AS n, rank AS old_rank,
             row_number() OVER (ORDER BY coalesce(fresh.uplift_score, own.uplift_score) DESC, member_id) AS new_rank
      FROM ({RANKED_SQL}) own LEFT JOIN ({CURRENT_DELIVERIES_SQL}) fresh USING (member_id))
WHERE (old_rank <= n) <> (new_rank <= n)"""


def approx_outreach_list(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.4
) -> DataFrame:
    """Select the approximate top ``share`` of members without a sort and write the ``threshold`` for new members."""
    scored_df = scored_campaign(spark, data_dir)
    [threshold] = approximate.score_thresholds(scored_df, [share])
    threshold_df = create_local_df(
        spark, [(share, threshold)], "share double, min_uplift double"
    )
    write_table(
        threshold_df,
        table_path(output or new_work_folder(spark, "threshold"), "threshold"),
    )
    return approximate.members_above(scored_df, threshold)


def approx_net_saved_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the members-saved curve without a sort, with a reusable score threshold per campaign size."""
    return approximate.approx_net_saved_curve(scored_campaign(spark, data_dir))


def bootstrap_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the observed lift at ten list sizes."""
    return bootstrap.lift_intervals(scored_campaign(spark, data_dir))


def bootstrap_cutoff_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cutoff stability as how often each campaign size is optimal across bootstrap resamples."""
    return bootstrap.cutoff_stability(scored_campaign(spark, data_dir))
