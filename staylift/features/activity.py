"""Per-member summaries of the activity logs.

Each log row is first mapped to *facts*: counts aggregated by sum and timestamps aggregated by max.
Summaries use the same measure columns as facts, so ``aggregate_facts`` supports batch runs,
streaming and incremental merges into a stored summary. Partial aggregation before the shuffle
prevents high-volume members from causing data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from staylift.features.titles import flag_visits
from staylift.functions.times import OBSERVATION_END, as_utc_timestamp, days_before
from staylift.operators.reshape import union_all
from staylift.sources.tables import Logs

MEASURES = (
    "total_sessions",
    "last_session_at",
    "total_claims",
    "unique_diagnoses",
    "last_claim_at",
    "total_web_visits",
    "total_risk_visits",
    "total_health_visits",
    "last_visit_at",
)
RECENCIES = {
    "last_session_at": "days_since_last_session",
    "last_claim_at": "days_since_last_claim",
    "last_visit_at": "days_since_last_web",
}
COUNTS = tuple(name for name in MEASURES if name not in RECENCIES)


def session_facts(app_usage_df: DataFrame) -> DataFrame:
    """Add session measures. Rows with a null event type are not counted but still affect recency."""
    return app_usage_df.withColumns(
        {
            "total_sessions": _non_null_indicator("event_type"),
            "last_session_at": as_utc_timestamp(app_usage_df, "event_time"),
        }
    )


def claim_facts(claims_df: DataFrame) -> DataFrame:
    """Add claim measures. Rows with a null ICD code are not counted but still affect recency."""
    return claims_df.withColumns(
        {
            "total_claims": _non_null_indicator("icd_code"),
            "last_claim_at": as_utc_timestamp(claims_df, "diagnosis_date"),
        }
    )


def diagnosis_facts(distinct_codes_df: DataFrame) -> DataFrame:
    """Add the ``unique_diagnoses`` measure. The input must be deduplicated on ``member_id`` and ``icd_code``."""
    return distinct_codes_df.withColumn(
        "unique_diagnoses", _non_null_indicator("icd_code")
    )


def visit_facts(
    web_visits_df: DataFrame, risk_titles_df: DataFrame | None = None
) -> DataFrame:
    """Add visit measures, counting non-null titles. If risk titles are given, flag every row as risk or health."""
    facts_df = web_visits_df.withColumns(
        {
            "total_web_visits": _non_null_indicator("title"),
            "last_visit_at": as_utc_timestamp(web_visits_df, "event_time"),
        }
    )
    if risk_titles_df is None:
        return facts_df
    flagged_df = flag_visits(facts_df, risk_titles_df)
    return flagged_df.withColumnsRenamed(
        {"is_risk": "total_risk_visits", "is_health": "total_health_visits"}
    )


def aggregate_facts(*fact_dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the measures present in facts or summaries per member and ``by`` group, dropping null member IDs."""
    group_cols = ["member_id", *by]
    combined_df = union_all(
        df.select(*group_cols, *(name for name in MEASURES if name in df.columns))
        for df in fact_dfs
    )
    agg_exprs = [
        (F.max(name) if name in RECENCIES else coalesce(F.sum(name), lit(0))).alias(
            name
        )
        for name in MEASURES
        if name in combined_df.columns
    ]
    return (
        combined_df.filter(col("member_id").isNotNull())
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def claims_by_code(claims_df: DataFrame) -> DataFrame:
    """Aggregate claims per member and ICD code, so claim and distinct diagnosis counts need only one scan."""
    return diagnosis_facts(aggregate_facts(claim_facts(claims_df), by=["icd_code"]))


def summarize_logs(logs: Logs, risk_titles_df: DataFrame) -> DataFrame:
    """Compute all ``MEASURES`` for each member who appears in any log."""
    return aggregate_facts(
        session_facts(logs.app_usage),
        claims_by_code(logs.claims),
        visit_facts(logs.web_visits, risk_titles_df),
    )


def with_recencies(
    summary_df: DataFrame, as_of: Column | date = OBSERVATION_END
) -> DataFrame:
    """Replace each last-activity timestamp with the number of whole days from it to ``as_of``."""
    return summary_df.select(
        *(
            (
                days_before(col(name), as_of).alias(RECENCIES[name])
                if name in RECENCIES
                else name
            )
            for name in summary_df.columns
        )
    )


def app_activity(app_usage_df: DataFrame, as_of: date = OBSERVATION_END) -> DataFrame:
    """Return each member's session count and days since their last app event."""
    return with_recencies(aggregate_facts(session_facts(app_usage_df)), as_of)


def claim_activity(claims_df: DataFrame, as_of: date = OBSERVATION_END) -> DataFrame:
    """Return each member's claim count, distinct diagnosis count and days since their last diagnosis."""
    return with_recencies(aggregate_facts(claims_by_code(claims_df)), as_of)


def web_activity(
    web_visits_df: DataFrame,
    risk_titles_df: DataFrame | None = None,
    as_of: date = OBSERVATION_END,
) -> DataFrame:
    """Return each member's visit count and recency, plus risk and health counts if risk titles are given."""
    return with_recencies(
        aggregate_facts(visit_facts(web_visits_df, risk_titles_df)), as_of
    )


def _non_null_indicator(col_name: str) -> Column:
    return col(col_name).isNotNull().cast("bigint")
