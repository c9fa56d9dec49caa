"""Point-in-time features for multiple historical dates, computed in a single pass over the logs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from staylift.features.activity import (
    claim_facts,
    aggregate_facts,
    diagnosis_facts,
    session_facts,
    visit_facts,
    with_recencies,
)
from staylift.features.table import fill_defaults, select_features, tenure_days
from staylift.functions.times import utc_midnight
from staylift.sources.folders import SharedPath, staging_path, archive_existing_output
from staylift.sources.tables import Logs


def backfill_features(
    roster_df: DataFrame, logs: Logs, risk_titles_df: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Build features per ``as_of`` date for members signed up by then, using only strictly earlier log rows.

    Each log row is aggregated once, under the first ``as_of`` date after it. Only the aggregates,
    not the raw rows, are then replicated to later dates.
    """
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("a backfill needs at least one date")

    def assign_first_as_of(facts_df: DataFrame, timestamp_col: str) -> DataFrame:
        return facts_df.filter(col(timestamp_col) < utc_midnight(dates[-1])).withColumn(
            "as_of", _first_date_after(timestamp_col, dates)
        )

    def carry_forward(summary_df: DataFrame) -> DataFrame:
        exploded_df = summary_df.withColumnRenamed("as_of", "seen_from").withColumn(
            "as_of", explode(lit(dates))
        )
        return exploded_df.filter(col("as_of") >= col("seen_from"))

    events_df = aggregate_facts(
        assign_first_as_of(session_facts(logs.app_usage), "last_session_at"),
        assign_first_as_of(
            visit_facts(logs.web_visits, risk_titles_df), "last_visit_at"
        ),
        by=["as_of"],
    )
    incremental_claims_df = aggregate_facts(
        assign_first_as_of(claim_facts(logs.claims), "last_claim_at"),
        by=["icd_code", "as_of"],
    )
    cumulative_claims_df = diagnosis_facts(
        aggregate_facts(carry_forward(incremental_claims_df), by=["icd_code", "as_of"])
    )
    activity_df = with_recencies(
        aggregate_facts(carry_forward(events_df), cumulative_claims_df, by=["as_of"]),
        col("as_of"),
    )

    member_dates_df = roster_df.withColumn("as_of", explode(lit(dates)))
    members_df = member_dates_df.select(
        "member_id", "as_of", tenure_days(member_dates_df, col("as_of"))
    ).filter(col("tenure_days") >= 0)
    return select_features(
        fill_defaults(members_df.join(activity_df, ["member_id", "as_of"], "left"))
    )


def write_backfill(
    features_df: DataFrame, dates: Iterable[date], path: str
) -> DataFrame:
    """Write features partitioned by ``as_of``, replacing only the partitions for ``dates``; return the full table."""
    spark = features_df.sparkSession
    table_dir = SharedPath(spark, path)
    staging_dir = staging_path(table_dir)
    features_df.write.partitionBy("as_of").parquet(str(staging_dir))
    for partition in {f"as_of={as_of}" for as_of in dates}:
        archive_existing_output(table_dir / partition)
        if (staging_dir / partition).exists():
            (staging_dir / partition).move_to(table_dir / partition)
    staging_dir.delete()
    return (
        spark.read.schema(features_df.schema).parquet(path).select(*features_df.columns)
    )


def _first_date_after(timestamp_col: str, dates: list[date]) -> Column:
    return coalesce(
        *(when(col(timestamp_col) < utc_midnight(as_of), lit(as_of)) for as_of in dates)
    )
