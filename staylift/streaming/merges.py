"""Idempotent, order-independent merges of named batches into stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from staylift.features.activity import (
    claim_facts,
    aggregate_facts,
    diagnosis_facts,
    session_facts,
    visit_facts,
)
from staylift.functions.times import utc_date
from staylift.session import materialize
from staylift.sources.schemas import get_column_types, get_schema_ddl
from staylift.sources.stored import BucketedTable
from staylift.sources.tables import Logs, append_batch, read_batches, table_path

SUMMARY_SCHEMA = (
    "member_id bigint, total_sessions bigint, last_session_at timestamp, total_claims bigint, "
    "unique_diagnoses bigint, last_claim_at timestamp, total_web_visits bigint, last_visit_at timestamp"
)


class StoredRoster:
    """A roster table maintained from change records (inserts, updates and deletes).

    Each row stores the member's latest change, and deleted members are retained as tombstones,
    so a late-arriving older change cannot overwrite newer state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._invalid = table_path(folder, "invalid_changes")
        self._members = BucketedTable(
            spark, f"{folder}/members", get_schema_ddl("roster_changes"), ["member_id"]
        )

    def seed(self, roster: DataFrame) -> None:
        """Store the initial roster. Its rows have no change timestamp, so any valid change overrides them."""
        self._apply("first roster", _to_change_records(roster))

    def merge(self, batch_id: str | int, changes_df: DataFrame) -> None:
        """Apply a batch's valid changes and quarantine the rest with a rejection reason."""
        validated_df = changes_df.withColumn("reason", _invalid_reason())
        append_batch(validated_df.filter(isnotnull("reason")), self._invalid, batch_id)
        self._apply(f"changes {batch_id}", validated_df.filter(isnull("reason")))

    def read(self) -> DataFrame:
        """Return the current members, each with the ``change_id`` of their latest change, if any."""
        return _drop_tombstones(self._members.read())

    def invalid_changes(self) -> DataFrame:
        """Return the quarantined changes with their ``reason`` and ``batch``."""
        return read_batches(
            self._spark,
            self._invalid,
            f"{get_schema_ddl('roster_changes')}, reason string",
        )

    def _apply(self, batch_id: str, changes_df: DataFrame) -> None:
        if self._members.has(batch_id):
            return
        self._members.upsert(
            batch_id,
            _get_latest_changes(
                self._members.read(changes_df.select("member_id")), changes_df
            ),
        )


def apply_roster_changes(roster: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply all valid changes in one pass, giving the same result as ``StoredRoster`` without persisting anything."""
    return _drop_tombstones(
        _get_latest_changes(
            _to_change_records(roster), changes_df.filter(_invalid_reason().isNull())
        )
    )


def _to_change_records(roster: DataFrame) -> DataFrame:
    return roster.withColumns(
        {"change_id": lit(None), "changed_at": lit(None), "is_removal": lit(False)}
    )


def _get_latest_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return each member's latest change by ``changed_at``, breaking ties by ``change_id``."""
    columns = get_column_types("roster_changes")
    latest_change = max_by(struct(*columns), struct("changed_at", "change_id"))
    combined_df = existing_df.select(*columns).unionByName(incoming_df.select(*columns))
    return (
        combined_df.groupBy("member_id").agg(latest_change.alias("row")).select("row.*")
    )


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter(~col("is_removal")).select(
        "member_id", "signup_date", "churn", "outreach", "change_id"
    )


def _invalid_reason() -> Column:
    has_valid_flags = col("churn").isin(0, 1) & col("outreach").isin(0, 1)
    return (
        when(isnull("member_id"), "null_member")
        .when(isnull("changed_at"), "null_time")
        .when(~col("is_removal") & ~has_valid_flags.eqNullSafe(True), "bad_flag")
    )


class ActivitySummary:
    """Maintains per-member counts and latest event times across all merged log batches.

    Distinct diagnosis counts are not additive across batches, so the (member, code) pairs seen so far
    are stored alongside the summary. Log rows from earlier batches are never reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._codes = BucketedTable(
            spark,
            f"{folder}/diagnoses",
            "member_id bigint, icd_code string",
            ["member_id", "icd_code"],
        )
        self._summary = BucketedTable(
            spark, f"{folder}/summary", SUMMARY_SCHEMA, ["member_id"]
        )

    def merge(self, batch_id: str | int, logs: Logs) -> None:
        """Merge one batch of the three logs, upserting only the affected members."""
        if self._summary.has(batch_id):
            return
        claims_df = materialize(
            aggregate_facts(claim_facts(logs.claims), by=["icd_code"])
        )
        codes_df = claims_df.select("member_id", "icd_code").dropna()
        self._codes.upsert(
            batch_id,
            codes_df.join(
                self._codes.read(codes_df.select("member_id")),
                codes_df.columns,
                "left_anti",
            ),
        )
        new_codes_df = diagnosis_facts(self._codes.written_by(batch_id))
        deltas_df = materialize(
            aggregate_facts(
                session_facts(logs.app_usage),
                claims_df,
                new_codes_df,
                visit_facts(logs.web_visits),
            )
        )
        self._summary.upsert(
            batch_id,
            aggregate_facts(
                deltas_df, self._summary.read(deltas_df.select("member_id"))
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per member seen in any log."""
        summary_df = self._summary.read().withColumn(
            "last_claim_at", utc_date(col("last_claim_at"))
        )
        return summary_df.withColumnRenamed("last_claim_at", "last_claim_on")
