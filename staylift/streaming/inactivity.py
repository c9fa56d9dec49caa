"""Streaming alerts for members who become inactive in the app."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from staylift.functions.times import (
    MICROS_PER_DAY,
    OBSERVATION_END,
    floor_divide,
    utc_midnight,
)
from staylift.session import materialize
from staylift.sources.stored import BucketedTable
from staylift.streaming.runner import start_merge_query

PERIOD_SCHEMA = "member_id bigint, period bigint, first_at timestamp, last_at timestamp"
ALERT_SCHEMA = "member_id bigint, last_seen_at timestamp, returned_at timestamp, is_withdrawn boolean"
SILENT_DAYS = 14


class InactivityAlerts:
    """Emits one alert per inactivity gap longer than ``inactivity_days``; ``returned_at`` is null while it is open.

    Events are grouped into tumbling windows (periods) of that length. No such gap fits inside one
    window, so only a member's first and last event per window are stored, regardless of event volume.
    A late event inside a reported gap shortens, splits or withdraws the alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inactivity_days: int = SILENT_DAYS,
        as_of: date = OBSERVATION_END,
    ):
        self._folder = folder
        self._limit = inactivity_days * MICROS_PER_DAY
        self._end = utc_midnight(as_of)
        self._periods = BucketedTable(
            spark, f"{folder}/periods", PERIOD_SCHEMA, ["member_id", "period"]
        )
        self._alerts = BucketedTable(
            spark, f"{folder}/alerts", ALERT_SCHEMA, ["member_id", "last_seen_at"]
        )

    def start(
        self, app_usage: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of app events. Every event type counts as activity."""
        periods_df = (
            app_usage.filter(
                col("member_id").isNotNull() & (col("event_time") <= self._end)
            )
            .groupBy(
                "member_id",
                floor_divide(unix_micros("event_time"), self._limit).alias("period"),
            )
            .agg(
                F.min("event_time").alias("first_at"),
                F.max("event_time").alias("last_at"),
            )
        )
        return start_merge_query(
            periods_df, self._merge, self._alerts, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return all open and closed alerts that have not been withdrawn."""
        return self._standing()

    def _standing(self, members_df: DataFrame | None = None) -> DataFrame:
        return (
            self._alerts.read(members_df)
            .filter(~col("is_withdrawn"))
            .drop("is_withdrawn")
        )

    def _merge(self, batch_id: int, periods_df: DataFrame) -> None:
        updated_periods_df = materialize(periods_df)
        self._periods.upsert(batch_id, updated_periods_df)
        members_df = updated_periods_df.select("member_id")
        gaps_df = self._silences(self._periods.read(members_df)).withColumn(
            "holds", lit(True)
        )
        existing_alerts_df = self._standing(members_df).select(
            "member_id", "last_seen_at", struct("returned_at").alias("reported")
        )
        is_unchanged = (
            col("holds")
            & isnotnull("reported")
            & col("returned_at").eqNullSafe(col("reported.returned_at"))
        )
        changes_df = gaps_df.join(
            existing_alerts_df, ["member_id", "last_seen_at"], "full"
        ).filter(~is_unchanged.eqNullSafe(True))
        self._alerts.upsert(
            batch_id, changes_df.withColumn("is_withdrawn", isnull("holds"))
        )

    def _silences(self, periods_df: DataFrame) -> DataFrame:
        next_event_at = lead("first_at").over(
            Window.partitionBy("member_id").orderBy("period")
        )
        gaps_df = periods_df.select(
            "member_id",
            col("last_at").alias("last_seen_at"),
            next_event_at.alias("returned_at"),
        )
        return gaps_df.filter(
            unix_micros(coalesce("returned_at", self._end))
            - unix_micros("last_seen_at")
            > self._limit
        )
