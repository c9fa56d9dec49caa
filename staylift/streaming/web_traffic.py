"""Streaming aggregations over web visits: daily traffic and correlations between titles and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from staylift.features.titles import flag_visits
from staylift.functions.times import utc_date
from staylift.operators.correlation import (
    ChurnTotals,
    member_item_counts,
    to_wide_integer,
)
from staylift.operators.reshape import union_all
from staylift.session import materialize
from staylift.sources.stored import BucketedTable
from staylift.streaming.runner import deduplicate_stream, start_merge_query

TRAFFIC_SCHEMA = "visit_date date, visits bigint, risk_visits bigint, members bigint, risk_members bigint"
READER_SCHEMA = (
    "member_id bigint, title string, churn int, visits bigint, earlier_visits bigint"
)
TITLE_SCHEMA = (
    "title string, visitors bigint, sum_x bigint, sum_xx decimal(38,0), sum_xy bigint, "
    "correlation double, is_risk boolean"
)


class DailyRiskTraffic:
    """Counts visits and exact distinct members per UTC day, overall and on risk pages."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._days = BucketedTable(
            spark, f"{folder}/days", TRAFFIC_SCHEMA, ["visit_date"], buckets=1
        )

    def start(
        self,
        web_visits: DataFrame,
        risk_titles: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Consume a stream of visits. A late visit updates the row for its event date."""
        flagged_df = flag_visits(
            web_visits.filter(col("event_time").isNotNull()), risk_titles
        )
        dated_df = flagged_df.withColumn("visit_date", utc_date(col("event_time")))
        visits_df = dated_df.select(
            "visit_date", lit(1).alias("visits"), col("is_risk").alias("risk_visits")
        )
        # A risk visit explodes into two rows: one for the overall member count (0) and one for the risk count (1).
        visit_type = explode(sequence(lit(0), "is_risk")).alias("risk_members")
        member_visits_df = dated_df.filter(col("member_id").isNotNull()).select(
            "visit_date", "member_id", visit_type
        )
        members_df = deduplicate_stream(member_visits_df).withColumn(
            "members", 1 - col("risk_members")
        )
        count_columns = ("visits", "risk_visits", "members", "risk_members")
        agg_exprs = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns
        ]
        daily_df = (
            union_all([visits_df, members_df.drop("member_id")])
            .groupBy("visit_date")
            .agg(*agg_exprs)
        )
        return start_merge_query(
            daily_df, self._days.upsert, self._days, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return one row per day with at least one visit."""
        return self._days.read()


class TitleCorrelations:
    """Tracks each title's correlation with churn over a fixed roster and derives the current risk titles.

    Each micro-batch increments the stored visit counts of its (member, title) pairs, then adds the
    resulting deltas to each title's running sums. Earlier visits are never reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._readers = BucketedTable(
            spark, f"{folder}/readers", READER_SCHEMA, ["member_id", "title"]
        )
        self._titles = BucketedTable(
            spark, f"{folder}/titles", TITLE_SCHEMA, ["title"], buckets=1
        )

    def start(
        self,
        web_visits: DataFrame,
        roster: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Consume a stream of visits, updating the correlations after each micro-batch."""
        totals = ChurnTotals.of(roster)

        def merge_batch(batch_id: int, batch_df: DataFrame) -> None:
            self._readers.upsert(batch_id, self._raised_counts(batch_df, roster))
            sums_df = self._raised_sums(self._readers.written_by(batch_id))
            derived_columns = {
                "correlation": totals.correlation(),
                "is_risk": totals.covariance() > 0,
            }
            self._titles.replace(batch_id, sums_df.withColumns(derived_columns))

        visits_df = web_visits.select("member_id", "title")
        return start_merge_query(
            visits_df,
            merge_batch,
            self._titles,
            self._folder,
            trigger_interval,
            "append",
        )

    def read(self) -> DataFrame:
        """Return one row per title visited by a roster member."""
        return self._titles.read().select("title", "visitors", "correlation", "is_risk")

    def risk_titles(self) -> DataFrame:
        """Return the current risk titles for use in building features."""
        return self.read().filter("is_risk").select("title")

    def _raised_counts(self, visits_df: DataFrame, roster: DataFrame) -> DataFrame:
        join_keys = ["member_id", "title"]
        batch_counts_df = materialize(
            member_item_counts(visits_df, "title").join(
                roster.select("member_id", "churn"), "member_id"
            )
        )
        previous_visits = coalesce("visits", lit(0))
        joined_df = batch_counts_df.join(
            self._readers.read(batch_counts_df.select(*join_keys)).select(
                *join_keys, "visits"
            ),
            join_keys,
            "left",
        )
        return joined_df.select(
            *join_keys,
            "churn",
            (previous_visits + col("x")).alias("visits"),
            previous_visits.alias("earlier_visits"),
        )

    def _raised_sums(self, counts_df: DataFrame) -> DataFrame:
        current_visits = col("visits")
        previous_visits = col("earlier_visits")
        deltas = {
            "visitors": (previous_visits == 0).cast("bigint"),
            "sum_x": current_visits - previous_visits,
            "sum_xx": to_wide_integer(current_visits - previous_visits)
            * (current_visits + previous_visits),
            "sum_xy": (current_visits - previous_visits) * col("churn"),
        }
        partial_sums = (
            df.select("title", *deltas)
            for df in (counts_df.withColumns(deltas), self._titles.read())
        )
        return (
            union_all(partial_sums)
            .groupBy("title")
            .agg(*(F.sum(name).alias(name) for name in deltas))
        )
