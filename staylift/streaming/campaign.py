"""Streaming jobs that track the scores and outcomes of a running campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from staylift.evaluation.feed import latest_delivery, rejection_reason
from staylift.functions.arms import (
    ARM_COUNTS,
    arm_counts,
    total_arm_size,
    lift,
    members_saved,
)
from staylift.functions.scores import uplift
from staylift.sources.schemas import get_schema_ddl
from staylift.sources.stored import BucketedTable
from staylift.sources.tables import table_path
from staylift.streaming.runner import (
    deduplicate_stream,
    start_merge_query,
    stream_writer,
)

LATEST_SCHEMA = "member_id bigint, delivery_id bigint, scored_at timestamp, uplift_score double, deliveries bigint"
LIFT_SCHEMA = "band int, band_members bigint, n_treated bigint, n_control bigint, lift double, saved double"
BANDS_PER_UNIT = 20


class LatestScores:
    """Tracks each member's latest score delivery and count of distinct valid deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._scores = BucketedTable(
            spark, f"{folder}/scores", LATEST_SCHEMA, ["member_id"]
        )

    def start(
        self, deliveries: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start two queries: one upserts the latest scores, and one quarantines invalid rows."""
        latest_df = (
            deduplicate_stream(
                deliveries.filter(rejection_reason().isNull()), key=["delivery_id"]
            )
            .groupBy("member_id")
            .agg(latest_delivery().alias("current"), count("*").alias("deliveries"))
            .select("member_id", "current.*", "deliveries")
        )
        rejected_df = deliveries.withColumn("reason", rejection_reason()).filter(
            col("reason").isNotNull()
        )
        quarantine_writer = stream_writer(
            rejected_df, f"{self._folder}/unusable_checkpoint", trigger_interval
        )
        return [
            start_merge_query(
                latest_df,
                self._scores.upsert,
                self._scores,
                self._folder,
                trigger_interval,
            ),
            quarantine_writer.start(table_path(self._folder, "unusable"), "parquet"),
        ]

    def read(self) -> DataFrame:
        """Return one row per member with a valid delivery."""
        return self._scores.read()

    def unusable(self) -> DataFrame:
        """Return the quarantined rows with their rejection ``reason``."""
        schema = f"{get_schema_ddl('score_deliveries')}, reason string"
        return self._spark.read.schema(schema).parquet(
            table_path(self._folder, "unusable")
        )


class CampaignLift:
    """Tracks observed lift and members saved as outcomes arrive, cumulative from the highest uplift band down."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._report = BucketedTable(
            spark, f"{folder}/report", LIFT_SCHEMA, ["band"], buckets=1
        )

    def start(
        self, outcomes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of scored members with outcomes, overwriting the report after each micro-batch."""
        band_counts_df = outcomes.groupBy(
            floor(BANDS_PER_UNIT * uplift()).cast("int").alias("own_band")
        ).agg(*arm_counts())

        def write_report(batch_id: int, batch_df: DataFrame) -> None:
            self._report.replace(batch_id, _cumulative_lift(batch_df))

        return start_merge_query(
            band_counts_df,
            write_report,
            self._report,
            self._folder,
            trigger_interval,
            "complete",
        )

    def read(self) -> DataFrame:
        """Return the latest report. Lift and members saved are null where an arm is too small."""
        return self._report.read()


def _cumulative_lift(band_counts_df: DataFrame) -> DataFrame:
    """Compute lift over each band and all higher bands.

    Each band is exploded into itself and all lower bands. Uplift lies in [-1, 1], so there are at most 41.
    """
    band_members = F.sum(when(col("band") == col("own_band"), total_arm_size()))
    return (
        band_counts_df.withColumn(
            "band", explode(sequence(lit(-BANDS_PER_UNIT), "own_band"))
        )
        .groupBy("band")
        .agg(
            band_members.alias("band_members"),
            *(F.sum(name).alias(name) for name in ARM_COUNTS),
        )
        .filter(col("band_members") > 0)
        .withColumns(
            {
                "lift": when(members_saved().isNotNull(), lift()),
                "saved": members_saved(),
            }
        )
    )
