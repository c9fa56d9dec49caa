"""Member features and scores computed from streaming logs and a streaming roster."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylift.features.activity import (
    claim_facts,
    aggregate_facts,
    diagnosis_facts,
    session_facts,
    visit_facts,
)
from staylift.features.table import (
    FEATURE_INPUTS,
    FEATURE_SCHEMA,
    summarize_feature_activity,
    features_from_activity,
)
from staylift.functions.times import OBSERVATION_END
from staylift.models.policy import Policy
from staylift.operators.lookup import semi_join
from staylift.session import create_local_df, materialize
from staylift.sources.folders import SharedPath, publish_copy
from staylift.sources.stored import BucketedTable
from staylift.sources.tables import (
    Logs,
    append_batch,
    read_batches,
    table_path,
    write_table,
)
from staylift.streaming.runner import (
    deduplicate_stream,
    start_merge_query,
    stream_writer,
)

SCORE_SCHEMA = f"member_id bigint, {FEATURE_SCHEMA}, p_stay_control double, p_stay_treated double, uplift_score double"


class MemberFeatures:
    """Incrementally maintains every roster member's features from the three activity logs.

    Running totals are held in streaming state, and each micro-batch upserts only the affected members.
    Visits are flagged at aggregation time, so changing the roster or risk titles requires a new folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._features = BucketedTable(
            spark,
            f"{folder}/features",
            f"member_id bigint, {FEATURE_SCHEMA}",
            ["member_id"],
        )

    def start(
        self,
        streams: Logs,
        roster: DataFrame,
        risk_titles: DataFrame,
        as_of: date = OBSERVATION_END,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Consume the log streams. Members are initialized with zero-activity features."""
        activity_df = aggregate_facts(
            session_facts(streams.app_usage),
            claim_facts(streams.claims),
            diagnosis_facts(
                deduplicate_stream(
                    streams.claims.select("member_id", "icd_code").dropna()
                )
            ),
            visit_facts(streams.web_visits, risk_titles),
        ).select("member_id", *FEATURE_INPUTS)
        empty_activity_df = create_local_df(self._spark, [], activity_df.schema.toDDL())
        self._features.replace(
            "roster", features_from_activity(roster, empty_activity_df, as_of)
        )

        def upsert_features(batch_id: int, batch_df: DataFrame) -> None:
            updated_totals_df = materialize(batch_df)
            members_df = semi_join(roster, updated_totals_df.select("member_id"))
            self._features.upsert(
                batch_id, features_from_activity(members_df, updated_totals_df, as_of)
            )

        return start_merge_query(
            activity_df, upsert_features, self._features, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self._features.read()


class MemberScorer:
    """Scores each member once with a saved policy as roster rows arrive.

    The first run snapshots the policy and a summary of the logs into ``folder``. Restarts reuse
    those snapshots, so scores stay comparable even if the policy has since been retrained.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._scores = table_path(folder, "scores")

    def start(
        self,
        roster_stream: DataFrame,
        policy_folder: str,
        logs: Logs,
        as_of: date = OBSERVATION_END,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring a stream of ``member_id`` and ``signup_date`` rows."""
        pinned_policy_path = f"{self._folder}/policy"
        activity_path = table_path(self._folder, "activity")
        if not SharedPath(self._spark, pinned_policy_path).exists():
            publish_copy(self._spark, policy_folder, pinned_policy_path)
        policy = Policy.load(self._spark, pinned_policy_path)
        if not SharedPath(self._spark, activity_path).exists():
            write_table(
                summarize_feature_activity(logs, policy.risk_titles), activity_path
            )
        activity_df = self._spark.read.parquet(activity_path)

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            members_df = materialize(batch_df)
            features_df = features_from_activity(
                members_df,
                semi_join(activity_df, members_df.select("member_id")),
                as_of,
            )
            append_batch(policy.learner.score(features_df), self._scores, batch_id)

        new_members_df = deduplicate_stream(
            roster_stream.select("member_id", "signup_date").dropna(subset="member_id"),
            ["member_id"],
        )
        return (
            stream_writer(
                new_members_df, f"{self._folder}/checkpoint", trigger_interval
            )
            .foreachBatch(score_batch)
            .start()
        )

    def read(self) -> DataFrame:
        """Return the features and scores of all members scored so far."""
        return read_batches(self._spark, self._scores, SCORE_SCHEMA).drop("batch")
