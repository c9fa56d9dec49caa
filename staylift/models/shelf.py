"""Versioned policy registry with a single live version."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staylift.errors import InputError
from staylift.evaluation.targeting import decide_contacts
from staylift.functions.arms import arm_counts, members_saved
from staylift.functions.scores import STAY_PROBABILITIES
from staylift.functions.times import OBSERVATION_END
from staylift.models.policy import Policy
from staylift.operators.reshape import union_all
from staylift.session import parallel_map, materialize
from staylift.sources.folders import SharedPath, publishing
from staylift.sources.tables import Logs


class PolicyRegistry:
    """Stores all policy versions under ``folder``, along with an append-only promotion log.

    Versions are published atomically and are immutable. Promotion creates one empty marker file as the
    last step of a refresh, so an interrupted refresh always leaves a complete version live.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = SharedPath(spark, folder)

    def live_version(self) -> int | None:
        """Return the version that scoring runs should load, or None if none has been promoted."""
        markers = (self._root / "live").child_names()
        return int(markers[-1].partition("-")[2]) if markers else None

    def folder_of(self, version: int) -> str:
        """Return the path to pass to ``Policy.load`` for a version."""
        return str(self._root / f"versions/{version}/policy")

    def add(self, policy: Policy, training_size: int) -> int:
        """Register a policy and its training set size as the next version, without promoting it."""
        version = 1 + sum(
            name.isdigit() for name in (self._root / "versions").child_names()
        )
        with publishing(
            self._spark, str(self._root / f"versions/{version}")
        ) as staging_dir:
            policy.save(f"{staging_dir}/policy")
            SharedPath(self._spark, f"{staging_dir}/training.json").write_json(
                {"members": training_size}
            )
        return version

    def put_live(self, version: int) -> None:
        """Promote a registered version to live. Also used to roll back."""
        if not SharedPath(self._spark, self.folder_of(version)).exists():
            raise InputError(f"{self._root} holds no version {version}")
        (
            self._root / f"live/{(self._root / 'live').child_count():010d}-{version}"
        ).touch()

    def contest(
        self,
        challenger: int,
        holdout: DataFrame,
        logs: Logs,
        as_of: date = OBSERVATION_END,
    ) -> DataFrame:
        """Evaluate the stored champion and challenger, and promote the challenger if it saves strictly more members.

        If either estimate is missing, the champion stays live. The comparison and the decision are written to
        ``contests/<challenger>``. Returns the comparison, with one row per version and labelled ``holdout`` member.
        """
        champion = self.live_version()
        if champion is None:
            raise InputError(f"no version in {self._root} is live")
        results = parallel_map(
            self._spark,
            lambda v: self._judge(v, holdout, logs, as_of),
            [champion, challenger],
        )
        scores, (current_saved, new_saved) = zip(*results)
        winner = (
            challenger
            if None not in (current_saved, new_saved) and new_saved > current_saved
            else champion
        )

        folder = str(self._root / f"contests/{challenger}")
        comparison = union_all(scores).withColumn("is_live", col("version") == winner)
        with publishing(self._spark, folder) as staging_dir:
            comparison.write.parquet(f"{staging_dir}/comparison.parquet")
            decision = {
                "members_saved": {champion: current_saved, challenger: new_saved},
                "live": winner,
            }
            SharedPath(self._spark, f"{staging_dir}/decision.json").write_json(decision)
        if winner != champion:
            self.put_live(winner)
        return self._spark.read.schema(comparison.schema).parquet(
            f"{folder}/comparison.parquet"
        )

    def _judge(
        self, version: int, holdout: DataFrame, logs: Logs, as_of: date
    ) -> tuple[DataFrame, float | None]:
        policy = Policy.load(self._spark, self.folder_of(version))
        scores = materialize(policy.score(holdout, logs, as_of))
        ranked = decide_contacts(
            scores.select("member_id", "outreach", "churn", "uplift_score"),
            policy.share,
        )
        [saved] = (
            ranked.filter("contact").agg(*arm_counts()).select(members_saved()).first()
        )
        training_size = (self._root / f"versions/{version}/training.json").read_json()[
            "members"
        ]
        result_df = scores.select(
            lit(version).alias("version"),
            "member_id",
            "outreach",
            "churn",
            lit(training_size).cast("bigint").alias("trained_on"),
            "risk_ratio",
            *STAY_PROBABILITIES,
            lit(saved).cast("double").alias("saved"),
        )
        return result_df, saved
