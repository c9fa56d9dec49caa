"""Training data preparation: column roles, class weights and stratified folds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, try_divide, when, xxhash64

from staylift.errors import TrainingDataError
from staylift.features.table import FEATURES
from staylift.functions.arms import ARM_NAMES, CONTROL, TREATED
from staylift.operators.ordering import with_rank
from staylift.session import materialize
from staylift.sources.schemas import require_columns, require_unique_member_ids

DEFAULT_SEED = 42
OOF_FOLDS = 5
TUNING_FOLDS = 3


@dataclass(frozen=True)
class ColumnRoles:
    """Names of a table's feature, member key, treatment and outcome columns."""

    features: Sequence[str] = FEATURES
    key: str = "member_id"
    treatment: str = "outreach"
    outcome: str = "churn"


@dataclass(frozen=True)
class ClassSizes:
    """Member counts per ``(outreach, churn)`` class. In every method, an arm of None means both arms."""

    counts: Counter

    @classmethod
    def of(cls, members: DataFrame) -> ClassSizes:
        """Count members in the four classes. Raise if any treatment or outcome is not 0 or 1."""
        label_cols = [
            when(col(name).isin(0, 1), col(name)) for name in ("outreach", "churn")
        ]
        counts = Counter(
            {
                (arm, churn): n
                for arm, churn, n in members.groupBy(*label_cols).count().collect()
            }
        )
        invalid_count = sum(n for labels, n in counts.items() if None in labels)
        if invalid_count:
            raise TrainingDataError(
                f"{invalid_count} member(s) have a treatment or an outcome other than 0 or 1"
            )
        return cls(counts)

    def churners(self, arm: int | None = None) -> int:
        return self._count(arm, 1)

    def stayers(self, arm: int | None = None) -> int:
        return self._count(arm, 0)

    def members(self, arm: int | None = None) -> int:
        return self.churners(arm) + self.stayers(arm)

    def balancing_weight(self, arm: int | None = None) -> Column:
        """Return the sample weight: 1 for churners, scaled for stayers so both classes have equal total weight."""
        return when(col("churn") == 1, 1.0).otherwise(
            self.churners(arm) / max(self.stayers(arm), 1)
        )

    def require_both_classes(self, *arms: int | None, at_least: int = 1) -> None:
        """Raise if any of ``arms`` has fewer than ``at_least`` churners or stayers."""
        for arm in arms:
            if min(self.churners(arm), self.stayers(arm)) < at_least:
                group_name = (
                    "the training set" if arm is None else f"the {ARM_NAMES[arm]} arm"
                )
                raise TrainingDataError(
                    f"{group_name} has {self.churners(arm)} churner(s) and {self.stayers(arm)} stayer(s), "
                    f"but needs at least {at_least} of each"
                )

    def _count(self, arm: int | None, churn: int) -> int:
        return sum(
            self.counts[arm_id, churn]
            for arm_id in (ARM_NAMES if arm is None else [arm])
        )


def arm_class_weights(roster: DataFrame) -> DataFrame:
    """Return each arm's churner count, stayer count and class-balancing ``stay_weight``."""
    class_counts = roster.groupBy("outreach").agg(
        count_if(col("churn") == 1).alias("churners"),
        count_if(col("churn") == 0).alias("stayers"),
    )
    return class_counts.withColumn("stay_weight", try_divide("churners", "stayers"))


def arm_training_sets(roster: DataFrame) -> DataFrame:
    """Return each member's arm, target (``retained``) and the ``weight`` that balances the classes in that arm."""
    sizes = ClassSizes.of(roster)
    weight = when(
        col("outreach") == TREATED, sizes.balancing_weight(TREATED)
    ).otherwise(sizes.balancing_weight(CONTROL))
    return roster.select(
        "member_id",
        "outreach",
        (1 - col("churn")).alias("retained"),
        weight.alias("weight"),
    )


def stratified_shuffle(members: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rank members by arm, outcome and a seeded hash, so ``fold`` can assign folds round-robin.

    Each arm, and each class within it, gets a contiguous range of ranks, so the folds are
    stratified for any fold count. The order depends only on the rows and the seed.
    """
    sort_keys = ["outreach", "churn", xxhash64("member_id", lit(seed)), "member_id"]
    return with_rank(members, sort_keys, name="_turn", size="_turns").drop("_turns")


def fold(num_folds: int) -> Column:
    """Return the fold index, from 0 to ``num_folds - 1``, for rows ranked by ``stratified_shuffle``."""
    return ((col("_turn") - 1) % num_folds).cast("int")


def stratified_folds(roster: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign the training folds: ``oof_fold`` for out-of-fold scores, ``tuning_fold`` for the grid search."""
    ranked = stratified_shuffle(roster.select("member_id", "outreach", "churn"), seed)
    return ranked.withColumns(
        {"oof_fold": fold(OOF_FOLDS), "tuning_fold": fold(TUNING_FOLDS)}
    ).drop("_turn")


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows of ``member_id``, ``outreach``, ``churn`` and the features, reused across fits."""

    rows: DataFrame
    features: tuple[str, ...]
    sizes: ClassSizes
    seed: int

    @classmethod
    def of(
        cls, df: DataFrame, roles: ColumnRoles = ColumnRoles(), seed: int = DEFAULT_SEED
    ) -> TrainingSet:
        """Validate the columns, key and labels, standardize the column names and materialize the rows."""
        column_mapping = {
            "member_id": roles.key,
            "outreach": roles.treatment,
            "churn": roles.outcome,
        }
        require_columns(
            df.columns,
            [*column_mapping.values(), *roles.features],
            "the training table",
        )
        conflicting_cols = set(roles.features) & {
            *column_mapping,
            *column_mapping.values(),
        }
        if conflicting_cols:
            raise TrainingDataError(
                f"{', '.join(sorted(conflicting_cols))} cannot be used as a feature"
            )
        rows = materialize(
            df.select(
                *(col(source).alias(name) for name, source in column_mapping.items()),
                *roles.features,
            )
        )
        require_unique_member_ids(rows, "the training table")
        return cls(rows, tuple(roles.features), ClassSizes.of(rows), seed)

    def dealt(self) -> TrainingSet:
        """Return this training set with the rank column that ``fold`` requires, adding it if missing."""
        return (
            self
            if "_turn" in self.rows.columns
            else replace(self, rows=stratified_shuffle(self.rows, self.seed))
        )

    def using(self, features: Sequence[str]) -> TrainingSet:
        """Return a copy that uses the given columns of ``rows`` as its features."""
        return replace(self, features=tuple(features))

    def arm(self, arm: int | None) -> DataFrame:
        return self.rows if arm is None else self.rows.filter(col("outreach") == arm)
