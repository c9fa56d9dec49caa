"""Backward feature elimination that maximises the number of members saved by a campaign."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from staylift.evaluation.targeting import campaign_curve, select_cutoff
from staylift.models.boosting import TreeSettings
from staylift.models.t_learner import out_of_fold_scores
from staylift.models.training_set import OOF_FOLDS, TrainingSet
from staylift.operators.reshape import union_all
from staylift.session import parallel_map, create_local_df

REPORT_SCHEMA = (
    "step int, dropped_feature string, features array<string>, percent int, saved double, gain double, "
    "is_accepted boolean, is_final boolean"
)


class _Trial(NamedTuple):
    dropped_feature: str | None
    features: tuple[str, ...]
    percent: int
    saved: float


def eliminate_features(
    training: TrainingSet,
    settings: TreeSettings = TreeSettings(),
    folds: int = OOF_FOLDS,
) -> DataFrame:
    """Iteratively drop the feature whose removal most improves the out-of-fold estimate of members saved.

    Returns one row per evaluated feature set, with the full set at step 0. ``saved`` is the peak of
    the set's campaign curve, reached at ``percent``, and ``gain`` is the change from the step's
    starting set. The search stops when no removal improves it, and ``is_final`` marks the selected set.
    """
    training = training.dealt()
    [current] = _evaluate_removals(training, [None], settings, folds)
    history = [(0, current, None, True)]
    for step in range(1, len(training.features)):
        trials = _evaluate_removals(
            training.using(current.features), current.features, settings, folds
        )
        best = max([current, *trials], key=lambda trial: trial.saved)
        history += [
            (step, trial, trial.saved - current.saved, trial is best)
            for trial in trials
        ]
        if best is current:
            break
        current = best
    rows = [
        (step, *trial, gain, is_accepted, trial is current)
        for step, trial, gain, is_accepted in history
    ]
    return create_local_df(training.rows.sparkSession, rows, REPORT_SCHEMA)


def _evaluate_removals(
    training: TrainingSet,
    removals: Sequence[str | None],
    settings: TreeSettings,
    folds: int,
) -> list[_Trial]:
    """Evaluate each candidate removal on the same folds, fitting in parallel and ranking in a single job."""
    feature_sets = [
        tuple(name for name in training.features if name != removal)
        for removal in removals
    ]

    def score_trial(i: int) -> DataFrame:
        return out_of_fold_scores(
            training.using(feature_sets[i]), settings, folds
        ).withColumn("trial", lit(i))

    scores = union_all(
        parallel_map(training.rows.sparkSession, score_trial, range(len(feature_sets)))
    )
    peaks = sorted(
        select_cutoff(campaign_curve(scores, by=["trial"]), by=["trial"]).collect()
    )
    return [
        _Trial(removals[peak.trial], feature_sets[peak.trial], peak.percent, peak.saved)
        for peak in peaks
    ]
