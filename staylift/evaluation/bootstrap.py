"""Bootstrap estimates of sampling uncertainty in lift and the selected campaign size.

Both depend only on member counts by rank band, arm and outcome. Spark computes this contingency
table once, and its cells are resampled instead of individual members. The distribution is the
same, and the cost of a resample is negligible regardless of the number of members.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from staylift.evaluation.targeting import (
    CURVE_PERCENTS,
    DECILE_PERCENTS,
    FALLBACK_PERCENT,
    cumulative_arm_stats,
)
from staylift.functions.arms import ARM_COUNTS, MIN_ARM_SIZE
from staylift.session import create_local_df

RESAMPLES = 2000


def lift_intervals(
    scored_df: DataFrame,
    percents: Sequence[int] = DECILE_PERCENTS,
    n_resamples: int = RESAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Return the lift and its 95% percentile interval per campaign size, all null if either arm is empty.

    Resampling n members with replacement is equivalent to a multinomial draw over the four contingency cells.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for percent, n, cell_counts in zip(
        *_collect_contingency_counts(scored_df, percents)
    ):
        lift = _lift(cell_counts)
        if np.isnan(lift):
            rows.append((percent, n, None, None, None))
        else:
            resampled_lifts = _lift(rng.multinomial(n, cell_counts / n, n_resamples))
            rows.append(
                (percent, n, lift, *np.nanpercentile(resampled_lifts, [2.5, 97.5]))
            )
    return create_local_df(
        scored_df.sparkSession,
        rows,
        "percent int, n bigint, lift double, lift_low double, lift_high double",
    )


def cutoff_stability(
    scored_df: DataFrame, n_resamples: int = RESAMPLES, seed: int = 42
) -> DataFrame:
    """Return the share of resamples in which each campaign size saves the most members.

    Uses a Poisson bootstrap: members have independent Poisson(1) weights, so a cell of c members is Poisson(c).
    """
    percents, sizes, cell_counts = _collect_contingency_counts(
        scored_df, CURVE_PERCENTS
    )
    band_counts = np.diff(cell_counts, axis=0, prepend=0)
    weights = (
        np.random.default_rng(seed)
        .poisson(band_counts, (n_resamples, *band_counts.shape))
        .cumsum(axis=1)
    )
    is_eligible = np.minimum(*_arm_sizes(weights)) > MIN_ARM_SIZE
    saved = np.where(is_eligible, _lift(weights) * sizes, -np.inf)
    best_indices = np.where(
        is_eligible.any(axis=1), saved.argmax(axis=1), percents.index(FALLBACK_PERCENT)
    )
    shares = np.bincount(best_indices, minlength=len(percents)) / n_resamples
    return create_local_df(
        scored_df.sparkSession,
        zip(percents, sizes, shares),
        "percent int, n bigint, win_share double",
    )


def _collect_contingency_counts(
    scored_df: DataFrame, percents: Sequence[int]
) -> tuple[list[int], list[int], np.ndarray]:
    """Collect each cutoff's percent, size and cell counts (churned and retained, for treated and then control)."""
    stats = np.array(
        sorted(
            cumulative_arm_stats(scored_df, percents)
            .select("percent", "n", *ARM_COUNTS)
            .collect()
        )
    )
    percent, n, n_treated, n_control, treated_churners, control_churners = stats.T
    cell_counts = np.column_stack(
        [
            treated_churners,
            n_treated - treated_churners,
            control_churners,
            n_control - control_churners,
        ]
    )
    return percent.tolist(), n.tolist(), cell_counts


def _arm_sizes(cell_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return cell_counts[..., :2].sum(axis=-1), cell_counts[..., 2:].sum(axis=-1)


def _lift(cell_counts: np.ndarray) -> np.ndarray:
    n_treated, n_control = _arm_sizes(cell_counts)
    with np.errstate(invalid="ignore"):
        return cell_counts[..., 2] / n_control - cell_counts[..., 0] / n_treated
