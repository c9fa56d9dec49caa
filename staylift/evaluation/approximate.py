"""Approximate targeting and ROC-AUC using quantile sketches, for when a global sort is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    when,
)

from staylift.evaluation.targeting import CURVE_PERCENTS
from staylift.functions.arms import ARM_COUNTS, arm_counts, members_saved
from staylift.functions.scores import observed_arm_churn_probability
from staylift.operators.auc import auc_from_running_counts
from staylift.operators.reshape import fill_missing_keys

RANK_ERROR = 0.0002

# These sizes give a CDF error of about 0.0007 per class, so the AUC error is at most twice that.
SKETCH_SIZE = 8192
SKETCH_POINTS = 2000


def score_thresholds(
    scored_df: DataFrame, shares: Sequence[float], rank_error: float = RANK_ERROR
) -> list[float | None]:
    """Return an actual uplift score as the approximate cutoff for each top share, or None if the input is empty."""
    return scored_df.approxQuantile(
        "uplift_score", [1.0 - share for share in shares], rank_error
    ) or [None] * len(shares)


def members_above(scored_df: DataFrame, threshold: float | None) -> DataFrame:
    """Return members with an uplift of at least ``threshold``. Ties are included or excluded together."""
    targeted_df = scored_df.filter(col("uplift_score") >= lit(threshold))
    return targeted_df.select(
        "member_id", col("uplift_score").alias("prioritization_score")
    )


def approx_net_saved_curve(
    scored_df: DataFrame, percents: Sequence[int] = CURVE_PERCENTS
) -> DataFrame:
    """Estimate members saved per campaign size. Thresholds are approximate, but the counts at each are exact."""
    percents = sorted(percents)
    thresholds = lit(
        score_thresholds(scored_df, [percent / 100 for percent in percents])
    ).cast("array<double>")
    band_index = coalesce(
        *(when(col("uplift_score") >= thresholds[i], i) for i in range(len(percents)))
    )
    bands_df = scored_df.groupBy(band_index.alias("first_list")).agg(*arm_counts())
    cumulative_df = (
        bands_df.withColumn(
            "list", explode(sequence("first_list", lit(len(percents) - 1)))
        )
        .groupBy("list")
        .agg(*(F.sum(name).alias(name) for name in ARM_COUNTS))
    )
    return fill_missing_keys(
        cumulative_df, "list", range(len(percents)), ARM_COUNTS
    ).select(
        lit(percents)[col("list")].alias("percent"),
        thresholds[col("list")].alias("min_uplift"),
        "n_treated",
        "n_control",
        members_saved().alias("saved"),
    )


def score_sketches(scored_df: DataFrame, by: str) -> DataFrame:
    """Build KLL sketches of churn probability for the churners and non-churners in each ``by`` group."""
    return scored_df.groupBy(by).agg(
        kll_sketch_agg_double(
            when(col("churn") == 1, observed_arm_churn_probability()), SKETCH_SIZE
        ).alias("churner_sketch"),
        kll_sketch_agg_double(
            when(col("churn") == 0, observed_arm_churn_probability()), SKETCH_SIZE
        ).alias("stayer_sketch"),
    )


def merge_score_sketches(sketches_df: DataFrame, by: str) -> DataFrame:
    """Merge the sketches from ``score_sketches`` within each ``by`` group."""
    return sketches_df.groupBy(by).agg(
        *(
            kll_merge_agg_double(name, SKETCH_SIZE).alias(name)
            for name in ("churner_sketch", "stayer_sketch")
        )
    )


def auc_from_sketches(sketches_df: DataFrame, by: str) -> DataFrame:
    """Return exact class counts and an estimated ROC-AUC for each row of sketches.

    Each class is approximated by ``SKETCH_POINTS`` evenly spaced quantiles. Unlike fixed-width
    bins, quantiles keep their resolution when scores are tightly clustered.
    """
    class_sketches_df = sketches_df.unpivot(
        [by], ["churner_sketch", "stayer_sketch"], "class", "sketch"
    )
    ranks = lit((np.arange(SKETCH_POINTS) + 0.5) / SKETCH_POINTS)
    quantiles = when(
        kll_sketch_get_n_double("sketch") > 0,
        kll_sketch_get_quantile_double("sketch", ranks),
    )
    is_churner = col("class") == "churner_sketch"
    score_counts_df = (
        class_sketches_df.select(by, "class", explode(quantiles).alias("score"))
        .groupBy(by, "score")
        .agg(
            count_if(is_churner).alias("positives"),
            count_if(~is_churner).alias("negatives"),
        )
        .withColumn(
            "running_negatives",
            F.sum("negatives").over(Window.partitionBy(by).orderBy("score")),
        )
    )
    return sketches_df.join(
        auc_from_running_counts(score_counts_df, [by]), by, "left"
    ).select(
        by,
        kll_sketch_get_n_double("churner_sketch").alias("churners"),
        kll_sketch_get_n_double("stayer_sketch").alias("stayers"),
        "auc",
    )
