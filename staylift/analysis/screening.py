"""Univariate feature screening. Nulls are excluded; all other values, including 999, are used as is.

Each check first aggregates members to one row per distinct value, so frequent feature values
do not skew the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from staylift.features.table import FEATURES
from staylift.functions.arms import ARM_COUNTS, ARM_NAMES, arm_counts, lift
from staylift.functions.times import floor_divide
from staylift.operators.auc import exact_auc
from staylift.operators.correlation import (
    ChurnTotals,
    churn_moments,
    member_item_counts,
)
from staylift.operators.ordering import running_totals
from staylift.operators.reshape import unpivot_features, union_all, fill_missing_keys

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def arm_balance(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's standardised mean difference between the treated and control arms."""
    aggregates = []
    for arm, name in ARM_NAMES.items():
        value = when(col("outreach") == arm, col("value"))
        # Merging partial variances can leave a small floating-point error even when all values are equal.
        variance = var_samp(value) * (F.min(value) != F.max(value)).cast("int")
        aggregates += [
            count(value).alias(f"n_{name}"),
            avg(value).alias(f"{name}_mean"),
            variance.alias(f"{name}_variance"),
        ]
    moments = (
        unpivot_features(df, features, ["outreach"]).groupBy("feature").agg(*aggregates)
    )
    pooled_std = sqrt((col("treated_variance") + col("control_variance")) / 2)
    difference = try_divide(
        col("treated_mean") - col("control_mean"), pooled_std
    ).alias("std_difference")
    filled = fill_missing_keys(moments, "feature", features, ["n_treated", "n_control"])
    return filled.select(
        "feature", "n_treated", "n_control", "treated_mean", "control_mean", difference
    )


def feature_drift(
    training: DataFrame, holdout: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each feature's training and hold-out values."""
    splits = {"train": training, "test": holdout}
    count_cols = [f"n_{split}" for split in splits]
    value_counts = (
        union_all(
            unpivot_features(df, features).withColumn("side", lit(split))
            for split, df in splits.items()
        )
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(*(count_if(col("side") == split).alias(f"n_{split}") for split in splits))
    )
    train_cdf, test_cdf = (try_divide(f"running_{n}", f"total_{n}") for n in count_cols)
    drift = (
        running_totals(value_counts, ["value"], count_cols, ["feature"])
        .groupBy("feature")
        .agg(
            *(F.sum(n).alias(n) for n in count_cols),
            *(
                try_divide(F.sum(col("value") * col(n)), F.sum(n)).alias(
                    f"{split}_mean"
                )
                for split, n in zip(splits, count_cols)
            ),
            F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"),
        )
    )
    return fill_missing_keys(drift, "feature", features, count_cols)


def feature_auc_screen(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's exact ROC-AUC for churn per arm. Below 0.5, higher values indicate retention."""
    values = unpivot_features(df, features, ["outreach", "churn"])
    aucs = exact_auc(values, col("value"), col("churn") == 1, ["outreach", "feature"])
    return aucs.withColumnsRenamed({"positives": "churners", "negatives": "stayers"})


def feature_uplift_bins(
    df: DataFrame, features: Sequence[str] = FEATURES, bins: int = 5
) -> DataFrame:
    """Compute the lift in equal-frequency bins of each feature. Ties share a bin; nulls go in bin -1."""
    value_counts = (
        unpivot_features(df, features, ["outreach", "churn"])
        .groupBy("feature", "value")
        .agg(count("value").alias("known"), *arm_counts())
    )
    n_below = col("running_known") - col("known")
    bin_index = when(isnull("value"), -1).otherwise(
        floor_divide(bins * n_below, col("total_known"))
    )
    return (
        running_totals(value_counts, ["value"], ["known"], ["feature"])
        .groupBy("feature", bin_index.cast("int").alias("bin"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(F.sum(n).alias(n) for n in ARM_COUNTS),
        )
        .select(
            "feature",
            "bin",
            "min_value",
            "max_value",
            "n_treated",
            "n_control",
            lift().alias("lift"),
        )
    )


def approx_feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    percents: Sequence[int] = QUANTILE_PERCENTS,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles per arm and feature, as observed values with relative rank error up to 1/``accuracy``."""
    summaries = (
        unpivot_features(df, features, ["outreach"])
        .groupBy("outreach", "feature")
        .agg(
            count("value").alias("members"),
            percentile_approx(
                "value", [percent / 100 for percent in percents], accuracy
            ).alias("quantiles"),
        )
    )
    exploded = summaries.select(
        "*", posexplode(lit(list(percents))).alias("place", "percent")
    )
    return exploded.select(
        "outreach",
        "feature",
        "percent",
        "members",
        get("quantiles", "place").alias("quantile_value"),
    )


def diagnosis_correlation(roster: DataFrame, claims: DataFrame) -> DataFrame:
    """Correlate each ICD code's claim count with churn across all roster members."""
    return churn_moments(
        member_item_counts(claims, "icd_code"), roster, "icd_code"
    ).select(
        "icd_code",
        "members",
        col("sum_x").alias("total_claims"),
        (col("churners") / col("members")).alias("churn_rate"),
        ChurnTotals.of(roster).correlation().alias("correlation"),
    )
