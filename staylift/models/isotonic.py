"""Isotonic calibration of class-balanced scores to retention probabilities, so uplift estimates a treatment effect."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from staylift.functions.arms import ARM_NAMES
from staylift.session import parallel_map, create_local_df

STEP_SCHEMA = "outreach int, min_probability double, calibrated double"


@dataclass(frozen=True)
class StepFunction:
    """Maps ``[starts[i], starts[i + 1])`` to ``values[i]``. Inputs below ``starts[0]`` map to ``values[0]``."""

    starts: np.ndarray
    values: np.ndarray

    def apply(self, df: DataFrame, in_col: str, out_col: str) -> DataFrame:
        """Look up each row's step value by binary search. The output is null if there are no steps."""
        if not len(self.starts):
            return df.withColumn(out_col, lit(None).cast("double"))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.starts.tolist(), math.inf],
            inputCol=in_col,
            outputCol="_step",
        )
        values = lit(np.concatenate([self.values[:1], self.values]))
        return (
            bucketizer.transform(df)
            .withColumn(out_col, values[col("_step").cast("int")])
            .drop("_step")
        )


@dataclass(frozen=True)
class Recalibration:
    """Isotonic calibrator with one non-decreasing step function per arm."""

    functions: Mapping[int, StepFunction]

    @classmethod
    def fit(cls, scored: DataFrame) -> Recalibration:
        """Fit a least-squares isotonic regression of retention on each arm's predicted probability, without binning.

        Tied probabilities are first aggregated into one weighted point. MLlib then runs
        pool-adjacent-violators within each score range and merges the results. Step values are
        distinct ratios of counts, so n members produce roughly n^(1/3) steps.
        """

        def fit_arm(arm: int) -> StepFunction:
            points = (
                scored.where(col("outreach") == arm)
                .groupBy(col(f"p_stay_{ARM_NAMES[arm]}").alias("probability"))
                .agg(avg(1 - col("churn")).alias("label"), count("*").alias("weight"))
            )
            model = IsotonicRegression(
                featuresCol="probability", weightCol="weight"
            ).fit(points)
            boundaries = model.boundaries.toArray()
            values = model.predictions.toArray()
            is_step_start = np.diff(values, prepend=-1.0) != 0
            return StepFunction(boundaries[is_step_start], values[is_step_start])

        return cls(
            dict(zip(ARM_NAMES, parallel_map(scored.sparkSession, fit_arm, ARM_NAMES)))
        )

    @classmethod
    def from_steps(cls, steps: DataFrame) -> Recalibration:
        """Restore the calibrator from a saved ``steps`` table."""
        steps_pdf = steps.orderBy("min_probability").toPandas()
        functions = {}
        for arm in ARM_NAMES:
            arm_steps = steps_pdf[steps_pdf.outreach == arm]
            functions[arm] = StepFunction(
                arm_steps.min_probability.to_numpy(), arm_steps.calibrated.to_numpy()
            )
        return cls(functions)

    def steps(self, spark: SparkSession) -> DataFrame:
        """Export both step functions as a DataFrame for calibrating future scores."""
        rows = [
            (arm, *step)
            for arm, function in self.functions.items()
            for step in zip(function.starts, function.values)
        ]
        return create_local_df(spark, rows, STEP_SCHEMA)

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add ``calibrated_control`` and ``calibrated_treated`` for every member, regardless of arm."""
        for arm, name in ARM_NAMES.items():
            scored = self.functions[arm].apply(
                scored, f"p_stay_{name}", f"calibrated_{name}"
            )
        return scored
