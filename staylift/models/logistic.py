"""Ridge logistic regression: an interpretable uplift baseline and selection bias corrections for non-random outreach.

Each model minimises its summed log loss plus half the sum of its squared slopes. The optimum is
unique, so the predicted probabilities are reproducible on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    try_divide,
    when,
)

from staylift.errors import TrainingDataError
from staylift.functions.arms import ARM_NAMES, TREATED
from staylift.models.boosting import build_retention_instances
from staylift.models.classifier import build_instances
from staylift.models.t_learner import TLearner
from staylift.models.training_set import ColumnRoles, TrainingSet
from staylift.session import parallel_map, create_local_df

_LOG_TRANSFORMED_COLUMNS = ("total_sessions", "total_claims", "unique_diagnoses")
PREDICTORS = (*(f"log_{name}" for name in _LOG_TRANSFORMED_COLUMNS), "risk_ratio")


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients. Scoring uses column expressions, avoiding vector assembly and model serialization."""

    features: tuple[str, ...]
    intercept: float
    slopes: tuple[float, ...]

    def predict(self, df: DataFrame, out_col: str) -> DataFrame:
        log_odds = sum(
            (col(name) * slope for name, slope in zip(self.features, self.slopes)),
            lit(self.intercept),
        )
        return df.withColumn(out_col, 1 / (1 + exp(-log_odds)))


def with_predictors(features: DataFrame) -> DataFrame:
    """Add the log-transformed counts that, together with ``risk_ratio``, make up ``PREDICTORS``."""
    return features.withColumns(
        {f"log_{name}": log1p(name) for name in _LOG_TRANSFORMED_COLUMNS}
    )


def fit_logistic_t_learner(features: DataFrame) -> TLearner:
    """Fit one class-balanced retention model per arm. Apply ``with_predictors`` to any DataFrame before scoring it."""
    training = _build_training_set(features)
    training.sizes.require_both_classes(*ARM_NAMES)

    def fit_arm(arm: int) -> LogisticModel:
        instances = build_retention_instances(training, arm, unknown=0.0)
        return _fit_ridge(instances, total_weight=2 * training.sizes.churners(arm))

    return TLearner(*parallel_map(features.sparkSession, fit_arm, ARM_NAMES))


def coefficients(spark: SparkSession, learner: TLearner) -> DataFrame:
    """Return the intercept and slopes of each arm's model, in log odds of retention."""
    rows = [
        (arm, term, value)
        for arm, model in zip(ARM_NAMES, (learner.control, learner.treated))
        for term, value in zip(
            ("intercept", *model.features), (model.intercept, *model.slopes)
        )
    ]
    return create_local_df(spark, rows, "outreach int, term string, coefficient double")


def propensity_scores(features: DataFrame) -> DataFrame:
    """Return each member's outreach propensity and the unclipped inverse-propensity weight for their observed arm."""
    training = _build_training_set(features)
    scored = _fit_propensity(training).predict(training.rows, "propensity")
    arm_propensity = when(col("outreach") == TREATED, col("propensity")).otherwise(
        1 - col("propensity")
    )
    return scored.select(
        "member_id",
        "outreach",
        "propensity",
        try_divide(lit(1), arm_propensity).alias("weight"),
    )


def doubly_robust_rates(features: DataFrame) -> DataFrame:
    """Compute four estimates per arm of the churn rate if all members had been assigned to that arm.

    ``raw_rate`` ignores selection bias, ``weighted_rate`` relies on the propensity model and
    ``model_rate`` on the arm's churn model. ``robust_rate`` (augmented inverse-propensity
    weighting) is consistent if either model is correctly specified.
    """
    training = _build_training_set(features)
    training.sizes.require_both_classes(*ARM_NAMES)

    def fit_model(arm: int | None) -> LogisticModel:
        if arm is None:
            return _fit_propensity(training)
        return _fit_ridge(
            build_instances(training, arm, col("churn"), lit(1.0)),
            training.sizes.members(arm),
        )

    models = parallel_map(features.sparkSession, fit_model, [None, *ARM_NAMES])
    scored = training.rows
    for model, out_col in zip(
        models, ("propensity", "churn_if_control", "churn_if_treated")
    ):
        scored = model.predict(scored, out_col)

    arm, churn = col("arm"), col("churn")
    is_in_arm = col("outreach") == arm
    predicted_churn = array("churn_if_control", "churn_if_treated")[arm]
    arm_propensity = array(1 - col("propensity"), col("propensity"))[arm]
    weight = when(is_in_arm, try_divide(lit(1), arm_propensity)).otherwise(0)
    return (
        scored.withColumn("arm", explode(lit(list(ARM_NAMES))))
        .groupBy("arm")
        .agg(
            count_if(is_in_arm).alias("members"),
            avg(when(is_in_arm, churn)).alias("raw_rate"),
            (F.sum(weight * churn) / F.sum(weight)).alias("weighted_rate"),
            avg(predicted_churn).alias("model_rate"),
            avg(predicted_churn + weight * (churn - predicted_churn)).alias(
                "robust_rate"
            ),
        )
        .withColumnRenamed("arm", "outreach")
    )


def _build_training_set(features: DataFrame) -> TrainingSet:
    return TrainingSet.of(with_predictors(features), ColumnRoles(PREDICTORS))


def _fit_propensity(training: TrainingSet) -> LogisticModel:
    for arm, name in ARM_NAMES.items():
        if not training.sizes.members(arm):
            raise TrainingDataError(
                f"the {name} arm is empty, so the chance of outreach cannot be modelled"
            )
    return _fit_ridge(
        build_instances(training, None, col("outreach"), lit(1.0)),
        training.sizes.members(),
    )


def _fit_ridge(instances: DataFrame, total_weight: float) -> LogisticModel:
    """Fit a ridge model. MLlib averages the loss, so divide the penalty by the total weight to match a summed loss."""
    estimator = LogisticRegression(
        featuresCol="_features",
        weightCol="weight",
        regParam=1 / total_weight,
        standardization=False,
        tol=1e-10,
        maxIter=500,
    )
    model = estimator.fit(instances)
    intercept, *slopes = _newton_step(
        instances, np.array([model.intercept, *model.coefficients])
    ).tolist()
    return LogisticModel(PREDICTORS, intercept, tuple(slopes))


def _newton_step(instances: DataFrame, coefs: np.ndarray) -> np.ndarray:
    """Take one exact Newton step to reach full precision, since MLlib's line search stalls at about seven digits."""
    x = [lit(1.0), *(col("values")[index] for index in range(len(coefs) - 1))]
    num_coefs = len(coefs)
    probability = 1 / (
        1 + exp(-sum(column * coef for column, coef in zip(x, coefs.tolist())))
    )
    residual = col("weight") * (col("p") - col("label"))
    curvature = col("weight") * col("p") * (1 - col("p"))
    gradient, hessian = (
        instances.withColumn("values", vector_to_array(col("_features")))
        .withColumn("p", probability)
        .agg(
            array(*(F.sum(residual * a) for a in x)),
            array(*(F.sum(curvature * a * b) for a in x for b in x)),
        )
        .first()
    )
    penalty = np.diag([0.0] + [1.0] * (num_coefs - 1))
    return coefs - np.linalg.solve(
        np.reshape(hessian, (num_coefs, num_coefs)) + penalty,
        gradient + penalty @ coefs,
    )
