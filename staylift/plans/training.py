"""Jobs that train, evaluate and apply retention and uplift models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylift.evaluation.feed import with_current_delivery
from staylift.evaluation.holdout import write_holdout_reports
from staylift.evaluation.targeting import DEFAULT_TOP_K_MEMBERS, decide_contacts
from staylift.features.counts import COUNT_VECTOR, Vocabulary, term_counts
from staylift.features.table import fit_features, build_member_master, with_ratios
from staylift.functions.scores import STAY_PROBABILITIES, score_columns
from staylift.functions.times import as_utc_timestamp, days_before
from staylift.models import (
    elimination,
    experiments,
    explain,
    logistic,
    policy,
    training_set,
    tuning,
)
from staylift.models.boosting import (
    DEFAULT_GRID,
    TreeSettings,
    fit_retention_model,
    build_tree_grid,
)
from staylift.models.policy import Policy
from staylift.models.shelf import PolicyRegistry
from staylift.models.t_learner import fit_t_learner, out_of_fold_scores
from staylift.models.training_set import DEFAULT_SEED, ColumnRoles, TrainingSet
from staylift.plans.common import (
    DEFAULT_SHARE,
    fitted_features,
    get_holdout_fitted_features,
    training_and_holdout_features,
    training_features,
)
from staylift.session import materialize, new_work_folder
from staylift.sources.tables import (
    has_holdout_logs,
    read_holdout_logs,
    read_logs,
    read_table,
    table_path,
    write_table,
)
from staylift.streaming.merges import apply_roster_changes

SEARCH_GRID = build_tree_grid(
    max_depth=(2, 3), learning_rate=(0.05, 0.1), n_trees=(50,)
)
LOSS_CURVE_SETTINGS = TreeSettings(learning_rate=0.1, max_depth=3, n_trees=150)
BLEND_GRID = build_tree_grid(max_depth=(2, 4), learning_rate=(0.2,), n_trees=(30,))
# Each count feature is a weak signal, so more trees are needed. A minimum leaf size would exclude rare features.
SPARSE_SETTINGS = TreeSettings(learning_rate=0.2, n_trees=40, min_leaf_share=0.0)

SCORES = (*STAY_PROBABILITIES, "uplift_score")


def arm_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training members by treatment arm, with a retention label and class-balancing weights."""
    return training_set.arm_training_sets(read_table(spark, data_dir, "churn_labels"))


ARM_TRAINING_SETS_SQL = """
SELECT member_id, outreach, 1 - churn AS retained,
       if(churn = 1, 1, sum(churn) OVER arm / sum(1 - churn) OVER arm) AS weight
FROM churn_labels WINDOW arm AS (PARTITION BY outreach)"""


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign deterministic, stratified folds for out-of-fold scoring and hyperparameter tuning."""
    return training_set.stratified_folds(
        read_table(spark, data_dir, "churn_labels"), seed
    )


def weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one class-weighted retention model on all training members and predict holdout retention."""
    train_df, holdout_df = training_and_holdout_features(spark, data_dir)
    model = fit_retention_model(TrainingSet.of(train_df))
    return model.predict(holdout_df, "p_stay").select("member_id", "churn", "p_stay")


def tune_arms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[TreeSettings] = SEARCH_GRID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid-search each arm by cross-validated ROC-AUC, then refit the best models and save them to ``models``."""
    search = tuning.tune_arms(
        TrainingSet.of(training_features(spark, data_dir), seed=seed), grid
    )
    models_dir = f"{output or new_work_folder(spark, 'tuning')}/models"
    policy.save_learner(spark, fit_t_learner(search.training, search.best), models_dir)
    tunes_leaf_share = len({params.min_leaf_share for params in grid}) > 1
    return (
        search.report() if tunes_leaf_share else search.report().drop("min_leaf_share")
    )


def tree_count_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation loss per boosting iteration, for choosing each arm's tree count."""
    return tuning.tree_count_curve(
        TrainingSet.of(training_features(spark, data_dir)), LOSS_CURVE_SETTINGS
    )


def oof_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold uplift scores for every training member."""
    return out_of_fold_scores(TrainingSet.of(training_features(spark, data_dir)))


def train_policy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[TreeSettings] = DEFAULT_GRID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune, select the contact share and refit, then save the ``policy`` and return the out-of-fold curve."""
    fitted = fitted_features(spark, data_dir)
    run = policy.train_policy(fitted.training, grid=grid, seed=seed)
    run.policy(fitted.risk_titles).save(
        f"{output or new_work_folder(spark, 'training')}/policy"
    )
    return run.curve.select(
        "percent", "n", "n_treated", "n_control", "saved", "is_chosen"
    )


def blended_scorer_policy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[TreeSettings] = BLEND_GRID,
    seed: int = 7,
    top_k: int = 25,
) -> DataFrame:
    """Blend two external scorers into one contact policy and save its ``models``, curve and top and bottom members.

    The features are both scorers' probabilities and the member's tenure. Missing values are not imputed
    as 0. Returns every member's out-of-fold scores, rank and contact decision.
    """
    deliveries_df = read_table(spark, data_dir, "score_deliveries")
    members_df = with_current_delivery(
        read_table(spark, data_dir, "past_campaign"), deliveries_df
    )
    features = {f"first_{name}": col(name) for name in STAY_PROBABILITIES}
    features |= {f"second_{name}": col("current")[name] for name in STAY_PROBABILITIES}
    features["tenure_days"] = days_before(as_utc_timestamp(members_df, "signup_date"))
    df = members_df.withColumns(features).select(
        "member_id", "outreach", "churn", "current.delivery_id", *features
    )
    df = materialize(df)

    run = policy.train_policy(df, ColumnRoles(list(features)), grid, seed)
    run.save(output or new_work_folder(spark, "blend"), top_k)
    attributes_df = df.select("member_id", "delivery_id", "tenure_days")
    return decide_contacts(
        run.out_of_fold_scores.join(attributes_df, "member_id"), run.share
    ).select(
        "member_id",
        "outreach",
        "churn",
        "delivery_id",
        "tenure_days",
        "fold",
        *STAY_PROBABILITIES,
        "rank",
        "contact",
    )


def refresh_policy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Retrain after roster corrections and promote the new policy only if it retains more holdout members.

    ``output`` stores the versioned ``policies``. If none is live yet, one is first trained on the uncorrected
    roster. Returns the champion's and challenger's holdout scores, each with its members saved and live status.
    """
    registry = PolicyRegistry(
        spark, f"{output or new_work_folder(spark, 'refresh')}/policies"
    )
    roster_df = read_table(spark, data_dir, "churn_labels")
    logs = read_logs(spark, data_dir)

    def train(members_df: DataFrame) -> int:
        fitted = fit_features(members_df, logs)
        train_set = TrainingSet.of(fitted.training)
        return registry.add(
            Policy(fit_t_learner(train_set), fitted.risk_titles, share),
            train_set.sizes.members(),
        )

    if registry.live_version() is None:
        registry.put_live(train(roster_df))
    challenger = train(
        materialize(
            apply_roster_changes(
                roster_df, read_table(spark, data_dir, "roster_changes")
            )
        )
    )
    holdout_df = read_table(spark, data_dir, "test_churn_labels")
    return registry.contest(challenger, holdout_df, read_holdout_logs(spark, data_dir))


def evaluate_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_k: int = DEFAULT_TOP_K_MEMBERS,
) -> DataFrame:
    """Score every holdout member with both models and write the scores and all quality and lift reports."""
    output = output or new_work_folder(spark, "evaluation")
    train_df, holdout_df = training_and_holdout_features(spark, data_dir)
    scored_df = fit_t_learner(TrainingSet.of(train_df)).score(holdout_df)
    stored_df = write_table(scored_df, table_path(output, "holdout_scores"))
    write_holdout_reports(
        stored_df, read_table(spark, data_dir, "baseline_metrics"), output, top_k
    )
    return stored_df.withColumns(score_columns()).select(
        "member_id",
        "outreach",
        "actual_churn",
        "prob_churn_if_ignored",
        "prob_churn_if_treated",
        "uplift_score",
        "prob_churn_actual",
        "predicted_churn",
    )


def score_with_saved_policy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Fit and save a ``policy``, then reload it and decide which unlabelled members to contact."""
    output = output or new_work_folder(spark, "scoring")
    fitted = fitted_features(spark, data_dir)
    Policy(
        fit_t_learner(TrainingSet.of(fitted.training)), fitted.risk_titles, share
    ).save(f"{output}/policy")
    roster_df = read_table(spark, data_dir, "test_churn_labels").select(
        "member_id", "signup_date"
    )
    return policy.apply_saved_policy(
        f"{output}/policy", roster_df, read_holdout_logs(spark, data_dir), output
    )


def s_learner_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout uplift with an S-learner (outreach as a feature), for comparison with the T-learner."""
    train_df, holdout_df = training_and_holdout_features(spark, data_dir)
    scored_df = experiments.s_learner_scores(TrainingSet.of(train_df), holdout_df)
    return scored_df.select("member_id", "outreach", "churn", *SCORES)


def sparse_count_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout uplift with a T-learner trained on raw per-title and per-diagnosis counts."""
    roster = read_table(spark, data_dir, "churn_labels")
    holdout = read_table(spark, data_dir, "test_churn_labels")
    counts = materialize(term_counts(read_logs(spark, data_dir)))
    vocabulary = Vocabulary.learn(roster, counts)
    train_set = TrainingSet.of(
        vocabulary.vectorize(roster, counts), ColumnRoles([COUNT_VECTOR])
    )
    learner = fit_t_learner(train_set, SPARSE_SETTINGS)
    if has_holdout_logs(spark, data_dir):
        counts = term_counts(read_holdout_logs(spark, data_dir))
    return learner.score(vocabulary.vectorize(holdout, counts)).select(
        "member_id", "active_features", *SCORES
    )


def feature_set_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare uplift models trained on ratios and on totals, and write their lift to ``lift_by_feature_set``."""
    fitted = fitted_features(spark, data_dir)
    train_df, holdout_df = (
        with_ratios(
            build_member_master(read_table(spark, data_dir, table), features.activity)
        )
        for table, features in (
            ("churn_labels", fitted),
            ("test_churn_labels", get_holdout_fitted_features(spark, data_dir, fitted)),
        )
    )
    all_features = ColumnRoles(experiments.FEATURE_SETS["with_totals"])
    scores_df = experiments.compare_feature_sets(
        TrainingSet.of(train_df, all_features), materialize(holdout_df)
    )
    path = table_path(
        output or new_work_folder(spark, "feature-sets"), "lift_by_feature_set"
    )
    write_table(experiments.lift_by_feature_set(scores_df), path)
    return scores_df


def backward_feature_elimination(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select features by dropping, one at a time, those whose removal increases the number of members saved."""
    return elimination.eliminate_features(
        TrainingSet.of(training_features(spark, data_dir), seed=seed)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance for holdout churn predictions and uplift scores."""
    train_df, holdout_df = training_and_holdout_features(spark, data_dir)
    return explain.permutation_importance(
        fit_t_learner(TrainingSet.of(train_df)), holdout_df
    )


def uplift_explanations(
    spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Return each targeted holdout member's top three features by uplift contribution over the training medians."""
    train_df, holdout_df = training_and_holdout_features(spark, data_dir)
    train_set = TrainingSet.of(train_df)
    learner = fit_t_learner(train_set)
    scored_df = learner.score(holdout_df).select(
        "member_id", "uplift_score", *learner.features
    )
    targeted_df = decide_contacts(scored_df, share).filter("contact")
    return explain.top_reasons(
        learner, targeted_df.drop("contact"), explain.compute_feature_medians(train_set)
    )


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each training member's outreach propensity and the weight that balances the treatment arms."""
    return logistic.propensity_scores(training_features(spark, data_dir))


def logistic_t_learner(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score holdout uplift with a reproducible logistic T-learner and write its ``coefficients``."""
    train_df, holdout_df = training_and_holdout_features(spark, data_dir)
    learner = logistic.fit_logistic_t_learner(train_df)
    path = table_path(output or new_work_folder(spark, "logistic"), "coefficients")
    write_table(logistic.coefficients(spark, learner), path)
    return learner.score(logistic.with_predictors(holdout_df)).select(
        "member_id", *SCORES
    )


def doubly_robust_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate churn rates if all or no members were contacted, adjusted for outreach selection bias."""
    return logistic.doubly_robust_rates(training_features(spark, data_dir))
