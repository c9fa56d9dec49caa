"""The feature table: seven features describing each member's usage intensity and intent."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide

from staylift.features.activity import COUNTS, RECENCIES, summarize_logs, with_recencies
from staylift.features.titles import learn_risk_titles, risk_ratio
from staylift.functions.times import OBSERVATION_END, as_utc_timestamp, days_before
from staylift.session import materialize
from staylift.sources.tables import Logs

FEATURES = (
    "total_sessions",
    "days_since_last_session",
    "total_claims",
    "unique_diagnoses",
    "claims_per_day",
    "sessions_per_day",
    "risk_ratio",
)
FEATURE_SCHEMA = (
    "total_sessions bigint, days_since_last_session bigint, total_claims bigint, unique_diagnoses bigint, "
    "claims_per_day double, sessions_per_day double, risk_ratio double"
)
FEATURE_INPUTS = (
    "total_sessions",
    "last_session_at",
    "total_claims",
    "unique_diagnoses",
    "total_web_visits",
    "total_risk_visits",
)
NON_FEATURES = ("member_id", "churn", "outreach", "signup_date")

# Sentinel recency for members with no recorded activity.
DEFAULT_RECENCY_DAYS = 999


def tenure_days(roster_df: DataFrame, as_of: Column | date = OBSERVATION_END) -> Column:
    """Return whole days since signup: negative if signup is after ``as_of``, null if it is unknown."""
    return days_before(as_utc_timestamp(roster_df, "signup_date"), as_of).alias(
        "tenure_days"
    )


def build_member_base(roster_df: DataFrame, as_of: date = OBSERVATION_END) -> DataFrame:
    """Select each member's ID and tenure, plus ``outreach`` and ``churn`` if present."""
    return roster_df.select(
        "member_id",
        *_existing_columns(roster_df, "outreach", "churn"),
        tenure_days(roster_df, as_of),
    )


def fill_defaults(members_df: DataFrame) -> DataFrame:
    """Fill null counts with 0 and null recencies with ``DEFAULT_RECENCY_DAYS``."""
    defaults = {
        **dict.fromkeys(COUNTS, 0),
        **dict.fromkeys(RECENCIES.values(), DEFAULT_RECENCY_DAYS),
    }
    return members_df.fillna(
        {name: defaults[name] for name in _existing_columns(members_df, *defaults)}
    )


def build_member_master(
    roster_df: DataFrame, activity_df: DataFrame, as_of: date = OBSERVATION_END
) -> DataFrame:
    """Return every roster member with their tenure, activity counts and recencies."""
    return fill_defaults(
        build_member_base(roster_df, as_of).join(
            with_recencies(activity_df, as_of), "member_id", "left"
        )
    )


def per_day_rates() -> dict[str, Column]:
    """Return claims and sessions per membership day, null if the membership duration is unknown or 0."""
    membership_days = col("tenure_days") + 1
    return {
        "claims_per_day": try_divide("total_claims", membership_days),
        "sessions_per_day": try_divide("total_sessions", membership_days),
    }


def with_ratios(master_df: DataFrame) -> DataFrame:
    """Add the per-day rates and risk ratio, which measure intensity rather than cumulative usage."""
    return master_df.withColumns({**per_day_rates(), "risk_ratio": risk_ratio()})


def select_features(master_df: DataFrame) -> DataFrame:
    """Derive the three ratios and select only the keys, labels and ``FEATURES``.

    Tenure and web totals are dropped because they indicate loyalty rather than response to outreach.
    """
    return with_ratios(master_df).select(
        *_existing_columns(master_df, "as_of", "member_id", "outreach", "churn"),
        *FEATURES,
    )


def summarize_feature_activity(logs: Logs, risk_titles_df: DataFrame) -> DataFrame:
    """Summarize the logs, selecting only the columns needed to build features."""
    return summarize_logs(logs, risk_titles_df).select("member_id", *FEATURE_INPUTS)


def features_from_activity(
    roster_df: DataFrame, activity_df: DataFrame, as_of: date = OBSERVATION_END
) -> DataFrame:
    """Build a roster's feature table from an activity summary."""
    return select_features(build_member_master(roster_df, activity_df, as_of))


def build_features(
    roster_df: DataFrame,
    logs: Logs,
    risk_titles_df: DataFrame,
    as_of: date = OBSERVATION_END,
) -> DataFrame:
    """Build features for a labelled or unlabelled roster. An empty ``risk_titles_df`` yields no risk visits."""
    return features_from_activity(
        roster_df, summarize_feature_activity(logs, risk_titles_df), as_of
    )


@dataclass(frozen=True)
class FittedFeatures:
    """Risk titles learned from a training roster, and the activity summary computed with them.

    The summary is materialized, so other rosters that share the logs can reuse it without rescanning them.
    """

    training: DataFrame
    risk_titles: DataFrame
    activity: DataFrame
    as_of: date

    def over(self, logs: Logs) -> FittedFeatures:
        """Return a copy with activity recomputed from ``logs`` using the same risk titles."""
        return replace(
            self, activity=summarize_feature_activity(logs, self.risk_titles)
        )

    def apply(self, roster_df: DataFrame) -> DataFrame:
        """Build features for another roster, matching the training table's feature names and order."""
        return align_columns(
            features_from_activity(roster_df, self.activity, self.as_of), self.training
        )


def fit_features(
    roster_df: DataFrame, logs: Logs, as_of: date = OBSERVATION_END
) -> FittedFeatures:
    """Learn the risk titles from a labelled roster and build its features."""
    risk_titles_df = materialize(learn_risk_titles(roster_df, logs.web_visits))
    activity_df = materialize(summarize_feature_activity(logs, risk_titles_df))
    return FittedFeatures(
        features_from_activity(roster_df, activity_df, as_of),
        risk_titles_df,
        activity_df,
        as_of,
    )


def feature_names(df: DataFrame) -> list[str]:
    """Return the feature column names of a training table."""
    return [name for name in df.columns if name not in NON_FEATURES]


def align_columns(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Align the feature columns of ``df`` with ``training_df`` by name and order, filling missing columns with 0."""
    feature_cols = [
        (
            name
            if name in df.columns
            else lit(0).cast(training_df.schema[name].dataType).alias(name)
        )
        for name in feature_names(training_df)
    ]
    return df.select(
        "member_id", *feature_cols, *_existing_columns(df, "churn", "outreach")
    )


def _existing_columns(df: DataFrame, *col_names: str) -> list[str]:
    return [name for name in col_names if name in df.columns]
