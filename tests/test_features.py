"""Feature engineering tests with hand-computed expected values for five members."""

from __future__ import annotations

import math
import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from staylift.features.backfill import backfill_features, write_backfill
from staylift.features.counts import Vocabulary, term_counts
from staylift.features.table import (
    FEATURES,
    align_columns,
    build_features,
    fit_features,
)
from staylift.features.titles import out_of_fold_risk_ratio, title_correlation
from staylift.plans import features as jobs
from staylift.sources.tables import Logs, read_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    create_input_df,
    utc,
    write_rows,
)

DAY = date(2025, 7, 10)
ROSTER = [
    (1, date(2025, 7, 5), 1, 0),
    (2, date(2025, 6, 15), 0, 1),
    (3, date(2025, 7, 15), 1, 1),
    (4, date(2025, 4, 7), 0, 0),
    (5, date(2025, 7, 16), 0, 0),
]
VISITS = {
    1: ["games", "games", "sleep"],
    2: ["sleep", "sleep", None],
    3: ["games"],
    99: ["travel"],
}
LOG_ROWS = {
    "app_usage": [
        (1, "session", utc("2025-07-01 08:00")),
        (1, "session", utc("2025-07-01 08:00")),
        (1, "session", utc("2025-07-14 23:00")),
        (2, "session", utc("2025-07-10")),
        (2, None, utc("2025-07-13 12:00")),
        (3, "session", utc("2025-07-15 01:00")),
        (99, "session", utc("2025-07-02")),
    ],
    "web_visits": [
        (member_id, None, title, None, utc("2025-07-10"))
        for member_id, titles in VISITS.items()
        for title in titles
    ],
    "claims": [
        (1, "E11.9", DAY),
        (1, "E11.9", DAY),
        (1, "I10", DAY),
        (2, None, DAY),
        (99, "Z71.3", DAY),
    ],
}


@pytest.fixture
def roster(spark):
    return create_input_df(spark, "churn_labels", ROSTER)


@pytest.fixture
def logs(spark):
    return Logs(
        *(create_input_df(spark, name, rows) for name, rows in LOG_ROWS.items())
    )


def test_correlations_include_members_without_visits(roster, logs):
    expected = [
        ("games", 2, 3, 9 / math.sqrt(96), "risk"),
        ("sleep", 2, 3, -1 / math.sqrt(96), "health"),
        ("travel", 0, 0, None, None),
    ]
    assert_same_rows(title_correlation(roster, logs.web_visits), expected)


def test_fit_and_apply_produce_expected_features(roster, logs):
    fitted = fit_features(roster, logs)
    assert collect_sorted_rows(fitted.risk_titles) == [("games",)]
    expected = [
        (1, 3, 0, 3, 2, 3 / 11, 3 / 11, 0.5),
        (2, 1, 1, 0, 0, 0, 1 / 31, 0),
        (3, 1, -1, 0, 0, 0, 1, 0.5),
        (4, 0, 999, 0, 0, 0, 0, 0),
        (5, 0, 999, 0, 0, None, None, 0),
    ]
    assert_same_rows(fitted.training.drop("churn", "outreach"), expected)
    assert_same_rows(fitted.apply(roster.select("member_id", "signup_date")), expected)


def test_risk_titles_are_empty_without_churn(roster, logs):
    assert fit_features(roster.withColumn("churn", lit(0)), logs).risk_titles.isEmpty()


def test_empty_title_list_does_not_trigger_fitting(spark, roster, logs):
    features = build_features(roster, logs, create_input_df(spark, "watch_titles", []))
    assert collect_sorted_rows(features.select("risk_ratio").distinct()) == [(0.0,)]


def test_align_columns_matches_training_schema_and_is_idempotent(spark):
    training = spark.sql("SELECT 1 AS member_id, 0 AS churn, 2.5D AS b, 3L AS a")
    aligned = align_columns(
        spark.sql(
            "SELECT 1 AS outreach, 'x' AS extra, BIGINT(NULL) AS a, 7 AS member_id"
        ),
        training,
    )
    assert aligned.dtypes == [
        ("member_id", "int"),
        ("b", "double"),
        ("a", "bigint"),
        ("outreach", "int"),
    ]
    assert (
        collect_sorted_rows(aligned)
        == collect_sorted_rows(align_columns(aligned, training))
        == [(7, 0.0, None, 1)]
    )


def test_holdout_features_use_holdout_logs_when_present(spark, tmp_path):
    tables = {
        "churn_labels": ROSTER,
        **LOG_ROWS,
        "test_churn_labels": ROSTER[:1],
        "test_app_usage": [],
        "test_claims": [],
    }
    for name, rows in {
        **tables,
        "test_web_visits": [(1, None, "games", None, None)] * 3,
    }.items():
        write_rows(tmp_path, name, rows)
    assert collect_sorted_rows(
        jobs.features_apply(spark, str(tmp_path)).select(*FEATURES)
    ) == [(0, 999, 0, 0, 0, 0, 0.75)]


def test_feature_scans_prune_long_text_columns(spark, small_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(jobs.features_from_title_list(spark, small_dir)),
    )
    assert sorted(read_schemas) == [
        "member_id:bigint,event_type:string,event_time:timestamp",
        "member_id:bigint,icd_code:string",
        "member_id:bigint,signup_date:date,outreach:int",
        "member_id:bigint,title:string",
    ]


def test_backfill_overwrites_only_requested_date_partitions(
    spark, roster, logs, tmp_path
):
    def run_backfill(members, dates):
        features = backfill_features(
            members, logs, create_input_df(spark, "watch_titles", [("games",)]), dates
        )
        return collect_sorted_rows(
            write_backfill(features, dates, str(tmp_path / "history")).select(
                "as_of", "member_id", "total_sessions"
            )
        )

    next_day = date(2025, 7, 11)
    first_day_rows = [(DAY, 1, 2), (DAY, 2, 0), (DAY, 4, 0)]
    assert run_backfill(roster, [DAY, next_day]) == [
        *first_day_rows,
        (next_day, 1, 2),
        (next_day, 2, 1),
        (next_day, 4, 0),
    ]
    assert run_backfill(roster.filter("member_id = 2"), [next_day]) == [
        *first_day_rows,
        (next_day, 2, 1),
    ]
    assert run_backfill(roster.filter("member_id = 5"), [DAY]) == [(next_day, 2, 1)]


def test_out_of_fold_risk_ratio_has_no_label_leakage(spark, odd_dir):
    members = read_table(spark, odd_dir, "churn_labels")
    visits = read_table(spark, odd_dir, "web_visits")
    flipped = members.withColumn(
        "churn", expr("if(pmod(member_id, 5) = 2, 1 - churn, churn)")
    )
    before = out_of_fold_risk_ratio(members, visits)
    after = out_of_fold_risk_ratio(flipped, visits)
    assert collect_sorted_rows(before.filter("fold = 2")) == collect_sorted_rows(
        after.filter("fold = 2")
    )
    assert collect_sorted_rows(before) != collect_sorted_rows(after)


def test_count_vectors_use_training_vocabulary(spark, roster, logs):
    counts = term_counts(logs)
    vocabulary = Vocabulary.learn(roster, counts)
    assert collect_sorted_rows(vocabulary.terms) == [
        ("icd_code:E11.9", 0),
        ("icd_code:I10", 1),
        ("title:games", 2),
        ("title:sleep", 3),
    ]
    members = spark.sql("SELECT explode(array(1L, 2L, 4L, 99L)) AS member_id")
    actual = {
        row.member_id: (row.active_features, list(row.counts.toArray()))
        for row in vocabulary.vectorize(members, counts).collect()
    }
    assert actual == {
        1: (4, [2, 1, 2, 1]),
        2: (1, [0, 0, 0, 2]),
        4: (0, [0] * 4),
        99: (0, [0] * 4),
    }
