"""Tests for validating logs that exceed the per-task row target. All data is synthetic."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime

from staylift.analysis import validation
from staylift.plans import analysis
from tests.support import assert_matches_sql, recorded_plans, write_rows


def test_partitions_scale_with_log_size_and_skewed_keys_are_fully_counted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 100)
    member_ids = [*range(1500), *range(500), *[7] * 1000, *[None] * 700]
    sessions = [
        (member, "session", datetime(2025, 7, 1 + i % 20, tzinfo=UTC))
        for i, member in enumerate(member_ids)
    ]
    roster = [(member, date(2025, 7, 5), 0, 0) for member in range(1000)]
    tables = {
        "churn_labels": roster[:600],
        "test_churn_labels": roster[590:],
        "app_usage": sessions,
    }
    for table, rows in (tables | {"web_visits": [], "claims": []}).items():
        write_rows(tmp_path, table, rows)
    with recorded_plans() as plans:
        report = analysis.validate_inputs(spark, str(tmp_path))
    n_partitions = max(37, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"hashpartitioning\(member_id#\d+L, {n_partitions}\), REPARTITION_BY_NUM",
        "".join(plans),
    )
    assert f"RoundRobinPartitioning({n_partitions})" in "".join(plans)
    assert_matches_sql(report, tmp_path, analysis.VALIDATE_INPUTS_SQL)
