"""Streaming jobs and incremental merges must match batch results regardless of arrival order or failure point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnotnull
from staylift.plans import streams
from staylift.plans.catalog import sql_of
from staylift.plans.steps import CLAIM_COUNTS_SQL, RISK_TITLES_SQL
from staylift.sources.deliveries import StagedLines, count_line_outcomes, parse_lines
from staylift.sources.folders import SharedPath
from staylift.sources.schemas import LOGS
from staylift.sources.tables import Logs, read_logs, read_table, stream_table
from staylift.streaming.campaign import LatestScores
from staylift.streaming.file_loader import FileLoader
from staylift.streaming.merges import (
    ActivitySummary,
    StoredRoster,
    apply_roster_changes,
)
from staylift.streaming.web_traffic import TitleCorrelations
from tests.odd_tables import RAW_CSV_FILES, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    backdate_file,
    collect_sorted_rows,
    create_input_df,
    utc,
    write_files,
    write_rows,
)

# Each entry is (job, streaming source tables, table the job commits last).
STREAMS = [
    (streams.stream_member_features, LOGS, "features"),
    (streams.stream_daily_risk_traffic, ["web_visits"], "days"),
    (streams.stream_title_correlation, ["web_visits"], "titles"),
    (streams.stream_latest_scores, ["score_deliveries"], "scores"),
    (streams.stream_campaign_lift, ["past_campaign"], "report"),
    (streams.stream_inactivity_gaps, ["app_usage"], "alerts"),
]


@contextmanager
def stopping_at_commit(table: str, after: bool) -> Iterator[None]:
    """Inject a failure immediately before or after the table's next commit and assert that it is raised."""
    original_touch = SharedPath.touch

    def failing_touch(marker: SharedPath) -> None:
        is_target = f"/{table}/_commits/" in str(marker)
        if after or not is_target:
            original_touch(marker)
        if is_target:
            raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "touch", failing_touch)
        with pytest.raises((StreamingQueryException, OSError), match="simulated stop"):
            yield


@pytest.mark.parametrize(
    "job, followed, result_table", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stream_matches_batch_after_failures_and_backdated_files(
    spark, tmp_path, job, followed, result_table
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    tables = generate_edge_case_tables()
    for name in tables.keys() - set(followed):
        write_rows(data_dir, name, tables[name])
    for batch_id in range(3):
        for name in followed:
            backdate_file(
                write_rows(data_dir, name, tables[name][batch_id::3]), years=batch_id
            )
        if batch_id:
            with stopping_at_commit(result_table, after=batch_id == 1):
                job(spark, data_dir, output_dir)
        assert_matches_sql(job(spark, data_dir, output_dir), data_dir, sql_of(job))
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, sql_of(job))


def test_backlog_is_processed_in_bounded_micro_batches(spark, odd_dir, tmp_path):
    job = TitleCorrelations(spark, str(tmp_path))
    query = job.start(
        stream_table(spark, odd_dir, "web_visits", max_batch_bytes=1),
        read_table(spark, odd_dir, "churn_labels"),
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_matches_sql(job.read(), odd_dir, streams.STREAM_TITLE_CORRELATION_SQL)
    assert_matches_sql(job.risk_titles(), odd_dir, RISK_TITLES_SQL)


def test_late_events_close_split_and_retract_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*event_dates: str) -> list[tuple]:
        write_rows(
            tmp_path,
            "app_usage",
            [(1, None, utc(event_date)) for event_date in event_dates],
        )
        alerts = collect_sorted_rows(
            streams.stream_inactivity_gaps(spark, str(tmp_path), str(tmp_path / "out"))
        )
        return [
            tuple(ts and f"{ts:%m-%d}" for ts in timestamps)
            for _, *timestamps in alerts
        ]

    assert ingest_and_get_alerts("2025-06-01", "2025-07-16") == [("06-01", None)]
    assert ingest_and_get_alerts("2025-07-01") == [("06-01", "07-01")]
    assert ingest_and_get_alerts("2025-06-16") == [
        ("06-01", "06-16"),
        ("06-16", "07-01"),
    ]
    assert ingest_and_get_alerts("2025-06-02", "2025-06-30") == []


def test_invalid_score_deliveries_are_quarantined_once(spark, tmp_path):
    ts = utc("2025-07-01")
    rows = [
        (1, 5, ts, 0.0, 1.0),
        (2, None, ts, 0.5, 0.5),
        (3, 5, None, 0.5, 0.5),
        (4, 5, ts, float("nan"), 0.5),
    ]
    write_rows(tmp_path, "score_deliveries", rows)
    for _ in range(2):
        scores_df = streams.stream_latest_scores(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert collect_sorted_rows(scores_df) == [(5, 1, ts, 1.0, 1)]
    quarantined_df = LatestScores(spark, str(tmp_path / "out")).unusable()
    assert collect_sorted_rows(quarantined_df.select("delivery_id", "reason")) == [
        (2, "null_member"),
        (3, "null_time"),
        (4, "bad_probability"),
    ]


def test_files_are_loaded_exactly_once_and_readable_downstream(
    spark, odd_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")

    def run_loader() -> None:
        FileLoader(spark, output_dir).start(str(landing_dir)).awaitTermination()

    files = list(RAW_CSV_FILES.items())
    write_files(landing_dir, dict(files[:2]))
    run_loader()
    write_files(landing_dir, dict(files[2:]))
    for name, _ in files[2:]:
        backdate_file(landing_dir / name, years=1)
    with stopping_at_commit("ledger", after=False):
        run_loader()
    run_loader()

    parsed_df = parse_lines(read_table(spark, odd_dir, "export_lines"))
    assert_same_rows(
        FileLoader(spark, output_dir).read(), count_line_outcomes(parsed_df)
    )
    for name, expected_df in StagedLines(parsed_df, parsed_df).destinations().items():
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/{name}.parquet").drop("batch"),
            expected_df,
        )

    write_rows(output_dir, "watch_titles", [("page 1",)])
    traffic_df = streams.stream_daily_risk_traffic(spark, output_dir)
    assert collect_sorted_rows(traffic_df) == [
        (date(2025, 7, 1), 2, 0, 1, 0),
        (date(2025, 7, 2), 300, 1, 300, 1),
    ]
    assert read_table(spark, output_dir, "web_visits").count() == 303


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 2, 1, 0)])
def test_roster_changes_merge_in_any_order(spark, tmp_path, order):
    tables = generate_edge_case_tables()
    changes = tables["roster_changes"]
    valid_changes = [
        c
        for c in changes
        if c[1] is not None and c[2] is not None and (c[3] or {*c[5:]} <= {0, 1})
    ]
    expected = {row[0]: (*row, None) for row in tables["churn_labels"]}
    for change_id, member_id, _, is_delete, *values in sorted(
        valid_changes, key=lambda change: (change[2], change[0])
    ):
        expected[member_id] = None if is_delete else (member_id, *values, change_id)

    roster = StoredRoster(spark, str(tmp_path))
    roster.seed(create_input_df(spark, "churn_labels", tables["churn_labels"]))
    with stopping_at_commit("members", after=False):
        roster.merge(1, create_input_df(spark, "roster_changes", changes[1::3]))
    assert roster.read().count() == len(tables["churn_labels"])
    for batch_id in order:
        StoredRoster(spark, str(tmp_path)).merge(
            batch_id, create_input_df(spark, "roster_changes", changes[batch_id::3])
        )
    assert collect_sorted_rows(roster.read()) == sorted(filter(None, expected.values()))
    full_inputs = (
        create_input_df(spark, name, tables[name])
        for name in ("churn_labels", "roster_changes")
    )
    assert_same_rows(apply_roster_changes(*full_inputs), roster.read())
    assert roster.invalid_changes().filter(isnotnull("reason")).count() == len(
        changes
    ) - len(valid_changes)


def test_late_update_does_not_override_newer_delete(spark, tmp_path):
    roster = StoredRoster(spark, str(tmp_path))
    roster.merge(
        "new",
        create_input_df(
            spark, "roster_changes", [(1, 5, utc("2025-07-02"), True, None, None, None)]
        ),
    )
    roster.merge(
        "late",
        create_input_df(
            spark,
            "roster_changes",
            [(2, 5, utc("2025-07-01"), False, date(2025, 1, 1), 0, 1)],
        ),
    )
    assert roster.read().isEmpty()


def test_log_batches_merge_in_any_order(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()

    def merge_batch(batch_id: int) -> None:
        logs = Logs(
            *(create_input_df(spark, name, tables[name][batch_id::3]) for name in LOGS)
        )
        ActivitySummary(spark, str(tmp_path / "batches")).merge(batch_id, logs)

    merge_batch(2)
    with stopping_at_commit("summary", after=False):
        merge_batch(0)
    for batch_id in (1, 0, 2):
        merge_batch(batch_id)
    full_summary = ActivitySummary(spark, str(tmp_path / "at once"))
    full_summary.merge("all", read_logs(spark, odd_dir))
    assert_same_rows(
        ActivitySummary(spark, str(tmp_path / "batches")).read(), full_summary.read()
    )
    claim_counts_df = (
        full_summary.read()
        .filter("total_claims > 0")
        .select("member_id", "total_claims", "unique_diagnoses")
    )
    assert_matches_sql(
        claim_counts_df, odd_dir, f"FROM ({CLAIM_COUNTS_SQL}) WHERE total_claims > 0"
    )
