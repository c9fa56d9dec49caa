"""Tests for reading and writing tables. The malformed CSV data is synthetic."""

from __future__ import annotations

import csv
import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from staylift.analysis.validation import validate_inputs
from staylift.errors import InputError
from staylift.plans.ingest import quarantine_bad_lines
from staylift.plans.targeting import outreach_list
from staylift.session import create_local_df
from staylift.sources.deliveries import (
    TYPED_TABLES,
    accepted_lines,
    load_deliveries,
    parse_lines,
)
from staylift.sources.folders import SharedPath
from staylift.sources.schemas import validate_schema
from staylift.sources.stored import BucketedTable
from staylift.sources.tables import read_logs, read_table
from tests.odd_tables import RAW_CSV_FILES
from tests.support import (
    assert_same_rows,
    recorded_plans,
    collect_sorted_rows,
    utc,
    write_files,
)

parametrize_line_endings = pytest.mark.parametrize(
    "line_end", ["\n", "\r\n"], ids=["lf", "crlf"]
)


def test_loads_part_compressed_and_hidden_files_without_materializing_raw_lines(
    spark, tmp_path
):
    file_names = [
        "claims.csv/part-00000.csv",
        "claims.csv/part-00001.csv",
        "_late/claims.csv",
        "a/claims.csv.gz",
    ]
    files = {
        name: ["member_id,icd_code,diagnosis_date", f"{member_id},I10,"]
        for member_id, name in enumerate(file_names)
    }
    write_files(
        tmp_path / "in",
        {**files, "claims.csv/_SUCCESS": ["{}"], "README.txt": ["a note"]},
    )
    gzip_path = tmp_path / "in" / file_names[-1]
    gzip_path.write_bytes(gzip.compress(gzip_path.read_bytes()))
    with recorded_plans() as plans:
        accepted_df = load_deliveries(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), strict=True
        )
    assert collect_sorted_rows(accepted_df.select("member_id", "file_name")) == list(
        enumerate(file_names)
    )
    assert not [
        node
        for node in "\n".join(plans).splitlines()
        if "ExistingRDD" in node and "line_text" in node
    ]


@pytest.mark.parametrize(
    "name",
    ["claims.csv.zip", "a/claims_2.tsv", "notes.csv", "a/" * 9 + "_b/claims.csv"],
)
def test_unsupported_file_is_reported_before_any_table_is_overwritten(
    spark, tmp_path, name
):
    write_files(
        tmp_path / "in",
        dict.fromkeys([name, "claims.csv"], ["member_id,icd_code,diagnosis_date"]),
    )
    with pytest.raises(InputError, match=name[:20]):
        load_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_every_input_line_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    write_files(tmp_path / "in", RAW_CSV_FILES)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        accepted_df = load_deliveries(spark, str(tmp_path / "in"), output_dir)
    assert_same_rows(
        accepted_df,
        accepted_lines(parse_lines(read_table(spark, odd_dir, "export_lines"))),
    )

    tables = {
        name: spark.read.parquet(f"{output_dir}/{name}.parquet")
        for name in (*TYPED_TABLES, "quarantine")
    }
    for name in TYPED_TABLES:
        validate_schema(tables[name], name)
    assert sum(df.count() for df in tables.values()) == sum(
        bool(line) for lines in RAW_CSV_FILES.values() for line in lines[1:]
    )
    assert collect_sorted_rows(tables["churn_labels"]) == [
        (1, date(2024, 2, 29), 0, 1),
        (999999999999999999, date(2024, 1, 2), 1, 0),
        (None, None, None, None),
    ]
    assert (tables["app_usage"].count(), tables["test_app_usage"].count()) == (0, 6)


def test_strict_load_fails_before_writing(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {
            "claims.csv": [
                "member_id,icd_code,diagnosis_date",
                "1,I10,2025-01-01",
                "1,I10,soon",
            ]
        },
    )
    with pytest.raises(InputError, match="claims.csv, line 3: bad_time"):
        load_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_quarantine_is_idempotent(spark, odd_dir, tmp_path):
    first_run = collect_sorted_rows(quarantine_bad_lines(spark, odd_dir, str(tmp_path)))
    assert first_run and first_run == collect_sorted_rows(
        quarantine_bad_lines(spark, odd_dir, str(tmp_path))
    )


def write_claims_part_files(folder: Path, repeats: list[int]) -> list[tuple]:
    """Write CSV part files with duplicate, blank, multiline and null records, and return the expected rows."""
    records = ["1,I10,2025-07-01", "1,I10,2025-07-01", "", '2,"two\nlines",', ",NA,"]
    header = "member_id,icd_code,diagnosis_date"
    write_files(
        folder,
        {
            f"part-{part}": [header, *records * count]
            for part, count in enumerate(repeats)
        },
    )
    rows = [(1, "I10", utc("2025-07-01"))] * 2 + [
        (2, "two\nlines", None),
        (None, None, None),
    ]
    return [row for row in rows for _ in range(sum(repeats))]


def test_validation_checks_schema_first(spark, odd_dir):
    roster_df = read_table(spark, odd_dir, "churn_labels")
    logs = read_logs(spark, odd_dir)
    with pytest.raises(InputError, match="test_churn_labels lacks .* outreach"):
        validate_inputs(roster_df, roster_df.drop("outreach"), logs)
    with pytest.raises(InputError, match="in claims, member_id is string, not bigint"):
        validate_inputs(
            roster_df,
            roster_df,
            logs._replace(claims=logs.claims.withColumn("member_id", lit("1"))),
        )


def create_ranked_df(spark, n_rows):
    ranks_df = spark.range(1, n_rows + 1).repartition(4)
    return ranks_df.select(
        (-col("id")).alias("member_id"),
        (1 / col("id")).alias("prioritization_score"),
        col("id").alias("rank"),
    )


def read_csv_parts(path: Path) -> list[list[list[str]]]:
    return [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(path.glob("part-*"))
    ]


def test_outreach_list_is_written_in_rank_order_without_a_second_sort(
    spark, odd_dir, scattered, tmp_path
):
    outreach_list(spark, odd_dir, str(tmp_path))
    files = read_csv_parts(tmp_path / "outreach_list.csv")
    assert len(files) > 1
    assert [int(row[2]) for rows in files for row in rows[1:]] == list(
        range(1, int(450 * 0.65) + 1)
    )


class TestStoredTable:
    SCHEMA = "key int, value string"

    def table(self, spark, folder: Path) -> BucketedTable:
        return BucketedTable(
            spark, str(folder), self.SCHEMA, ["key"], compact_after=2, buckets=4
        )

    def test_upserts_survive_compaction_and_replays(self, spark, tmp_path):
        table, expected = self.table(spark, tmp_path), {}
        assert table.read().isEmpty()
        for batch_id in range(9):
            rows = [(0, f"batch {batch_id}"), (batch_id // 2 + 1, f"batch {batch_id}")]
            table.upsert(
                f"2025-07/{batch_id} *", create_local_df(spark, rows, self.SCHEMA)
            )
            expected.update(rows)
        assert all(
            len(list(tmp_path.glob(f"*-snapshot-*/bucket={bucket}"))) <= 2
            for bucket in range(4)
        )

        reopened = self.table(spark, tmp_path)
        reopened.upsert(
            "2025-07/0 *", create_local_df(spark, [(0, "replayed")], self.SCHEMA)
        )
        assert dict(collect_sorted_rows(reopened.read())) == expected
        assert collect_sorted_rows(
            reopened.read(spark.sql("SELECT explode(array(1, 1, 77)) AS key"))
        ) == [(1, "batch 1")]

    def test_single_key_batch_reads_and_rewrites_one_bucket(self, spark, tmp_path):
        self.table(spark, tmp_path).replace(
            "all", spark.range(40).selectExpr("id AS key", "'old' AS value")
        )
        for batch_id in range(4):
            self.table(spark, tmp_path).upsert(
                batch_id, create_local_df(spark, [(7, f"new {batch_id}")], self.SCHEMA)
            )
        [initial_snapshot], table = tmp_path.glob("*-all"), self.table(spark, tmp_path)
        [updated_bucket] = {
            path.name
            for path in tmp_path.glob("*/bucket=*")
            if path.parent != initial_snapshot
        }
        assert len(list(tmp_path.glob("*-snapshot-*"))) == 3

        assert f"file:{initial_snapshot / updated_bucket}" in table.superseded()
        for folder in table.superseded():
            SharedPath(spark, folder).delete()
        assert dict(
            collect_sorted_rows(self.table(spark, tmp_path).read())
        ) == dict.fromkeys(range(40), "old") | {7: "new 3"}
        actual_df = table.read(spark.sql("SELECT 7L AS key"))
        assert collect_sorted_rows(actual_df) == [(7, "new 3")] and all(
            f"/{updated_bucket}/" in file for file in actual_df.inputFiles()
        )

    def test_failed_write_leaves_table_readable_and_can_be_retried(
        self, spark, tmp_path
    ):
        table = self.table(spark, tmp_path)
        keys_df = spark.range(1).toDF("key")
        table.replace("first", keys_df.withColumn("value", lit("old")))
        with pytest.raises(Exception, match="lost"):
            table.upsert(
                "second",
                keys_df.withColumn("value", raise_error("lost").cast("string")),
            )
        assert not table.has("second")
        assert collect_sorted_rows(table.read()) == [(0, "old")]
        table.upsert("second", keys_df.withColumn("value", lit("new")))
        assert collect_sorted_rows(table.read()) == [(0, "new")]
