"""End-to-end tests for the pipeline and CLI, from CSV input to the outreach list."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from staylift.cli import main
from staylift.plans import training
from staylift.sources.schemas import LOGS
from tests.odd_tables import RAW_CSV_FILES, generate_edge_case_tables
from tests.support import collect_sorted_rows, write_csv, write_files


@pytest.fixture
def folder(tmp_path: Path) -> Path:
    tables = generate_edge_case_tables()
    write_csv(
        tmp_path / "train/churn_labels.csv", "churn_labels", tables["churn_labels"]
    )
    write_csv(
        tmp_path / "test/test_churn_labels.csv",
        "churn_labels",
        tables["test_churn_labels"],
    )
    for log_name in LOGS:
        for relative_path in (f"train/{log_name}.csv", f"test/test_{log_name}.csv"):
            write_csv(tmp_path / relative_path, log_name, tables[log_name])
    return tmp_path


def stop(*_, **__) -> None:
    raise OSError("simulated stop")


def test_cli_outputs_and_exit_codes(spark, odd_dir, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    assert main(["jobs"]) == 0
    assert "optimal_cutoff" in capsys.readouterr().out

    assert main(["job", "score_with_saved_policy", odd_dir, output_dir]) == 0
    assert main(["score", f"{output_dir}/policy", odd_dir, f"{output_dir}/later"]) == 0
    original_df, rescored_df = (
        spark.read.parquet(f"{output_dir}/{name}.parquet")
        for name in ("score_with_saved_policy", "later/decisions")
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(rescored_df)

    assert main(["job", "qini_curve", output_dir, output_dir]) == 1
    write_files(tmp_path / "in", RAW_CSV_FILES)
    assert main(["load", "--strict", str(tmp_path / "in"), output_dir]) == 1
    assert main(["run", str(tmp_path / "in"), str(tmp_path / "in"), output_dir]) == 1
    assert "churn_labels.csv does not exist" in capsys.readouterr().err
