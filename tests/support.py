"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import csv
import math
import os
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from staylift.session import create_local_df
from staylift.sources.schemas import get_column_types, header_name, get_schema_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_input_df(
    spark: SparkSession, table: str, rows: Sequence[tuple]
) -> DataFrame:
    return create_local_df(spark, rows, get_schema_ddl(table))


def write_rows(folder: Path | str, table: str, rows: Sequence[tuple]) -> Path:
    """Append rows to an input table as a new Parquet file and return its path."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in get_column_types(table).items()
        ]
    )
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        path := table_dir / f"{uuid.uuid4().hex}.parquet",
    )
    return path


def backdate_file(path: Path, years: int) -> None:
    """Backdate a file's access and modification times to simulate a late-arriving file."""
    os.utime(path, (time.time() - years * 365 * 86400,) * 2)


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> None:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )


def write_csv(
    path: Path, table: str, rows: Sequence[tuple], line_end: str = "\n"
) -> None:
    """Write a CSV file with a header, quoting strings to distinguish empty strings from nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator=line_end)
        writer.writerows([map(header_name, get_column_types(table)), *rows])


def run_sql(folder: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match after sorting, comparing doubles with a relative tolerance of 1e-9.

    If `expected` is a list, it must already be sorted.
    """

    def values_match(a: object, b: object) -> bool:
        use_tolerance = isinstance(a, float) and isinstance(b, (int, float))
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) if use_tolerance else a == b
        )

    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        expected if isinstance(expected, list) else collect_sorted_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(map(values_match, a, b)), f"{a} != {b}"


def assert_matches_sql(actual: DataFrame, folder: Path | str, query: str) -> None:
    expected = run_sql(folder, query)
    assert (
        actual.columns == expected.column_names
    ), f"{actual.columns} != {expected.column_names}"
    assert_same_rows(actual, expected)


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, checkpointed, counted or collected in this context.

    This includes intermediate DataFrames as well as the final result.
    """
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: object, **kwargs: object) -> object:
            plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in (
            "checkpoint",
            "collect",
            "count",
            "isEmpty",
            "toArrow",
            "toPandas",
        ):
            patch.setattr(
                ClassicDataFrame,
                name,
                with_plan_capture(getattr(ClassicDataFrame, name)),
            )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_plan_capture(ClassicDataFrame.write.fget)),
        )
        yield plans


def pairwise_auc(scores: Sequence[float], is_positive: Sequence[bool]) -> float:
    """Compute exact ROC-AUC by comparing all positive-negative pairs."""
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, dtype=bool)
    positive = scores[is_positive, None]
    negative = scores[~is_positive]
    return (positive > negative).mean() + (positive == negative).mean() / 2


def get_observed_arm_stay_probability(scored: pd.DataFrame) -> np.ndarray:
    return np.where(scored.outreach == 1, scored.p_stay_treated, scored.p_stay_control)


def observed_arm_auc(scored: pd.DataFrame) -> float:
    return pairwise_auc(get_observed_arm_stay_probability(scored), scored.churn == 0)


def observed_lift(members: pd.DataFrame) -> float:
    return (
        members.churn[members.outreach == 0].mean()
        - members.churn[members.outreach == 1].mean()
    )


def sort_by_uplift(scored: pd.DataFrame) -> pd.DataFrame:
    return scored.sort_values(
        ["uplift_score", "member_id"], ascending=[False, True], ignore_index=True
    )


def lift_gap(scored: pd.DataFrame) -> float:
    """Return the observed lift in the top half of the uplift ranking minus that in the bottom half."""
    ranked = sort_by_uplift(scored)
    midpoint = len(scored) // 2
    return observed_lift(ranked[:midpoint]) - observed_lift(ranked[midpoint:])
