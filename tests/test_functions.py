from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql.functions import col

from staylift.errors import InputError
from staylift.functions.times import (
    as_utc_timestamp,
    days_before,
    parse_utc,
    parse_utc_loosely,
)
from staylift.functions.vectors import feature_vector, sparse_vector
from staylift.session import create_local_df
from tests.support import utc

hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
offsets = st.integers(-1439, 1439).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


def evaluate_expression(spark, values, data_type, expression) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


def test_days_before_floors_elapsed_days(spark):
    timestamps = [
        "2025-07-14 23:00",
        "2025-07-15",
        "2025-07-15 00:00:00.000001",
        "2025-07-14",
        "2025-07-14 00:00:00.000001",
    ]
    assert evaluate_expression(
        spark, [*map(utc, timestamps), None], "timestamp", days_before
    ) == [0, 0, -1, 1, 0, None]


def test_dates_and_naive_timestamps_are_interpreted_as_utc(spark):
    df = spark.sql(
        "SELECT DATE '2025-03-09' AS day, TIMESTAMP_NTZ '2025-03-09 02:30:00' AS clock, 'soon' AS text"
    )
    actual = (
        df.select(
            *(as_utc_timestamp(df, name).alias(name) for name in ("day", "clock"))
        )
        .toArrow()
        .to_pylist()
    )
    assert actual == [{"day": utc("2025-03-09"), "clock": utc("2025-03-09 02:30")}]
    with pytest.raises(InputError, match="text must be a date or a timestamp"):
        as_utc_timestamp(df, "text")


@hypothesis_settings
@given(
    st.lists(
        st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1), timezones=offsets),
        min_size=40,
        max_size=40,
    )
)
def test_parse_utc_round_trips_iso_timestamps(spark, times):
    assert (
        evaluate_expression(
            spark, [time.isoformat() for time in times], "string", parse_utc
        )
        == times
    )


def test_lenient_parsing_accepts_timestamp_format_variants(spark):
    timestamp_strings = [
        "2025-7-1",
        " 2025-07-01 ",
        "2025-07-01 00:00",
        "2025-07-01T02:00+02",
        "2025-06-30 18:30:00-0530",
        "2025-07-01 00:00:00 UTC",
    ]
    assert evaluate_expression(
        spark, timestamp_strings, "string", parse_utc_loosely
    ) == [utc("2025-07-01")] * len(timestamp_strings)
    assert (
        evaluate_expression(
            spark,
            ["2025", "10:00:00", "2025-02-30 10:00", "2025-07-01 10"],
            "string",
            parse_utc_loosely,
        )
        == [None] * 4
    )


def test_parse_utc_returns_null_for_invalid_timestamps(spark):
    # Synthetic, deliberately malformed timestamps.
    timestamp_strings = [
        "2025-02-30",
        "2025-13-01",
        "2025-07-01 24:00:00",
        "2025-07-01\n",
        " 2025-07-01",
        "2025-07-01 10:00:00+24:00",
        "now",
    ]
    assert evaluate_expression(spark, timestamp_strings, "string", parse_utc) == [
        None
    ] * len(timestamp_strings)


def test_vectors_fill_missing_values_with_zero(spark):
    df = spark.sql(
        "SELECT 2 AS a, DOUBLE(NULL) AS b, DOUBLE('NaN') AS c, "
        "array((3 AS index, 9 AS value), (1 AS index, 4 AS value)) AS e"
    )
    actual = df.select(
        feature_vector(df, ["a", "b", "c"]), sparse_vector(5, col("e"))
    ).first()
    assert tuple(actual) == (DenseVector([2, 0, 0]), SparseVector(5, {1: 4, 3: 9}))
