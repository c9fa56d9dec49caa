"""Parity tests for every job that has a reference SQL query."""

from __future__ import annotations

import re

import pytest

from staylift.plans.catalog import jobs, sql_of
from staylift.session import materialize
from tests.support import assert_matches_sql, recorded_plans

SLOW_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|BroadcastExchange"
)

parametrize_jobs = pytest.mark.parametrize(
    "job", [job for job in jobs().values() if sql_of(job)], ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql_of(job))


@parametrize_jobs
def test_matches_sql_on_edge_cases_across_partitions(spark, odd_dir, scattered, job):
    with recorded_plans() as plans:
        assert_matches_sql(job(spark, odd_dir), odd_dir, sql_of(job))
    assert not SLOW_OPERATORS.findall("".join(plans))


def test_detects_slow_operator_upstream_of_checkpoint(spark, scattered):
    with recorded_plans() as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert SLOW_OPERATORS.findall("".join(plans)) == ["CartesianProduct"]


@parametrize_jobs
def test_matches_sql_on_identical_members(spark, uniform_dir, job):
    assert_matches_sql(job(spark, uniform_dir), uniform_dir, sql_of(job))


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, sql_of(job))
