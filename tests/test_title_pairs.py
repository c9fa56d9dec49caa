"""Tests for the pairwise title correlation matrix, using synthetic visits."""

from __future__ import annotations

import math
from unittest.mock import Mock

import pytest

from staylift.analysis import title_pairs
from staylift.session import MERGING_SETTING, create_local_df
from tests.support import assert_same_rows, recorded_plans

VISITS = [(1, "a"), (1, "a"), (1, ""), (2, "a"), (2, ""), (2, ""), (2, ""), (3, "A")]
IGNORED_VISITS = [
    (9, "a"),
    (9, "read by others"),
    (None, "a"),
    (None, ""),
    (1, None),
    (None, None),
]


def compute_title_correlations(spark, member_ids, visits):
    roster_df = create_local_df(
        spark, [(member_id,) for member_id in member_ids], "member_id bigint"
    )
    return title_pairs.title_pair_correlation(
        roster_df, create_local_df(spark, visits, "member_id bigint, title string")
    )


def test_title_text_is_not_shuffled_or_materialized_per_member(spark):
    with recorded_plans() as plans:
        assert_same_rows(
            compute_title_correlations(spark, [1, 2, 3], VISITS + IGNORED_VISITS),
            [("", "a", 2, 3 / math.sqrt(14 * 6))],
        )
    exchange_and_rdd_nodes = [
        node
        for node in "\n".join(plans).splitlines()
        if "Exchange" in node or "ExistingRDD" in node
    ]
    assert not [
        node
        for node in exchange_and_rdd_nodes
        if "member_id#" in node and "title#" in node
    ]
    assert spark.conf.get(MERGING_SETTING) == "true"


def test_matrix_excludes_titles_with_no_roster_visits(spark, monkeypatch):
    monkeypatch.setattr(
        title_pairs,
        "column_products",
        products_spy := Mock(wraps=title_pairs.column_products),
    )
    compute_title_correlations(spark, [1, 2, 3], VISITS + IGNORED_VISITS)
    assert products_spy.call_args.args[2] == 3


def test_titles_above_broadcast_threshold_are_not_broadcast(spark, scattered):
    with recorded_plans() as plans:
        assert_same_rows(
            compute_title_correlations(spark, [1, 2, 3], VISITS + IGNORED_VISITS),
            [("", "a", 2, 3 / math.sqrt(14 * 6))],
        )
    assert not any("Broadcast" in plan for plan in plans)


def test_null_and_duplicate_roster_ids_count_as_members(spark):
    actual_df = compute_title_correlations(
        spark, [1, 2, 2, 3, None], VISITS + IGNORED_VISITS
    )
    assert_same_rows(actual_df, [("", "a", 2, -3 / math.sqrt(46 * 14))])


@pytest.mark.parametrize(
    "members, visits", [([], VISITS), ([1], []), ([1], IGNORED_VISITS)]
)
def test_returns_no_pairs_without_valid_roster_visits(spark, members, visits):
    assert compute_title_correlations(spark, members, visits).isEmpty()
