"""Tests for sparse count vectors, using synthetic members and terms."""

from __future__ import annotations

from staylift.features.counts import COUNT_VECTOR, Vocabulary
from staylift.session import create_local_df


def test_vectorize_filters_to_roster_before_aggregating(spark, capsys):
    roster = create_local_df(spark, [(1,), (2,)], "member_id bigint")
    rows = [(1, "b", 3), (1, "a", 2), (1, "unseen", 1), (9, "a", 7)]
    counts = create_local_df(spark, rows, "member_id bigint, term string, value bigint")
    vocabulary = Vocabulary(
        create_local_df(spark, [("a", 0), ("b", 1)], "term string, index int"), 2
    )
    vectors = vocabulary.vectorize(roster, counts)
    assert {
        row.member_id: list(row[COUNT_VECTOR].toArray()) for row in vectors.collect()
    } == {1: [2, 3], 2: [0, 0]}

    vectors.explain()
    _, _, aggregate_input_plan = capsys.readouterr().out.rpartition("collect_list")
    assert "LeftSemi" in aggregate_input_plan
