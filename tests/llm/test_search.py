"""Tests comparing exact top-k search with brute-force scoring of every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from staylift.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from staylift.llm.search import quantize, top_inner_products
from staylift.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, vector array<bigint>").coalesce(2)
    )


def test_sample_results_match_reference_sql(spark, large_dir):
    assert_matches_sql(
        nearest_vectors(spark, large_dir), large_dir, NEAREST_VECTORS_SQL
    )


@pytest.mark.parametrize(
    "scale", [1, 10**4, 3 * 10**7], ids=["small", "large", "beyond doubles"]
)
def test_pruning_preserves_top_k_with_ties_and_duplicates(spark, scale):
    rng = np.random.default_rng(10)
    matrix = rng.integers(-3, 4, (1500, 21)) * np.repeat(
        [8, 3, 1], 7
    ) * scale + rng.integers(2, size=(1500, 21))
    matrix[::3] = matrix[0]
    expected = []
    for query_id in range(0, 1500, 50):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    vectors_df = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 4, components_per_block=12_000
    )
    assert collect_sorted_rows(result_df) == expected


def test_handles_edge_case_rows_across_blocks(spark):
    rows = [(1, [2, 1]), (2, [3]), (2, [3]), (2, [1, 9]), (3, [])]
    rows += [(4, None), (5, [1, None]), (None, [9]), (6, [-1, 0, 5])]
    vectors_df = create_vectors_df(spark, rows)
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (1, 3, 4, 5)"),
        vectors_df,
        9,
        False,
        components_per_block=6,
    )
    assert collect_sorted_rows(result_df) == [
        *[(1, 1, 2, 6), (1, 2, 1, 5), (1, 3, 3, 0), (1, 4, 6, -2)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 3, 0), (3, 4, 6, 0)],
    ]


def test_only_finite_vectors_are_quantized(spark):
    rows = enumerate([[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []])
    embeddings_df = create_local_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    quantized_rows = collect_sorted_rows(
        embeddings_df.select("vec_id", quantize(col("embedding"), 64))
    )
    assert [vector for _, vector in quantized_rows] == [
        [32, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_empty_inputs_and_self_matches_return_no_results(spark):
    single_row_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert all(
        top_inner_products(*inputs, k=3).isEmpty()
        for inputs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )


def test_score_overflow_raises_error(spark):
    large_values_df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(large_values_df, large_values_df, 1).collect()
