"""Tests for exact deduplication, using synthetic text."""

from __future__ import annotations

import hashlib
import random

import pandas as pd

from staylift.llm.exact_dedup import find_exact_duplicates
from staylift.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.support import make_documents_df
from tests.support import assert_matches_sql, collect_sorted_rows


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(exact_copies(spark, sample_dir), sample_dir, EXACT_COPIES_SQL)


def test_groups_duplicates_across_batches_and_partitions(spark, crowded, tmp_path):
    rng = random.Random(9)
    texts = ["hot" + " " * rng.randrange(4) for _ in range(150)] + [None] * 9
    texts += [
        "same start " * 9 + "".join(rng.choices("aé \t\n\x0b\x0c\r ", k=4))
        for _ in range(150)
    ]
    pd.DataFrame(
        {"doc_id": rng.sample(range(-500, 500), len(texts)), "text": texts}
    ).to_parquet(tmp_path / "documents.parquet")
    assert_matches_sql(exact_copies(spark, str(tmp_path)), tmp_path, EXACT_COPIES_SQL)


def test_keeps_smallest_id_for_edge_cases(spark):
    long_text = "word " * 600_000
    rows = [
        (2, None),
        (1, " "),
        (None, ""),
        (3, "a"),
        (3, "a"),
        (4, f"{long_text}x"),
        (5, f"{long_text}y"),
        (6, f"{long_text} x"),
    ]
    result_df = find_exact_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df.drop("text_sha256")) == [
        *[(1, 1, 3, True), (2, 1, 3, False), (3, 3, 2, False), (3, 3, 2, True)],
        *[(4, 4, 2, True), (5, 5, 1, True), (6, 4, 2, False), (None, 1, 3, False)],
    ]
    assert (
        result_df.where("doc_id = 2").first().text_sha256
        == hashlib.sha256().hexdigest()
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
