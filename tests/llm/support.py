"""Synthetic document generators and naive reference implementations for testing the corpus operators."""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staylift.session import create_local_df

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "keys",
        "root",
        "document",
        "content",
        "run",
        "score",
        "toxic",
        "train",
        "token",
        "row",
    ),
    *(
        "start",
        "length",
        "offset",
        "sequence_id",
        "ids",
        "removed_lines",
        "kept",
        "part",
        "copies",
        "record",
    ),
    *("block", "shard", "rank", "payload", "_salt", "_key", "a.b"),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows, with extra columns that collide with internal names."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abdeéfgiklmnoprstuñ", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + num_removed] = generate_random_words(rng, num_added)
    return words


def edit_distance(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def find_component_roots(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Return the smallest index in each item's connected component, using brute-force pairwise comparison."""
    roots = list(range(len(items)))
    for a, b in itertools.combinations(range(len(items)), 2):
        if roots[a] != roots[b] and is_linked(items[a], items[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if label == high else label for label in roots]
    return roots


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
