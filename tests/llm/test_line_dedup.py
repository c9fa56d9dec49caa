"""Tests for fuzzy line deduplication, using synthetic lines and deliberately corrupted near-duplicates."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import pairwise
from operator import ne

import pytest

from staylift.llm.line_dedup import LineSimilarity, _explode_lines, dedup_lines
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    find_component_roots,
    generate_random_words,
)
from tests.support import recorded_plans, collect_sorted_rows


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def test_keeps_first_line_per_component_without_python_udfs_or_cross_joins(
    spark, crowded
):
    rng, lines = random.Random(5), []
    base_words = generate_random_words(rng, 50)
    sliding_words = generate_random_words(rng, 40)
    lines += [apply_random_edits(rng, base_words, rng.randrange(7)) for _ in range(120)]
    lines += [generate_random_words(rng, rng.randint(1, 30)) for _ in range(60)] + [
        ["all", "rights", "reserved"]
    ] * 40
    for _ in range(20):
        sliding_words = sliding_words[2:] + generate_random_words(rng, 2)
        lines.append(sliding_words)
    lines = [" ".join(words) for words in rng.sample(lines, len(lines))]
    roots = find_component_roots(
        list(map(shingles, lines)), lambda a, b: len(a & b) / len(a | b) >= 0.8
    )

    rows, expected = [], []
    for start in range(0, len(lines), 4):
        line_indices = range(start, start + 4)
        rows.append((start, "\n".join(lines[i] for i in line_indices)))
        expected_text = "\n".join(lines[i] for i in line_indices if roots[i] == i)
        expected.append(
            (start, expected_text, [i - start for i in line_indices if roots[i] != i])
        )
    with recorded_plans() as plans:
        assert (
            collect_sorted_rows(dedup_lines(make_documents_df(spark, rows))) == expected
        )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_short_line_miss_rate_is_within_lsh_bound(spark):
    rng = random.Random(8)
    pairs = []
    expected_misses = Counter()
    for length, prefix_length, other_length in [
        (15, 15, 17),
        (16, 15, 16),
        (25, 23, 25),
        (26, 25, 26),
        (50, 46, 50),
    ] * 2000:
        letters = "".join(
            rng.sample(
                string.ascii_letters + string.digits,
                length + other_length - prefix_length,
            )
        )
        pairs.append((letters[:length], letters[:prefix_length] + letters[length:]))
        a, b = map(shingles, pairs[-1])
        assert 0.8 <= (jaccard := len(a & b) / len(a | b)) <= 0.9
        expected_misses[length] += (1 - jaccard**4) ** 10
    result_df = dedup_lines(
        make_documents_df(spark, list(enumerate(map("\n".join, pairs))))
    )
    actual_misses = Counter(
        len(pairs[doc_id][0])
        for doc_id, _, removed in collect_sorted_rows(result_df)
        if removed != [1]
    )
    assert all(
        actual_misses[length] <= mean + 4 * mean**0.5 + 1
        for length, mean in expected_misses.items()
    ), actual_misses


def compute_band_keys(
    spark, lines: list[str], similarity: LineSimilarity
) -> list[list[int]]:
    lines_df = _explode_lines(make_documents_df(spark, list(enumerate(lines))))
    keys_by_line = dict(
        similarity.signatures(lines_df)
        .join(lines_df, "digest")
        .select("text", "keys")
        .collect()
    )
    return [keys_by_line[line] for line in lines]


@pytest.mark.parametrize("minima", [40, 70])
def test_adding_a_shingle_changes_at_most_one_minhash_value(spark, minima):
    line = "".join(random.Random(3).choices(string.ascii_letters, k=2400))
    band_keys = compute_band_keys(
        spark,
        [line[:end] for end in range(900, len(line))],
        LineSimilarity(bands=minima, rows=1),
    )
    assert {
        sum(map(ne, shorter, longer)) for shorter, longer in pairwise(band_keys)
    } == {0, 1}


@pytest.mark.parametrize("tenth", [10, 50])
def test_long_lines_at_threshold_share_a_band_and_unrelated_lines_do_not(spark, tenth):
    rng = random.Random(tenth)
    texts = [
        "".join(rng.choices(string.ascii_letters + "äß😀", k=10 * tenth + 7))
        for _ in range(2000)
    ]
    band_keys = compute_band_keys(
        spark,
        [line for text in texts for line in (text[tenth:], text[:-tenth])],
        LineSimilarity(),
    )
    shares_band = [not set(a).isdisjoint(b) for a, b in pairwise(band_keys)]
    assert sum(shares_band[::2]) >= 0.99 * len(texts) and not any(shares_band[1::2])


def test_handles_edge_cases(spark):
    long_text = " ".join(generate_random_words(random.Random(6), 20_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "ok\r\n\n  ok\n\nOK\n"),
        (None, "ok\nno id"),
        (4, "twice\nok"),
        (4, "twice\nok"),
    ]
    rows += [
        (5, long_text),
        (6, f"short\n{long_text} more"),
        (7, long_text[: len(long_text) // 2]),
    ]
    # Counting each emoji as one character, the Jaccard similarity is 8/10 in doc 8 and 8/11 in doc 9.
    rows += [
        (8, "abcdefghijklmno\nabcdefghijklmno😀😀"),
        (9, "ABCDEFGHIJKLMNO\nABCDEFGHIJKLMNO😀😀😀"),
    ]
    assert collect_sorted_rows(dedup_lines(make_documents_df(spark, rows))) == [
        *[
            (1, None, []),
            (2, "", []),
            (3, "ok\r\n\n\nOK\n", [2]),
            (4, "twice", [1]),
            (4, "twice", [1]),
        ],
        *[
            (5, long_text, []),
            (6, "short", [1]),
            (7, long_text[: len(long_text) // 2], []),
        ],
        *[(8, "abcdefghijklmno", [1]), (9, rows[-1][1], []), (None, "no id", [0])],
    ]


def test_empty_input_returns_no_lines(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
