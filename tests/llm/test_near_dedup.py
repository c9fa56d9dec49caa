"""Tests for near-duplicate detection. All texts are synthetic, with deliberate edits to create near duplicates."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from staylift.llm import alignment, near_dedup, screening
from staylift.llm.alignment import banded_distance, within_distance
from staylift.llm.near_dedup import EditSimilarity, find_near_duplicates
from staylift.session import create_local_df
from tests.llm.support import (
    make_documents_df,
    edit_distance,
    apply_random_edits,
    find_component_roots,
    sort_rows,
    generate_random_words,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("seed", range(40))
def test_banded_distance_is_exact_when_band_is_wide_enough(seed):
    rng = random.Random(seed)
    words = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.choice([30, 150, 400]))
    variants = (
        words,
        apply_random_edits(rng, words, rng.randrange(30))[
            rng.choice([0, 0, 20, 400]) :
        ],
    )
    shorter, longer = sorted(
        (np.array([hash(word) for word in variant], np.int64) for variant in variants),
        key=len,
    )
    distance = edit_distance(*variants)
    length_diff = len(longer) - len(shorter)
    assert (
        banded_distance(longer, shorter, distance)
        == banded_distance(longer, shorter, distance + 9)
        == distance
    )
    assert banded_distance(longer, shorter, length_diff) >= distance
    assert within_distance(shorter, longer, distance) and not within_distance(
        longer, shorter, distance - 1
    )


def test_band_widens_for_long_moved_passage():
    words = np.arange(9000)
    assert within_distance(words, np.roll(words, 700), 1400) and not within_distance(
        words, np.roll(words, 700), 1399
    )


def test_alignment_skips_common_prefix_and_suffix(monkeypatch):
    monkeypatch.setattr(
        alignment, "banded_distance", align_spy := Mock(wraps=banded_distance)
    )
    words = np.arange(5000)
    assert within_distance(words, np.delete(words, [2000, 2010]), 2)
    assert [len(sequence) for sequence in align_spy.call_args.args[:2]] == [11, 9]


def test_within_distance_handles_empty_and_repetitive_sequences():
    rng = random.Random(12)
    for _ in range(500):
        a, b = (
            np.array(rng.choices(range(2), k=rng.randrange(7)), np.uint64)
            for _ in range(2)
        )
        distance = edit_distance(a, b)
        assert within_distance(a, b, distance) and not within_distance(
            a, b, distance - 1
        )


@pytest.mark.parametrize("words_per_kmer", [1, 3, 5])
def test_sketch_is_independent_of_other_texts_in_batch(words_per_kmer):
    sketch = EditSimilarity(words_per_kmer=words_per_kmer).sketch
    texts = [
        np.array(words, np.uint64)
        for words in ([], [], [7], [1, 2] * 9, [1, 2] * 9, range(3000), [7], [])
    ]
    assert np.array_equal(sketch(*texts), np.concatenate(list(map(sketch, texts))))


def test_duplicate_texts_in_batch_are_tokenized_once(monkeypatch):
    monkeypatch.setattr(
        near_dedup, "plain_words", tokenize_spy := Mock(wraps=near_dedup.plain_words)
    )
    texts = ["one two", None, "two", "", "one two", "one two"]
    hashed = near_dedup._hash_words(pa.array(texts))
    assert len(tokenize_spy.call_args.args[0]) == 4
    one, two = hashed[0]
    assert list(map(list, hashed)) == [
        [one, two],
        [],
        [two],
        [],
        [one, two],
        [one, two],
    ]


def test_sketches_are_sensitive_to_order_and_repetition():
    sketch = EditSimilarity(sketches=1000).sketch
    words = np.random.default_rng(1).integers(2**64, size=600, dtype=np.uint64)
    assert np.mean(sketch(words) == sketch(words[:540])) == pytest.approx(
        0.9**2, abs=0.05
    )
    assert np.mean(sketch(words) == sketch(np.roll(words, 300))) == pytest.approx(
        0.5, abs=0.06
    )
    assert np.mean(sketch(words) == sketch(np.tile(words, 2))) == pytest.approx(
        0.25, abs=0.06
    )


@pytest.mark.parametrize("length", [5, 20, 100])
@pytest.mark.parametrize("evenly", [False, True], ids=["at random", "every fifth word"])
def test_pairs_with_scattered_edits_at_threshold_share_a_sketch(length, evenly):
    rng = random.Random(length)
    sketch = EditSimilarity().sketch
    matches = []
    for _ in range(400):
        words = [rng.getrandbits(64) for _ in range(length)]
        edit_positions = (
            range(2, length, 5) if evenly else rng.sample(range(length), length // 5)
        )
        edited = [
            rng.getrandbits(64) if i in edit_positions else word
            for i, word in enumerate(words)
        ]
        assert 5 * edit_distance(words, edited) == length
        matches.append(
            any(
                sketch(np.array(words, np.uint64))
                == sketch(np.array(edited, np.uint64))
            )
        )
    assert np.mean(matches) >= 0.99


def test_dense_tile_yields_only_spanning_forest_edges():
    rng = random.Random(4)
    texts = [
        rng.sample(range(10**9), rng.randrange(12)) + [1, 2] * rng.randint(10, 25)
        for _ in range(60)
    ]
    common_fields = {"bucket": 7, "buckets": [7], "main": 0, "is_partner": True}
    members = [
        common_fields
        | {
            "id": doc_id,
            "root": doc_id,
            "is_stray": doc_id > 0,
            "words": np.array(text, np.uint64),
        }
        for doc_id, text in enumerate(texts)
    ]
    edges = [{*edge.values()} for edge in EditSimilarity().span_tile(members)]
    expected_roots = find_component_roots(
        texts, lambda a, b: 5 * edit_distance(a, b) <= max(len(a), len(b))
    )
    assert (
        find_component_roots(range(60), lambda a, b: {a, b} in edges) == expected_roots
    )
    assert len(edges) == 60 - len(set(expected_roots))


def test_avoids_pairwise_comparison_when_repeated_words_cancel_in_bitmap(monkeypatch):
    monkeypatch.setattr(
        near_dedup, "within_distance", compare_spy := Mock(wraps=within_distance)
    )
    rng = random.Random(13)
    texts = [rng.sample(range(10**9), 20) * 2 for _ in range(50)]
    texts.append(texts[0][:-8])
    common_fields = {"bucket": 7, "buckets": [7], "main": 0, "is_partner": True}
    members = [
        common_fields
        | {
            "id": doc_id,
            "root": doc_id,
            "is_stray": doc_id > 0,
            "words": np.array(text, np.uint64),
        }
        for doc_id, text in enumerate(texts)
    ]
    assert list(EditSimilarity().span_tile(members)) == [
        {"left_root": 50, "right_root": 0}
    ]
    assert compare_spy.call_count == 1


def test_clusters_match_connected_components_of_similar_pairs(spark, crowded):
    rng, texts = random.Random(2), []
    template = generate_random_words(rng, 70)
    passage = generate_random_words(rng, 40)
    sliding_text = generate_random_words(rng, 50)
    texts += [apply_random_edits(rng, template, rng.randrange(4)) for _ in range(110)]
    texts += [
        passage + generate_random_words(rng, rng.randint(12, 60)) for _ in range(110)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-10:]]
    for _ in range(20):
        sliding_text = sliding_text[4:] + generate_random_words(rng, 4)
        texts.append(sliding_text)
    texts += [template[35:] + template[:35], template * 2]
    for num_replaced in (10, 11):
        base = generate_random_words(rng, 50)
        texts += [base, base[:-num_replaced] + generate_random_words(rng, num_replaced)]
    rng.shuffle(texts)

    def is_similar(a: list[str], b: list[str]) -> bool:
        max_length = max(len(a), len(b))
        return (
            5 * len({*a} - {*b}) <= max_length and 5 * edit_distance(a, b) <= max_length
        )

    expected_roots = find_component_roots(texts, is_similar)
    sizes = Counter(expected_roots)
    result_df = find_near_duplicates(
        make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, root, sizes[root], doc_id == root)
        for doc_id, root in enumerate(expected_roots)
    ]


def test_finds_scattered_edit_duplicates_when_thousands_of_texts_share_a_prefix(spark):
    rng = random.Random(7)
    num_originals = 2500
    num_duplicates = 20
    prefix = generate_random_words(rng, 60)
    suffixes = [generate_random_words(rng, 41) for _ in range(num_originals)]
    for suffix in map(list, suffixes[:num_duplicates]):
        suffix[::5] = generate_random_words(rng, 9)
        suffixes.append(suffix)
    docs_df = make_documents_df(
        spark,
        [(doc_id, " ".join(prefix + suffix)) for doc_id, suffix in enumerate(suffixes)],
    )
    # Every 5-gram in an edited suffix changes, so a duplicate pair shares only sketches from the common prefix.
    removed_df = find_near_duplicates(docs_df, EditSimilarity(words_per_kmer=5)).filter(
        "NOT kept"
    )
    assert collect_sorted_rows(removed_df) == [
        (num_originals + doc_id, doc_id, 2, False) for doc_id in range(num_duplicates)
    ]


def test_texts_sharing_only_a_passage_are_filtered_before_tiling(spark, monkeypatch):
    rng = random.Random(9)
    member_counts = []
    links_in_tiles = near_dedup._links_in_tiles

    def links_in_tiles_spy(members_df, similarity):
        member_counts.append(members_df.count())
        return links_in_tiles(members_df, similarity)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", links_in_tiles_spy)
    passage = generate_random_words(rng, 30)
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, " ".join(passage + generate_random_words(rng, 25)))
            for doc_id in range(200)
        ],
    )
    assert find_near_duplicates(docs_df).filter("kept").count() == 200
    assert member_counts == [0]


def test_near_duplicate_group_is_screened_once_across_sketches(spark, monkeypatch):
    rng, screened_counts = random.Random(11), []

    def screening_spy(members_df, edits_allowed):
        screened_counts.append(members_df.count())
        return screening.with_a_chance(members_df, edits_allowed)

    monkeypatch.setattr(near_dedup, "with_a_chance", screening_spy)
    template = generate_random_words(rng, 80)
    texts = [apply_random_edits(rng, template, 2) for _ in range(200)] + [
        template + generate_random_words(rng, 40) for _ in range(10)
    ]
    assert (
        find_near_duplicates(
            make_documents_df(spark, list(enumerate(map(" ".join, texts))))
        )
        .filter("kept")
        .count()
        == 11
    )
    assert len(texts) / 2 < screened_counts[0] < 2 * len(texts)


def test_screening_keeps_exactly_the_members_within_distance_bounds(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr(screening, "TILE_SCALE", 2)
    rng = random.Random(10)
    edits_allowed = EditSimilarity().edits_allowed
    texts = [
        [*range(rng.randrange(70)), *rng.sample(range(10**9), rng.randrange(16))]
        for _ in range(89)
    ] + [[]]
    bitmaps = [screening.word_bitmap(np.array(text, np.uint64)) for text in texts]
    roots = [doc_id if doc_id >= 20 else 0 for doc_id in range(90)]

    def is_candidate_pair(a: int, b: int) -> bool:
        length_diff = abs(len(texts[a]) - len(texts[b]))
        hamming_distance = int(np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum())
        return roots[a] != roots[b] and max(
            hamming_distance, length_diff
        ) + length_diff <= 2 * edits_allowed(len(texts[a]), len(texts[b]))

    rows = [
        (7, i, roots[i], 0, 90, 70, len(texts[i]), bitmaps[i].tobytes())
        for i in range(90)
    ]
    bigint_fields = ", ".join(
        f"{name} bigint"
        for name in ("bucket", "id", "root", "main", "size", "strays", "length")
    )
    expected = [
        (7, a, roots[a])
        for a in range(90)
        if any(is_candidate_pair(a, b) for b in range(90))
    ]
    assert 20 < len(expected) < 90
    assert (
        collect_sorted_rows(
            screening.with_a_chance(
                create_local_df(spark, rows, f"{bigint_fields}, bitmap binary"),
                edits_allowed,
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    long_doc = generate_random_words(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (None, "two, WORDS!"),
        (5, "two"),
        (6, "?!"),
        (7, "..."),
    ]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (9, " ".join(long_doc)),
        (10, " ".join(apply_random_edits(rng, long_doc, 900))),
    ]
    rows += [(11, " ".join(long_doc[:40_000] + generate_random_words(rng, 20_000)))]
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == [
        *[
            (1, 1, 3, True),
            (2, 1, 3, False),
            (3, 1, 3, False),
            (4, 4, 2, True),
            (5, 5, 1, True),
            (6, 6, 1, True),
        ],
        *[
            (7, 7, 1, True),
            (8, 8, 2, True),
            (8, 8, 2, True),
            (9, 9, 2, True),
            (10, 9, 2, False),
            (11, 11, 1, True),
        ],
        (None, 4, 2, False),
    ]


def test_clusters_null_texts_and_duplicate_ids_in_large_batch(spark):
    rng = random.Random(14)
    texts = {
        doc_id: (
            " ".join(generate_random_words(rng, 20))
            if doc_id % 3
            else rng.choice([None, ""])
        )
        for doc_id in range(300)
    }
    rows = [*texts.items(), (1, texts[1]), (1, f"{texts[299]} again"), (None, None)]
    expected = [
        (doc_id, doc_id, 1, True) if doc_id % 3 else (doc_id, 0, 101, doc_id == 0)
        for doc_id in range(299)
        if doc_id != 1
    ]
    expected += [(1, 1, 2, True)] * 3 + [(299, 1, 2, False), (None, 0, 101, False)]
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, rows).coalesce(1))
    ) == sort_rows(expected)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
