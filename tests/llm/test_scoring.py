"""Tests comparing language model scores with reference implementations, using synthetic texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from staylift.llm.queries import UNIGRAM_BASELINE_SQL, language_model_scores
from staylift.llm.scoring.ppm import ppm_scores, score_with_trie, train_ppm
from staylift.llm.scoring.unigram import unigram_scores
from tests.llm.support import make_documents_df, sort_rows, generate_random_words
from tests.support import assert_matches_sql, assert_same_rows


class ReferencePpm:
    """Textbook PPM implementation that scores one symbol at a time with an explicit exclusion set."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = (
            b"\xff" * self.order
            + b" ".join((text or "").encode().lower().split())
            + b"\xff"
        )
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                candidate: n
                for candidate, n in self.followers[context[start:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return probability * (counts[symbol] - 0.5) / sum(counts.values())
            probability *= len(counts) / 2 / sum(counts.values()) if counts else 1
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(14)
    vocabulary = generate_random_words(rng, 40)
    texts = [
        None,
        "",
        " \n",
        "END end\x0bÉ é x",
        "w" * 100,
        "w" * 100 + " " + "w" * 101,
        "😀 梦",
        "on and " * 50_000,
    ]
    return list(
        enumerate(
            texts
            + [
                " ".join(rng.choices(vocabulary, k=rng.randrange(30)))
                for _ in range(30)
            ]
        )
    )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "a cab"], 2)
    for context in (b"ab", b"ca", b"za", b"zz"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


def test_edge_case_scores_match_reference_when_most_ngrams_are_joined(spark, crowded):
    rows = make_edge_case_rows() + [(41, "twice"), (41, "twice"), (None, "no id")]
    model = ReferencePpm(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], 3
    )
    scores_df = ppm_scores(
        make_documents_df(spark, rows),
        col("doc_id") % 3 > 0,
        order=3,
        broadcast_tokens=20,
    )
    expected = [
        (doc_id, len(model.events(text)), model.score(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        scores_df.select("key.doc_id", "n_symbols", "score"), sort_rows(expected)
    )


def test_saved_trie_scores_unseen_documents(spark, tmp_path):
    training_texts = ["the cat sat on the mat", "the mat sat"]
    rows = [(1, "the cat sat"), (2, "tas tac eht")]
    train_ppm(
        make_documents_df(spark, list(enumerate(training_texts))), order=6
    ).write.parquet(str(tmp_path / "trie"))
    scores_df = score_with_trie(
        make_documents_df(spark, rows), spark.read.parquet(str(tmp_path / "trie"))
    )
    model = ReferencePpm(training_texts, 6)
    assert_same_rows(
        scores_df.select("key.doc_id", "score"),
        [(doc_id, model.score(text)) for doc_id, text in rows],
    )


def test_unigram_scores_match_hand_computed_values_without_broadcast(spark):
    docs_df = make_documents_df(spark, [(1, "A a"), (1, "A a"), (None, "a b")])
    scores_df = unigram_scores(docs_df, col("doc_id") == 1, broadcast_tokens=0)
    training_score = math.log10(4.5 * 4.5 * 2.5 / 7.5**3)
    unseen_score = math.log10(4.5 * 0.5 * 2.5 / 7.5**3)
    assert_same_rows(
        scores_df.select(
            "key.doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
        ),
        [
            (1, 3, 3, 6, training_score),
            (1, 3, 3, 6, training_score),
            (None, 3, 2, 6, unseen_score),
        ],
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = ppm_scores(make_documents_df(spark, [(1, "ab")]), lit(False))
    assert scores_df.first().score == pytest.approx(3 * math.log10(1 / 256))
    assert all(
        score_fn(make_documents_df(spark, []), lit(True)).isEmpty()
        for score_fn in (ppm_scores, unigram_scores)
    )


def test_job_excludes_held_out_fold_from_training(spark, tmp_path):
    docs_pdf = pd.DataFrame(make_edge_case_rows(), columns=["doc_id", "text"])
    held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    docs_pdf.to_parquet(tmp_path / "documents.parquet")
    docs_pdf[["doc_id"]].assign(held_out=held_out).to_parquet(
        tmp_path / "folds.parquet"
    )

    scores_df = language_model_scores(spark, str(tmp_path))
    assert_matches_sql(
        scores_df.drop("score", "bits_per_symbol"), tmp_path, UNIGRAM_BASELINE_SQL
    )
    model = ReferencePpm(list(docs_pdf.text[~held_out]), 5)
    assert_same_rows(
        scores_df.select("doc_id", "score"),
        [(doc_id, model.score(text)) for doc_id, text in make_edge_case_rows()],
    )
