"""Tests for weakly supervised toxicity classification. The texts and insults are synthetic test data."""

from __future__ import annotations

import random
import shutil
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staylift.llm.queries import toxicity_scores
from staylift.llm.toxicity.classifier import fit_toxicity
from staylift.llm.toxicity.label_model import fit_label_model
from staylift.llm.toxicity.voters import LEXICONS, PATTERNS, Voters
from staylift.session import create_local_df
from tests.llm.support import make_documents_df, generate_random_words
from tests.support import pairwise_auc, collect_sorted_rows


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def test_label_model_learns_voter_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(100_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.1], [0.7, 0.5, 0.3, 0.6]])
    votes = rng.random((len(is_toxic), 4)) < rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 3] & (rng.random(len(votes)) < 0.9)])
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )

    model = fit_label_model(patterns, np.zeros((2, len(patterns))), counts)
    assert list(model.parents) == [-1, -1, -1, -1, 3]
    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert model.rates[:, 0, :4] == pytest.approx(rates, abs=0.03)
    empirical_posteriors = np.bincount(pattern_indices, is_toxic) / counts
    assert model.posterior(patterns)[counts > 500] == pytest.approx(
        empirical_posteriors[counts > 500], abs=0.06
    )


def test_voters_match_words_stems_and_patterns():
    voters = Voters(LEXICONS, PATTERNS, ["grélu*"])
    texts = [
        "",
        "What an IDIOTIC,idea",
        "foolproof",
        "shut up, Grélux",
        "f**k it",
        "fool, fool",
    ]
    features = [
        [voters.feature_names[index] for index in row]
        for row in voters.features(pa.array(texts)).to_pylist()
    ]
    assert features[:5] == [
        [],
        ["insult", "idiot*"],
        [],
        ["dismissal", "grélu*"],
        ["masked_word"],
    ]
    assert features[5] == ["insult", "repeated_abuse", "fool"]


def test_learns_unknown_slang_and_scores_edge_case_rows(spark, crowded):
    rng, rows = random.Random(7), []
    for doc_id in range(200):
        slang = (
            ["zyxq" + suffix for suffix in generate_random_words(rng, 2)]
            if doc_id % 8 == 0
            else []
        )
        rows.append((doc_id, " ".join(generate_random_words(rng, 20) + slang)))
    long_text = " ".join(generate_random_words(rng, 8) * 20_000)
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, long_text),
        (203, f"{long_text} Zyxqul!"),
        (204, "zyxqa"),
        (204, "zyxqa"),
        (None, "hi"),
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(120)]
    labels += [(0, 0), (0, 1), (None, 1), (121, None), (122, 7)]
    docs_df = make_documents_df(spark, rows + edge_case_rows)
    scores = collect_sorted_rows(
        fit_toxicity(
            docs_df, create_labels_df(spark, labels), labels_per_class=60
        ).score(docs_df)
    )

    assert [doc_id for doc_id, _, predicted in scores if predicted] == [
        *range(0, 200, 8),
        203,
        204,
        204,
    ]
    assert len(scores) == 207 and all(0 <= score <= 1 for _, score, _ in scores)


def test_default_voters_filter_toxic_documents_without_labels(spark):
    texts = ["a fine day"] * 30 + [
        "shut up, you worthless idiot",
        "pathetic damn fool",
        "you useless vile moron",
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    non_toxic_df = fit_toxicity(docs_df, create_labels_df(spark, [])).without_toxic(
        docs_df
    )
    assert non_toxic_df.columns == docs_df.columns and collect_sorted_rows(
        non_toxic_df.select("doc_id")
    ) == [(doc_id,) for doc_id in range(30)]


def test_empty_training_set_falls_back_to_prior(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, [(1, "anything")]))
    ) == [(1, pytest.approx(0.1), 0)]


def test_predicts_true_held_out_labels_when_stored_labels_are_flipped(
    spark, large_dir, tmp_path
):
    labels_pdf = pd.read_parquet(f"{large_dir}/labels.parquet")
    held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels_pdf.assign(
        toxic=labels_pdf.toxic.where(~held_out, 1 - labels_pdf.toxic)
    ).to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{large_dir}/documents.parquet", tmp_path)

    scores_pdf = toxicity_scores(spark, str(tmp_path)).toPandas()
    eval_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert len(eval_pdf) == held_out.sum()
    assert pairwise_auc(eval_pdf.score, eval_pdf.toxic) > 0.97
    assert (
        eval_pdf.predicted[eval_pdf.toxic == 1].mean() > 0.92
        and eval_pdf.predicted[eval_pdf.toxic == 0].mean() < 0.01
    )
