"""Tests for sequence packing, using synthetic texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staylift.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_pieces,
)
from staylift.llm.queries import PACKING_TOKENIZER, packed_sequences, tokenizer_path
from tests.llm.support import make_documents_df, sort_rows, generate_random_words
from tests.support import collect_sorted_rows

WINDOW = 48


def assert_contiguous(packed_pdf: pd.DataFrame, window: int) -> None:
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == packed_pdf["offset"] + packed_pdf["length"]
    ).all() and end_offsets.max() <= window


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_selects_bin_with_smallest_sufficient_capacity(case):
    window, lengths = case
    free_space = []
    for length, bin_index, offset in zip(lengths, *pack_best_fit(lengths, window)):
        best_capacity = min(
            (capacity for capacity in free_space if capacity >= length), default=window
        )
        free_space += [window] * (best_capacity == window)
        assert free_space[bin_index] == best_capacity == window - offset
        free_space[bin_index] -= length


def test_rejects_chunk_longer_than_window():
    with pytest.raises(ValueError, match="9 tokens"):
        pack_best_fit([9], 8)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_every_token_of_edge_case_rows_is_in_exactly_one_chunk(spark, crowded, name):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "It's\x0bA é ́x 12 <|endoftext|>😀",
        "a " * (WINDOW - 1),
        "z" * 3000,
    ]
    texts += [
        " ".join(generate_random_words(rng, count)) for count in (20_000, *range(40))
    ]
    rows = [*enumerate(texts), (None, "no id"), (90, "twice"), (90, "twice")]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), WINDOW):
            chunk = ids[start : start + WINDOW]
            expected.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))

    packed_df = pack_pieces(
        chunk_documents(
            make_documents_df(spark, rows), tokenizer_path(name), 1, WINDOW
        ),
        WINDOW,
        500,
    )
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    packed_pdf = packed_df.toPandas()
    assert_contiguous(packed_pdf, WINDOW)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 7, WINDOW).collect()
    }
    for chunk in packed_pdf.itertuples():
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    for sequence in sequences.values():
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :]
        assert list(padding) == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else WINDOW - sequence.n_tokens
        )


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = spark.range(200).selectExpr(
        "id AS doc_id", "0L AS start", "id % 3 + 4 AS length", "'old' AS offset"
    )
    assert collect_sorted_rows(
        pack_pieces(chunks_df.repartition(3), 16, 50)
    ) == collect_sorted_rows(pack_pieces(chunks_df, 16, 50))


def test_empty_input_returns_no_chunks(spark):
    assert pack_pieces(
        chunk_documents(
            make_documents_df(spark, []), tokenizer_path(PACKING_TOKENIZER), 1
        )
    ).isEmpty()


def test_sample_corpus_packs_with_little_padding(spark, small_dir):
    packed_pdf = packed_sequences(spark, small_dir).toPandas()
    assert_contiguous(packed_pdf, 2048)
    assert packed_pdf["length"].sum() > 0.98 * 2048 * packed_pdf.sequence_id.nunique()
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    docs_path = f"{small_dir}/documents.parquet"
    for chunk in packed_pdf.merge(pd.read_parquet(docs_path)).itertuples():
        ids = np.array(
            [*tokenizer.encode(chunk.text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert (len(ids), zlib.crc32(ids[chunk.start :][: chunk.length])) == (
            chunk.doc_tokens,
            chunk.ids_crc32,
        )
