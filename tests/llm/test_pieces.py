"""Tests comparing SentencePiece encoding with the reference library, using synthetic texts."""

from __future__ import annotations

import random
import struct

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from staylift.llm.pieces.codec import (
    Decoder,
    Encoder,
    decode_documents,
    encode_documents,
)
from staylift.llm.pieces.vocabulary import Vocabulary
from staylift.llm.queries import PIECE_MODEL, piece_ids, tokenizer_path
from staylift.llm.support import words
from staylift.session import create_local_df
from tests.llm.support import make_documents_df, sort_rows, generate_random_words
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


def make_unigram_model(scores: dict[str, float], kind: int = 1) -> bytes:
    """Serialize a minimal SentencePiece model containing <unk> followed by the given pieces."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = bytes(
            [
                10,
                len(text.encode()),
                *text.encode(),
                21,
                *struct.pack("<f", score),
                24,
                piece_type,
            ]
        )
        return bytes([10, len(body), *body])

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, kind) for text, score in scores.items()
    )


def test_encoding_of_concatenated_pieces_matches_sentencepiece(
    library, vocabulary, encoder
):
    rng = random.Random(11)
    pieces = [piece.replace("▁", " ") for piece in vocabulary.pieces]
    texts = pieces + ["".join(rng.choices(pieces, k=5)) for _ in range(5000)]
    texts += [character * count + "x" for character in " a-=*.0" for count in range(70)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(deadline=None)
@given(
    texts=st.lists(st.text(), min_size=1),
    ids=st.lists(st.integers(0, 258) | st.integers(259, 31_999)),
)
def test_encode_and_decode_match_sentencepiece_on_arbitrary_input(
    library, vocabulary, encoder, texts, ids
):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )
    assert Decoder(vocabulary).decode(pa.array([[1, 1000, *ids]])).to_pylist() == [
        library.decode([1, 1000, *ids])
    ]


def test_unigram_model_selects_most_likely_segmentation_with_full_cache(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(words, "CACHE_BYTES", 3000)
    rng = random.Random(12)
    path = tmp_path / "unigram.model"
    random_pieces = (
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    )
    path.write_bytes(
        make_unigram_model(
            {piece: -rng.randrange(64, 512) / 64 for piece in [*"▁abc", *random_pieces]}
        )
    )
    encoder = Encoder(Vocabulary(str(path)))
    library = SentencePieceProcessor(model_file=str(path))
    for _ in range(8):
        texts = [
            "".join(rng.choices("aabbcc ", k=rng.randrange(40))) + "?a"
            for _ in range(20)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
            texts, num_threads=1
        )


def test_rejects_user_defined_pieces(tmp_path):
    (tmp_path / "custom.model").write_bytes(make_unigram_model({"<sep>": 0.0}, kind=4))
    with pytest.raises(ValueError, match="not a plain"):
        Vocabulary(str(tmp_path / "custom.model"))


def test_edge_case_rows_round_trip(spark, crowded, library):
    long_text = " ".join(generate_random_words(random.Random(13), 500) * 800)
    rows = [
        *enumerate(
            [None, "", "  \t\r\n\x00", "<s> 𝔘 梦", "a▁b", "ab" * 3000, long_text]
        )
    ]
    rows += [(None, "x"), (9, "y"), (9, "y")]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), tokenizer_path(PIECE_MODEL)
    )
    assert collect_sorted_rows(encoded_df) == sort_rows(
        [(doc_id, library.encode(text or ""), text != "a▁b") for doc_id, text in rows]
    )

    invalid_df = create_local_df(
        spark,
        [(20, None), (21, [1000, None, -1, 10**6])],
        "doc_id bigint, ids array<int>",
    )
    decoded_df = decode_documents(
        encoded_df.drop("round_trip").union(invalid_df), tokenizer_path(PIECE_MODEL)
    )
    expected = [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    assert collect_sorted_rows(decoded_df) == sort_rows(
        [*expected, (20, ""), (21, library.decode([1000, 0, 0, 0]))]
    )


def test_empty_input_returns_no_rows(spark):
    model_path = tokenizer_path(PIECE_MODEL)
    assert decode_documents(
        encode_documents(make_documents_df(spark, []), model_path), model_path
    ).isEmpty()


def test_sample_corpus_encoding_matches_sentencepiece(spark, small_dir, library):
    result_pdf = (
        piece_ids(spark, small_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{small_dir}/documents.parquet"), "right")
    )
    assert (
        list(map(list, result_pdf.ids))
        == library.encode(list(result_pdf.text), num_threads=1)
        and result_pdf.round_trip.all()
    )
