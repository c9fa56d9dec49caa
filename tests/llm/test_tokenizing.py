"""Tests that word-level encoding reproduces the tokenizer's IDs with less work. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from staylift.llm.queries import PACKING_TOKENIZER, tokenizer_path
from staylift.llm.support import tokenizing
from tests.llm.support import generate_random_words


def assert_token_ids_match_tokenizer(tokenizer_file: str, texts: list[str]) -> None:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = tokenizing.TextEncoder(tokenizer_file)
    for batch in ([""], texts[::2], texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encoder.encode(pa.array(batch)).to_pylist() == expected


def test_plain_words_skip_normalizer_regardless_of_case_and_punctuation(monkeypatch):
    slow_path_words = []
    encode_words = tokenizing._encode_words

    def encode_words_spy(tokenizer, words):
        slow_path_words.extend(words.to_pylist())
        return encode_words(tokenizer, words)

    monkeypatch.setattr(tokenizing, "_encode_words", encode_words_spy)
    encoder = tokenizing.TextEncoder(tokenizer_path(PACKING_TOKENIZER))
    slow_path_words.clear()
    texts = [
        f"{word.title()} {word}, it's {word.upper()}!"
        for word in generate_random_words(random.Random(1), 50)
    ]
    encoder.encode(pa.array(texts))
    assert slow_path_words == ["it's"]


def test_ids_match_tokenizer_for_mixed_scripts_punctuation_and_special_tokens():
    rng = random.Random(2)
    fragments = [
        *"aAsStéÉßÿĲЖжЁİΣς中😀1'-.,;:!?×́ \x00\x1c\n   ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    assert_token_ids_match_tokenizer(tokenizer_path(PACKING_TOKENIZER), texts)


@pytest.mark.parametrize("change", ["keeps case", "has an added word"])
def test_ids_match_customized_tokenizer(tmp_path, change):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokenizer_file = str(tmp_path / "changed.json")
    if change == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    else:
        tokenizer.add_tokens(["zorbl"])
    tokenizer.save(tokenizer_file)
    assert_token_ids_match_tokenizer(
        tokenizer_file, ["A zorbl, two Zorbls.", "unzorbled"]
    )
