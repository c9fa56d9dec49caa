"""Encode documents to SentencePiece token ids and decode them back to text. Neither operation shuffles."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from staylift.llm.pieces.viterbi import Segmenter
from staylift.llm.pieces.vocabulary import SPACE_MARK, Vocabulary
from staylift.llm.support.arrays import as_lists, list_offsets
from staylift.llm.support.documents import select_id_and_text
from staylift.llm.support.tasks import map_batches
from staylift.llm.support.words import WordCache

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Encoder:
    """Encodes texts as token ids, caching the segmentation of each distinct word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._segmenter = Segmenter(vocabulary)
        self._cache = WordCache(self._segmenter.segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [self._vocabulary.normalise(text) for text in texts.to_pylist()]
        return self._cache.encode(self._segmenter.split(normalised))


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = pa.array(vocabulary.surfaces(), pa.binary())
        self._unknown_id = vocabulary.unknown_id
        self._prefix = SPACE_MARK if vocabulary.adds_prefix else ""

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = (
            encoded.flatten()
            .fill_null(self._unknown_id)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        ids[(ids < 0) | (ids >= len(self._surfaces))] = self._unknown_id
        joined = pc.binary_join(
            as_lists(list_offsets(encoded), self._surfaces.take(ids)), b""
        )
        texts = (
            _decode_utf8(data).removeprefix(self._prefix).replace(SPACE_MARK, " ")
            for data in joined.to_pylist()
        )
        return pa.array(texts, pa.string())


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and ``round_trip`` (whether the ids decode to the original text).

    The ids match SentencePiece's output for both unigram and BPE models. The round trip fails only if the
    model's normalisation changes the text, or if the text contains the whitespace marker ``▁``. Without byte
    fallback, each out-of-vocabulary character maps to one unknown id.

    Null or empty texts produce no ids, and texts are never truncated. Ties between paths are broken in favour of
    the longer final piece. Null document ids are preserved, duplicate rows are each encoded, other columns are
    ignored, and empty input returns no rows. Only the vocabulary is broadcast.
    """
    vocabulary = Vocabulary(model_file)
    codec = docs.sparkSession.sparkContext.broadcast(
        (Encoder(vocabulary), Decoder(vocabulary))
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        encoder, decoder = codec.value
        ids = encoder.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "round_trip": pc.equal(decoder.decode(ids), batch["text"]),
        }

    return map_batches(
        select_id_and_text(docs),
        encode_batch,
        "doc_id bigint, ids array<int>, round_trip boolean",
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``ids``.

    Null or empty ``ids`` decode to an empty string. Null and out-of-vocabulary token ids decode as the unknown
    piece. Control ids are skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = encoded.sparkSession.sparkContext.broadcast(
        Decoder(Vocabulary(model_file))
    )
    ids = coalesce(col("ids").cast("array<bigint>"), array()).alias("ids")

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "text": decoder.value.decode(batch["ids"])}

    return map_batches(
        encoded.select(col("doc_id").cast("bigint"), ids),
        decode_batch,
        "doc_id bigint, text string",
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
