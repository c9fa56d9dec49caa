"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and applies one operator to an entire table."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from staylift.llm.chat import format_conversations
from staylift.llm.exact_dedup import find_exact_duplicates
from staylift.llm.line_dedup import dedup_lines
from staylift.llm.near_dedup import find_near_duplicates
from staylift.llm.packing import chunk_documents, pack_pieces
from staylift.llm.pieces.codec import encode_documents
from staylift.llm.scoring.ppm import ppm_scores
from staylift.llm.scoring.unigram import unigram_scores
from staylift.llm.search import quantize, top_inner_products
from staylift.llm.support.documents import text_or_empty
from staylift.llm.toxicity.classifier import fit_toxicity
from staylift.llm.warc.archive import read_archive, resolve_revisits, write_archive
from staylift.session import new_work_folder
from staylift.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int) -> Column:
    """Check membership in one of five folds, assigned by CRC-32 of the id as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, excluding the test fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(TOXICITY_TEST_FOLD)
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in a 2,048-token sequence, with a checksum of its token ids."""
    chunks = chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a word-level edit similarity of at least 0.8."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels from the ``held_out`` fold are never used."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = fit_toxicity(docs, training_labels(spark, data_dir)).score(docs)
    return scores.select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping snapshots of longer conversations."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest text in each group as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), prefer=length(text_or_empty())
    )


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encoded.select("doc_id", size("ids").alias("n_tokens"), "ids", "round_trip")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantized inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models trained without the ``held_out`` fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    scores = unigram_scores(docs, ~held_out).join(
        ppm_scores(docs, ~held_out).dropDuplicates(["key"]), "key"
    )
    return scores.withColumn("doc_id", col("key.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        (-col("score") * math.log2(10) / col("n_symbols")).alias("bits_per_symbol"),
    )


# DuckDB has no CRC-32 function, so this query reads `held_out` from a `folds` table.
UNIGRAM_BASELINE_SQL = r"""
WITH texts AS (
    SELECT doc_id, held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents JOIN folds USING (doc_id)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5)::DOUBLE / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in ``output``, then read it back and return each record's metadata."""
    archive_dir = output or new_work_folder(spark, "warc")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )
    resolved = resolve_revisits(
        records.drop("payload", "url"), inherited="payload_bytes"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
           payload_bytes >= 1000 AND page_id <> latest AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, latest, NULL) AS refers_to
FROM payloads
"""
