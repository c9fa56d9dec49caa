"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to shared storage and
read back, so losing an executor only requires recomputing the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from staylift.llm.line_dedup import remove_duplicate_lines
from staylift.llm.near_dedup import remove_near_duplicates
from staylift.llm.queries import build_packing_plan, read_corpus_table, training_labels
from staylift.llm.toxicity.classifier import fit_toxicity
from staylift.session import new_work_folder
from staylift.sources.tables import table_path, write_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and the labels in ``sf_dir``, then drop the documents it flags."""
    return fit_toxicity(docs, training_labels(spark, sf_dir)).without_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per near-duplicate group, drop documents left empty and recompute ``n_chars``."""
    deduped = remove_duplicate_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group."""
    return remove_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a plan that packs all document tokens into 2,048-token sequences."""
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to ``output`` under its stage name."""
    output_dir = output or new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), table_path(output_dir, name))
    return docs
