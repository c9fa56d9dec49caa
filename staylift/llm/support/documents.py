"""Column expressions for tables with a ``doc_id`` and a ``text``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, text_hash: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnumbered"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``key`` and the full row as a ``document`` struct, so input column names cannot collide."""
    return docs.select(document_key(), struct("*").alias("document"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]
