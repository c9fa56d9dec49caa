"""Joins to lookup tables whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from staylift.session import materialize

BROADCAST_LIMIT_SETTING = "spark.staylift.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
NUM_SALTS = 16


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    materialized = materialize(df)
    [size_bytes] = materialized.agg(
        F.sum(octet_length(to_json(struct("*"))))
    ).collect()[0]
    return materialized, (size_bytes or 0) <= limit_bytes


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys``. Small key sets are broadcast to avoid shuffling ``df``."""
    keys, can_broadcast = _materialize_and_check_size(keys.distinct())
    return df.join(
        broadcast(keys) if can_broadcast else keys, keys.columns, "left_semi"
    ).select(*df.columns)


def dictionary_encode(df: DataFrame, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Replace ``text_col`` with a ``code`` column, dropping nulls. Return the encoded rows and the dictionary.

    If the dictionary can be broadcast, codes are integers, which are cheaper to shuffle and are joined without
    shuffling ``df``. Otherwise the text itself is the code, since joining integer codes would require a shuffle.
    """
    df = df.filter(col(text_col).isNotNull())
    codes, can_broadcast = _materialize_and_check_size(
        df.select(text_col).distinct().withColumn("code", monotonically_increasing_id())
    )
    if can_broadcast:
        return df.join(broadcast(codes), text_col).drop(text_col), codes
    return df.withColumnRenamed(text_col, "code"), codes.withColumn(
        "code", col(text_col)
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` table with few rows per key.

    A small table is broadcast to avoid shuffling ``df``. A larger one is replicated ``NUM_SALTS`` times
    for a salted join, spreading a hot key across that many tasks, which adaptive query execution can
    split further. The salt comes from the input partition ID, so exact duplicates are spread as well.
    """
    lookup, can_broadcast = _materialize_and_check_size(lookup)
    if can_broadcast:
        return df.join(broadcast(lookup), list(on), how)
    salted = df.withColumn("_salt", spark_partition_id() % NUM_SALTS)
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")
