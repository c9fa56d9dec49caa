"""A skew-aware join that salts only the hot keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from staylift.session import create_local_df

ROWS_PER_SALT = 1000
MAX_HOT_KEYS = 10_000
SAMPLE_RATE = 0.02


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str,
    spread: str,
    how: str = "inner",
    sizes: str | None = None,
    keys_like: DataFrame | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key ``on``, to ``lookup_df``, which has one row per key.

    Rows with a hot key are salted by a hash of their ``spread`` column, and only the matching rows of
    ``lookup_df`` are replicated. Key counts come from the ``sizes`` column of ``lookup_df`` if given. Otherwise
    they are estimated by sampling ``rows``, or ``keys_like`` if supplied as a cheaper source. Salting affects
    only the plan, never the result. At most ``MAX_HOT_KEYS`` of the most frequent keys are broadcast; any other
    key accounts for less than ``1 / MAX_HOT_KEYS`` of the rows. Set ``narrow`` when ``lookup_df`` has only a
    few numeric columns to use a shuffle hash join and avoid sorting ``rows``.
    """

    def join_on_keys(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return left.join(
            right.hint("shuffle_hash") if narrow else right, list(keys), how
        )

    spark = rows.sparkSession
    key_hash = xxhash64(on).alias("_key")
    if sizes:
        key_counts = lookup_df.select(key_hash, col(sizes).alias("size"))
    else:
        sample_df = (
            (rows if keys_like is None else keys_like)
            .select(key_hash)
            .sample(SAMPLE_RATE, seed=0)
        )
        key_counts = sample_df.groupBy("_key").agg(
            (F.count("*") / SAMPLE_RATE).alias("size")
        )
    hot_keys = (
        key_counts.filter(col("size") > ROWS_PER_SALT)
        .orderBy(desc("size"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return join_on_keys(rows, lookup_df, on)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = {
        key: min(num_partitions, math.ceil(count / ROWS_PER_SALT))
        for key, count in hot_keys
    }
    salts_df = broadcast(
        create_local_df(spark, salt_counts.items(), "_key bigint, _salts int")
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df, replicated_df = (
        df.withColumn("_key", key_hash)
        .join(salts_df, "_key", "left")
        .withColumn("_salt", salt)
        .drop("_key", "_salts")
        for df, salt in (
            (rows, pmod(F.hash(spread), num_salts)),
            (lookup_df, explode(sequence(lit(0), num_salts - 1))),
        )
    )
    return join_on_keys(salted_df, replicated_df, on, "_salt").drop("_salt")
