"""Intermediate tables in a work folder shared by all executors."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staylift.session import new_work_folder
from staylift.sources.folders import SharedPath

Store = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to the shared folder as Parquet and reads it back.

    A stored table survives executor loss, so its upstream shuffle files are released immediately.
    The tables are deleted when the context exits, so ``materialize`` any result needed after that.
    """
    folder = new_work_folder(spark, name)
    table_ids = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    previous_cleanup_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield store
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup_setting)
        SharedPath(spark, folder).delete()
