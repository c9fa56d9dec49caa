"""Helpers for running this package's NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staylift.shipping import ship_library

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark includes the row that exceeds the limit, so leave headroom for the batch to fit in one slice.
BATCH_BYTES = SLICE_BYTES * 7 // 8


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured.

    The JVM and each Python worker retain the buffers of their largest batch, even while other stages run.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Halve batches recursively until each fits in ``max_bytes`` or has one row, to bound memory usage."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of small, non-empty batches, then release unused Arrow memory."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(split_batches(batches))
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each small batch independently. It must return a dict of the columns in ``schema``."""
    return map_partitions(
        df, lambda batches: (pa.record_batch(func(batch)) for batch in batches), schema
    )
