"""SparkSession setup and shared helpers for checkpointing and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENCY_SETTING = "spark.staylift.concurrentJobs"
DEFAULT_CONCURRENCY = 24
MERGING_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Every stage allocates one broadcast block, and a model fit runs thousands of stages.
    "spark.broadcast.blockSize": "512k",
    # A run or micro-batch generates more than the default 100 cached classes, and adds no JARs that need isolation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Delete checkpoints when their DataFrames are garbage collected, which matters in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # No stream drops late rows, so state grows with the number of members and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_materialized_dfs: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, which never affects results."""
    builder = SparkSession.builder.appName("staylift").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="staylift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{shared_folder(spark)}/staylift/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it survives executor loss. No-op if already materialized."""
    if df not in _materialized_dfs:
        shared_folder(df.sparkSession)
        _materialized_dfs.add(df := df.checkpoint())
    return df


@contextmanager
def unmerged_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable AQE partition coalescing session-wide, so each shuffle partition gets its own task."""
    previous_value = spark.conf.get(MERGING_SETTING)
    spark.conf.set(MERGING_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(MERGING_SETTING, previous_value)


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit the Spark jobs of each ``func(item)`` concurrently and return the results in input order.

    A model fit is a long sequence of short jobs, so a single fit leaves most of a cluster idle.
    """
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    ) as pool:
        # Wrapping once per item gives each thread its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run independent callables concurrently and return their results in input order."""
    return parallel_map(spark, lambda func: func(), funcs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
