"""Read and write Parquet tables stored as ``<folder>/<table>.parquet``, a single file or a directory of part files."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from staylift.errors import InputError
from staylift.session import parallel_map, create_local_df
from staylift.sources.folders import SharedPath, publishing
from staylift.sources.schemas import (
    HOLDOUT_PREFIX,
    LOGS,
    get_column_types,
    get_schema_ddl,
)

MAX_BYTES_PER_BATCH = 64 * 1024**3
# By default Spark skips files over a week older than the newest one, and moving a file preserves its modification time.
MAX_FILE_AGE = "3650000d"


class Logs(NamedTuple):
    """The three activity logs."""

    app_usage: DataFrame
    web_visits: DataFrame
    claims: DataFrame


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        spark.read.schema(get_schema_ddl(table_name))
        .parquet(table_path(folder, table_name))
        .select(*get_column_types(table_name))
    )


def read_logs(spark: SparkSession, folder: str) -> Logs:
    """Read the activity logs for the training members."""
    return Logs(*(read_table(spark, folder, log) for log in LOGS))


def has_holdout_logs(spark: SparkSession, folder: str) -> bool:
    """Return whether the hold-out members have log tables separate from the training logs."""
    return any(
        SharedPath(spark, table_path(folder, HOLDOUT_PREFIX + log)).exists()
        for log in LOGS
    )


def read_holdout_logs(spark: SparkSession, folder: str) -> Logs:
    """Read the hold-out logs, falling back to the shared logs if none exist."""
    prefix = HOLDOUT_PREFIX if has_holdout_logs(spark, folder) else ""
    return Logs(*(read_table(spark, folder, prefix + log) for log in LOGS))


def file_stream(
    spark: SparkSession, max_batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that ingests new files regardless of age, in micro-batches of bounded size."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream, picking up files as they are added."""
    if not SharedPath(spark, table_path(folder, table_name)).exists():
        raise InputError(f"{table_path(folder, table_name)} does not exist")
    reader = (
        file_stream(spark, max_batch_bytes)
        .schema(get_schema_ddl(table_name))
        .option("recursiveFileLookup", True)
    )
    # The file source requires a plain path to be a directory; a glob also matches a single file.
    return reader.parquet(table_path(folder, f"{{{table_name}}}"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_dir:
        df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables to ``folder`` in parallel and return DataFrames that read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = parallel_map(
        spark, lambda name: write_table(tables[name], table_path(folder, name)), tables
    )
    return dict(zip(tables, written_dfs))


def append_batch(df: DataFrame, path: str, batch_id: str | int) -> None:
    """Append a batch to a Parquet table as its own partition. Replaying a batch is a no-op."""
    partition_path = f"{path}/batch={quote(str(batch_id), safe='')}"
    if not SharedPath(df.sparkSession, partition_path).exists():
        with publishing(df.sparkSession, partition_path) as staging_dir:
            df.write.parquet(staging_dir)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all rows written by ``append_batch``, including the ``batch`` partition column."""
    schema = f"{schema}, batch string"
    if not SharedPath(spark, path).exists():
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
