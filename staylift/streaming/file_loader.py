"""Incremental ingestion of CSV files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylift.session import parallel_map
from staylift.sources.deliveries import count_line_outcomes, scan_files, stage_lines
from staylift.sources.folders import SharedPath, staging_path
from staylift.sources.stored import BucketedTable
from staylift.sources.tables import (
    MAX_BYTES_PER_BATCH,
    append_batch,
    file_stream,
    table_path,
)
from staylift.streaming.runner import start_merge_query

LEDGER_SCHEMA = (
    "file_name string, accepted_lines bigint, rejected_lines bigint, empty_lines bigint"
)


class FileLoader:
    """Appends each new file to the typed tables and the quarantine in ``folder``, exactly once.

    Files must appear atomically, so write them elsewhere and move them in; file age does not matter.
    A header with a missing column, or a data file for an unknown table, fails the stream before any
    file in that micro-batch is loaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._ledger = BucketedTable(
            spark, f"{folder}/ledger", LEDGER_SCHEMA, ["file_name"], buckets=1
        )

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_batch_bytes: int = MAX_BYTES_PER_BATCH,
    ) -> StreamingQuery:
        """Start ingesting the files under ``landing_dir``."""

        def load_batch(batch_id: int, batch_df: DataFrame) -> None:
            staging_dir = staging_path(SharedPath(self._spark, self._folder))
            lines = stage_lines(batch_df, landing_dir, str(staging_dir))
            tables = lines.destinations()
            parallel_map(
                self._spark,
                lambda name: append_batch(
                    tables[name], table_path(self._folder, name), batch_id
                ),
                tables,
            )
            self._ledger.upsert(batch_id, count_line_outcomes(lines.numbered))
            staging_dir.delete()

        files_df = scan_files(
            self._spark, landing_dir, file_stream(self._spark, max_batch_bytes)
        )
        return start_merge_query(
            files_df, load_batch, self._ledger, self._folder, trigger_interval, "append"
        )

    def read(self) -> DataFrame:
        """Return the ledger of accepted, rejected and empty line counts per loaded file."""
        return self._ledger.read()
