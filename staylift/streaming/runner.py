"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylift.sources.stored import BucketedTable


def stream_writer(
    stream_df: DataFrame, checkpoint_path: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer that triggers every ``trigger_interval``, such as '1 minute'.

    Without an interval, the query processes all available data and stops.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_merge_query(
    stream_df: DataFrame,
    merge_fn: Callable[[int, DataFrame], None],
    target_table: BucketedTable,
    folder: str,
    trigger_interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``merge_fn`` on each micro-batch not yet committed to ``target_table``.

    ``merge_fn`` must consume every row of the batch and commit to ``target_table`` as its last step.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if target_table.has(batch_id):
            # This batch was committed just before a shutdown. It must still run to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            merge_fn(batch_id, batch_df)

    return (
        stream_writer(stream_df, f"{folder}/checkpoint", trigger_interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def deduplicate_stream(stream_df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Deduplicate a stream on ``key`` (all columns by default), however late the duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to one task.
    To limit skew, identical rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key
    )
