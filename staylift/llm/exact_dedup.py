"""Sort-based exact deduplication.

Normalised texts are range-partitioned using sampled boundaries. Spark's external sort makes equal texts
adjacent, and each text is compared in full with its neighbour. The document id is part of the partition
key, so a large duplicate group is spread across many tasks. Runs that cross a batch boundary are then
merged, again by comparing their full content.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    substring,
)

from staylift.llm.support.documents import WHITE_SPACE, select_id_and_text
from staylift.llm.support.scratch import scratch_tables
from staylift.llm.support.tasks import map_batches
from staylift.session import materialize

SORT_PREFIX_BYTES = 32
OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")

_RUNS_SCHEMA = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string, run bigint, content binary"


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefer: Column | None = None,
) -> DataFrame:
    """Group documents by normalised text and select one to keep from each group.

    Keeps the row with the highest ``prefer`` value, if given, breaking ties by smallest ``doc_id``. Returns
    one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest
    of the normalised text.

    Null text is treated as empty, and all empty texts form one group. Texts are always compared in full.
    A null id or preference ranks last. Duplicate rows are counted individually, and exactly one row per
    group is marked ``kept``. Other columns are ignored, and empty input returns no rows.
    """
    priority = (lit(0) if prefer is None else prefer).alias("merit")
    texts = select_id_and_text(docs, priority).select(
        "doc_id", "merit", normalise(col("text")).cast("binary").alias("content")
    )
    # Sampled range keys are collected on the driver, so use a prefix and a digest instead of the full text.
    range_keys = [substring("content", 1, SORT_PREFIX_BYTES), col("text_sha256")]
    priority_order = [desc_nulls_last("merit"), asc_nulls_last("doc_id")]
    sorted_texts = (
        texts.withColumn("text_sha256", sha2("content", 256))
        .repartitionByRange(*range_keys, *priority_order)
        .sortWithinPartitions(*range_keys, "content", *priority_order)
        .select(
            "doc_id",
            "text_sha256",
            "content",
            monotonically_increasing_id().alias("position"),
        )
    )
    with scratch_tables(docs.sparkSession, "exact-dedup") as store:
        runs = store(map_batches(sorted_texts, _find_duplicate_runs, _RUNS_SCHEMA))
        complete_runs = runs.filter(col("run").isNull()).select(*OUTPUT_COLUMNS)
        return materialize(
            complete_runs.unionByName(
                _merge_boundary_runs(runs.filter(col("run").isNotNull()))
            )
        )


def _find_duplicate_runs(batch: pa.RecordBatch) -> dict:
    """Find runs of equal content in a sorted batch.

    The first and last runs may continue in other batches, so their first rows retain the content for merging.
    """
    content = batch["content"]
    is_run_start = np.append(
        True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
    )
    run_ids = np.cumsum(is_run_start) - 1
    run_starts = np.flatnonzero(is_run_start)[run_ids]
    in_boundary_run = (run_ids == 0) | (run_ids == run_ids[-1])
    return {
        "doc_id": batch["doc_id"],
        "keep_id": batch["doc_id"].take(run_starts),
        "group_size": np.bincount(run_ids)[run_ids],
        "kept": is_run_start,
        "text_sha256": batch["text_sha256"],
        "run": batch["position"].take(pa.array(run_starts, mask=~in_boundary_run)),
        "content": content.take(
            pa.array(run_starts, mask=~(in_boundary_run & is_run_start))
        ),
    }


def _merge_boundary_runs(boundary_rows: DataFrame) -> DataFrame:
    """Merge runs with equal content across batches, marking only the first row in sort order as ``kept``."""
    run_starts = boundary_rows.filter(col("content").isNotNull())
    groups = run_starts.groupBy("content").agg(
        F.min("run").alias("first_run"),
        min_by("keep_id", "run").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    merged_runs = (
        run_starts.select("run", "content").join(groups, "content").drop("content")
    )
    joined = boundary_rows.select("doc_id", "kept", "text_sha256", "run").join(
        merged_runs, "run"
    )
    return joined.withColumn(
        "kept", col("kept") & (col("run") == col("first_run"))
    ).select(*OUTPUT_COLUMNS)
