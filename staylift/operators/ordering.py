"""Exact global ranks and running totals that avoid a single-partition window.

Rows are range-partitioned by the sort key. Each partition is ranked or summed independently and
then offset by the totals of the preceding partitions. A skewed group simply spans many
partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from staylift.operators.lookup import lookup_join
from staylift.session import materialize


def with_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank",
    size: str = "members",
) -> DataFrame:
    """Rank the rows of each ``by`` group by ``order``, which must have no ties.

    Adds the 1-based rank as ``name`` and the group's row count as ``size``. Without ``by``, the
    output is sorted by rank, both within and across partitions.
    """
    partitioned_df = _range_partition(df, [*by, *order])
    offset_df = _with_offsets(partitioned_df, by, {"rows": lit(1)})
    rank = col("_before_rows") + col("_position") - col("_first_position") + 1
    return _drop_helper_columns(
        offset_df.withColumns({name: rank, size: col("_total_rows")}), ["rows"]
    )


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    count_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative sums of non-null integer columns by ``order``, which must have no ties within a group.

    For each column in ``count_cols``, adds ``running_<name>`` (up to and including the current
    row) and ``total_<name>`` (over the row's ``by`` group).
    """
    partitioned_df = _range_partition(df, [*by, *order])
    offset_df = _with_offsets(
        partitioned_df, by, {name: col(name) for name in count_cols}
    )
    # Keep one task per range partition; hash partitioning on the ID would send several to the same task.
    offset_df = offset_df.repartitionById(
        max(1, partitioned_df.rdd.getNumPartitions()), "_slice"
    )
    partition_window = (
        Window.partitionBy("_slice", "_group") if by else Window.partitionBy("_slice")
    )
    running_window = partition_window.orderBy("_position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = {}
    for name in count_cols:
        columns[f"running_{name}"] = col(f"_before_{name}") + F.sum(name).over(
            running_window
        )
        columns[f"total_{name}"] = col(f"_total_{name}")
    return _drop_helper_columns(offset_df.withColumns(columns), count_cols)


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition, sort and materialize the rows; range bounds are sampled and could change on recomputation."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )


def _with_offsets(
    partitioned_df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add each group's sums over preceding partitions, its totals, and its first position in the partition."""
    aggs = [
        F.min("_position").alias("_first_position"),
        *(F.sum(expr).alias(name) for name, expr in measures.items()),
    ]
    if by:
        return _add_global_offsets(
            partitioned_df.withColumn("_group", struct(*by)), aggs, list(measures)
        )
    return _inline_offsets(partitioned_df, aggs, list(measures))


def _inline_offsets(
    partitioned_df: DataFrame, aggs: list[Column], names: list[str]
) -> DataFrame:
    """Add offsets as array literals, which stay small because ungrouped data has one summary per partition."""
    summaries = {
        row["_slice"]: row
        for row in partitioned_df.groupBy("_slice").agg(*aggs).collect()
    }
    partition_ids = range(max(summaries, default=0) + 1)

    def get_partition_values(name: str) -> np.ndarray:
        return np.array(
            [summaries[pid][name] if pid in summaries else 0 for pid in partition_ids],
            dtype=np.int64,
        )

    columns = {
        "_first_position": lit(get_partition_values("_first_position"))[col("_slice")]
    }
    for name in names:
        partition_sums = get_partition_values(name)
        columns[f"_before_{name}"] = lit(partition_sums.cumsum() - partition_sums)[
            col("_slice")
        ]
        columns[f"_total_{name}"] = lit(int(partition_sums.sum())).cast("bigint")
    return partitioned_df.withColumns(columns)


def _add_global_offsets(
    partitioned_df: DataFrame, aggs: list[Column], names: list[str]
) -> DataFrame:
    """Compute per-group offsets from partition summaries and join them back to the rows.

    This limits skew: a group's window has one row per partition, and no join key matches more
    than one partition's rows.
    """
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(*aggs)
        .select(
            "_slice",
            "_group",
            "_first_position",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in names
            ),
            *(F.sum(name).over(full_window).alias(f"_total_{name}") for name in names),
        )
    )
    return lookup_join(partitioned_df, offsets, ["_slice", "_group"])


def _drop_helper_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    offset_cols = [
        f"_{prefix}_{name}" for name in names for prefix in ("before", "total")
    ]
    return df.drop("_slice", "_group", "_position", "_first_position", *offset_cols)
