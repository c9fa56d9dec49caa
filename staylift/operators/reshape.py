"""DataFrame reshaping helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``id_cols``, ``feature`` and a double ``value``."""
    wide_df = df.select(*id_cols, *(col(name).cast("double") for name in features))
    return wide_df.unpivot(list(id_cols), list(features), "feature", "value")


def fill_missing_keys(
    report: DataFrame, key: str, values: Sequence, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one report row per key in ``values``. Missing keys get 0 in ``count_cols`` and nulls elsewhere."""
    keys_df = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(key)
    )
    return keys_df.join(report, key, "left").withColumns(
        {name: coalesce(name, lit(0)) for name in count_cols}
    )
