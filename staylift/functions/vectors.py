"""Column expressions for building MLlib vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    nanvl,
    sequence,
    sort_array,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructType

MISSING_VALUE_SENTINEL = -1e30


def feature_vector(
    df: DataFrame, features: Sequence[str], fill_value: float = 0.0
) -> Column:
    """Assemble numeric columns into a feature vector. A single vector column is returned unchanged."""
    if _is_vector(df, features):
        return col(features[0])
    return array_to_vector(
        array(*(impute_missing(name, fill_value) for name in features))
    )


def feature_arrays(
    df: DataFrame, features: Sequence[str], fill_value: float
) -> list[Column]:
    """Return the features as a ``values`` array, plus an ``indices`` array if the input is a vector column."""
    if not _is_vector(df, features):
        return [
            array(*(impute_missing(name, fill_value) for name in features)).alias(
                "values"
            )
        ]
    vector = unwrap_udt(col(features[0]))
    indices = coalesce(
        vector["indices"], sequence(lit(0), F.size(vector["values"]) - 1)
    )
    return [vector["values"].alias("values"), indices.alias("indices")]


def impute_missing(feature: str, fill_value: float) -> Column:
    """Cast a feature to double and replace null and NaN with ``fill_value``, since MLlib rejects missing values."""
    return coalesce(
        nanvl(col(feature).cast("double"), lit(fill_value)), lit(fill_value)
    )


def feature_width(df: DataFrame, features: Sequence[str]) -> int:
    """Return the length of ``feature_vector`` for a non-empty DataFrame."""
    return (
        df.select(*features).first()[0].size
        if _is_vector(df, features)
        else len(features)
    )


def _is_vector(df: DataFrame, features: Sequence[str]) -> bool:
    return len(features) == 1 and isinstance(df.schema[features[0]].dataType, VectorUDT)


def sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from an array of ``(index, value)`` structs.

    Spark cannot cast a struct to a vector, but it can parse one from JSON, which keeps the rows in the JVM.
    """
    sorted_entries = sort_array(entries)
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        sorted_entries["index"].alias("indices"),
        sorted_entries["value"].alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
