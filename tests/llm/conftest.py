from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from staylift.llm.support import linking, skew
from tests.support import settings_changed


@pytest.fixture
def crowded(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths on small inputs: hot-key salting, many tiles, small batches and no broadcasts."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(skew, "SAMPLE_RATE", 1.0)
    monkeypatch.setattr(linking, "TILE_SIDE", 8)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings_changed(spark, settings):
        yield
