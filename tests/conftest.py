from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from staylift.operators.lookup import BROADCAST_LIMIT_SETTING
from staylift.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings_changed, write_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC to expose any dependence on the session time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs by using many partitions and disabling broadcasts."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionBytes": "2048",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings_changed(spark, settings):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples: Path) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for table_name, rows in generate_edge_case_tables().items():
        for part in range(3):
            write_rows(folder, table_name, rows[part::3])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table_name in generate_edge_case_tables():
        write_rows(folder, table_name, [])
    return str(folder)


@pytest.fixture(scope="session")
def uniform_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset where all members share the same arm, outcome and score and have a null signup date."""
    folder = tmp_path_factory.mktemp("uniform")
    tables = generate_edge_case_tables(seed=11)
    tables["churn_labels"] = [
        (member_id, None, 1, 1) for member_id, *_ in tables["churn_labels"]
    ]
    tables["past_campaign"] = [
        (member_id, None, 0, 0, 0.5, 0.5) for member_id, *_ in tables["past_campaign"]
    ]
    for table_name, rows in tables.items():
        write_rows(folder, table_name, rows)
    return str(folder)
