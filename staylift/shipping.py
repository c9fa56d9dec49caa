"""Distribute this package to executors so Spark tasks can import it."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import staylift
from staylift.session import new_work_folder
from staylift.sources.folders import SharedPath

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and ship it to executors once per SparkContext. Not needed when running from an archive."""
    package_dir = Path(staylift.__file__).parent
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = SharedPath(
            spark, f"{new_work_folder(spark, 'source')}/staylift-{uuid.uuid4().hex}.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_contexts.add(spark.sparkContext)
