"""Hadoop FileSystem path utilities and all-or-nothing publishing of output directories."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._children())

    def child_count(self) -> int:
        """Count this directory's entries. Much cheaper than ``child_names``, which calls the JVM for each name."""
        return len(self._children())

    def first_match(self, pattern: str) -> str | None:
        """Return an arbitrary path under this directory that matches a Hadoop glob, or None."""
        matches = self._files.globStatus(
            SharedPath(self._spark, f"{escape_glob(str(self))}/{pattern}")._path
        )
        return matches[0].getPath().toString() if matches else None

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each file at or below this path or glob, skipping hidden directory entries."""
        sizes = []
        stack = list(self._files.globStatus(self._path) or [])
        while stack:
            status = stack.pop()
            if status.isDirectory():
                children = self._files.listStatus(status.getPath())
                stack += [
                    child
                    for child in children
                    if not child.getPath().getName().startswith(("_", "."))
                ]
            else:
                sizes.append(status.getLen())
        return sizes

    def _children(self) -> Sequence:
        return self._files.listStatus(self._path) if self.exists() else []

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def write_json(self, value: object) -> None:
        self.write_bytes(json.dumps(value, indent=2).encode())

    def read_json(self) -> dict:
        with closing(self._files.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._files.mkdirs(target.parent._path)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def copy_to(self, target: SharedPath) -> None:
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        if not copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        ):
            raise OSError(f"could not copy {self} to {target}")

    def delete(self) -> None:
        """Delete this path recursively. Use only on paths the caller created during the current run."""
        self._files.delete(self._path, True)


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def staging_path(folder: SharedPath) -> SharedPath:
    """Return a unique staging path under ``folder`` that is hidden from its readers."""
    return folder / f"_staging/{uuid.uuid4().hex}"


def archive_existing_output(target: SharedPath) -> None:
    """Move any existing output to the sibling ``_superseded`` directory. Nothing is deleted."""
    if target.exists():
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        target.move_to(target.parent / f"_superseded/{target.name}/{timestamp}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` once the write succeeds.

    If the write fails, the existing output is left unchanged, so readers never see partial results.
    """
    target = SharedPath(spark, path)
    staged_path = staging_path(target.parent)
    yield str(staged_path)
    archive_existing_output(target)
    staged_path.move_to(target)


def publish_copy(spark: SparkSession, source: str, path: str) -> None:
    """Publish a copy of a small directory, such as a saved policy."""
    with publishing(spark, path) as staged_path:
        SharedPath(spark, source).copy_to(SharedPath(spark, staged_path))
