"""A keyed Parquet table with exactly-once batch upserts.

Each batch writes only its changed rows to its own directory, then adds a commit marker in ``_commits``.
Readers see only committed directories, so an interrupted write leaves the previous version readable, and
a replayed batch is detected by its marker. A table supports only one writer at a time.

Every directory is partitioned by a hash bucket of the first key column and sorted by key within each bucket.
A batch reads only the buckets containing its keys, and compacts only those into a new snapshot once they
exceed the compaction threshold. Its cost therefore scales with the batch rather than the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from staylift.errors import InputError
from staylift.operators.lookup import semi_join
from staylift.operators.reshape import union_all
from staylift.session import create_local_df
from staylift.sources.folders import SharedPath, publishing

BUCKETS_SETTING = "spark.staylift.storedBuckets"
DEFAULT_BUCKETS = 16
SNAPSHOT, CHANGES = "snapshot", "changes"


class _Commit(NamedTuple):
    folder: str
    kind: str
    batch: str

    @classmethod
    def parse(cls, folder: str) -> _Commit:
        _, kind, _, batch_id = folder.split("-", 3)
        return cls(folder, kind, unquote(batch_id))

    @property
    def replaces_all(self) -> bool:
        """Whether this is a batch's full-table snapshot. A compaction snapshot covers only its own buckets."""
        return self.kind == SNAPSHOT and self.batch != ""


class BucketedTable:
    """A hash-bucketed table with one row per ``key``, stored under ``folder``.

    The number of ``buckets`` is fixed by the first write. It defaults to ``spark.staylift.storedBuckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 16,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._root = SharedPath(spark, folder)
        self._ddl = schema
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._compact_after = compact_after
        self._wanted_buckets = buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        self._known_commits: list[_Commit] = []
        self._known_buckets: dict[_Commit, set[int]] = {}
        self._own_parts: set[tuple[_Commit, int]] = set()
        self._retired_parts: set[tuple[_Commit, int]] = set()

    def has(self, batch_id: str | int) -> bool:
        """Return whether a batch has been committed."""
        return any(commit.batch == str(batch_id) for commit in self._commits())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``keys_df``, which holds the full key or a key prefix."""
        if keys_df is None:
            return self._current(self._live())
        buckets = (
            [row[0] for row in keys_df.select(self._bucket()).distinct().collect()]
            if self._commits()
            else []
        )
        versions = self._live(buckets)
        return (
            self._latest(semi_join(self._numbered(versions), keys_df))
            if versions
            else self._current(versions)
        )

    def written_by(self, batch_id: str | int) -> DataFrame:
        """Return the rows written by the latest upsert, so that downstream steps can be replayed from them."""
        commit = next(
            commit for commit in self._commits() if commit.batch == str(batch_id)
        )
        return self._rows(commit, self._buckets_in(commit))

    def upsert(self, batch_id: str | int, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key. No-op if the batch is already committed."""
        if self.has(batch_id):
            return
        self._commit(CHANGES, batch_id, rows)
        affected = self._buckets_in(self._commits()[-1])
        versions = self._live(affected).values()
        to_compact = [
            bucket
            for bucket in affected
            if sum(bucket in ids for ids in versions) > self._compact_after
        ]
        if to_compact:
            self._commit(SNAPSHOT, "", self._current(self._live(to_compact)))

    def replace(self, batch_id: str | int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. No-op if the batch is already committed."""
        if not self.has(batch_id):
            self._commit(SNAPSHOT, batch_id, rows)

    def superseded(self) -> list[str]:
        """List the obsolete partition directories that a retention job can delete.

        A writer deletes those it created itself, one snapshot later so that in-flight reads can finish.
        """
        # Keep the last batch for `written_by`, even if it was compacted immediately.
        partitions = {
            (commit, bucket)
            for commit in self._commits()[:-2]
            for bucket in self._buckets_in(commit)
        }
        paths = (
            self._part(*partition)
            for partition in sorted(partitions - self._live_parts())
        )
        return [str(path) for path in paths if path.exists()]

    def _commits(self) -> list[_Commit]:
        """Return the commit log. Markers are append-only, so the cache is valid while their count is unchanged."""
        commits_dir = self._root / "_commits"
        if commits_dir.child_count() != len(self._known_commits):
            self._known_commits = [
                _Commit.parse(name) for name in commits_dir.child_names()
            ]
        return self._known_commits

    def _bucket_count(self) -> int:
        layout_path = self._root / "_layout.json"
        if layout_path.exists():
            return layout_path.read_json()["buckets"]
        if self._commits():
            raise InputError(
                f"{self._root} was written without buckets; build it again in a new folder"
            )
        return self._wanted_buckets

    def _bucket(self) -> Column:
        key_field = self._schema[self._key[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)),
            lit(self._bucket_count()),
        )

    def _buckets_in(self, commit: _Commit) -> set[int]:
        if commit not in self._known_buckets:
            names = (self._root / commit.folder).child_names()
            self._known_buckets[commit] = {
                int(name.partition("=")[2])
                for name in names
                if name.startswith("bucket=")
            }
        return self._known_buckets[commit]

    def _live(self, buckets: Iterable[int] | None = None) -> dict[_Commit, set[int]]:
        """Map each commit needed to read ``buckets`` (default: all) to the buckets it supplies, oldest first."""
        pending = set(range(self._bucket_count()) if buckets is None else buckets)
        live_commits = {}
        for commit in reversed(self._commits()):
            if matched_buckets := pending & self._buckets_in(commit):
                live_commits[commit] = matched_buckets
            if commit.kind == SNAPSHOT:
                pending -= matched_buckets
            if commit.replaces_all or not pending:
                break
        return dict(reversed(live_commits.items()))

    def _live_parts(self) -> set[tuple[_Commit, int]]:
        return {
            (commit, bucket)
            for commit, buckets in self._live().items()
            for bucket in buckets
        }

    def _part(self, commit: _Commit, bucket: int) -> SharedPath:
        return self._root / f"{commit.folder}/bucket={bucket}"

    def _rows(self, commit: _Commit, buckets: set[int]) -> DataFrame:
        data_dir = str(self._root / commit.folder)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{data_dir}/bucket={bucket}" for bucket in buckets)
        )

    def _current(self, versions: dict[_Commit, set[int]]) -> DataFrame:
        """Merge deltas into each bucket's base version. The base is large, so it is anti-joined, not aggregated."""
        if not versions:
            return create_local_df(self._spark, [], self._ddl)
        base_versions = {}
        delta_versions = {}
        seen = set()
        for commit, buckets in versions.items():
            base_versions[commit], delta_versions[commit], seen = (
                buckets - seen,
                buckets & seen,
                seen | buckets,
            )
        base_df = self._numbered(base_versions).drop("_version")
        if not any(delta_versions.values()):
            return base_df
        updates_df = self._latest(self._numbered(delta_versions))
        return updates_df.unionByName(
            base_df.join(updates_df.select(*self._key), self._key, "left_anti")
        )

    def _numbered(self, versions: dict[_Commit, set[int]]) -> DataFrame:
        return union_all(
            self._rows(commit, buckets).withColumn("_version", lit(version))
            for version, (commit, buckets) in enumerate(versions.items())
            if buckets
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self._schema.names), "_version")
        return (
            versioned_df.groupBy(*self._key)
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )

    def _commit(self, kind: str, batch_id: str | int, rows: DataFrame) -> None:
        if not (layout_path := self._root / "_layout.json").exists():
            with publishing(self._spark, str(layout_path)) as staged_path:
                SharedPath(self._spark, staged_path).write_json(
                    {"buckets": self._bucket_count()}
                )
        name = f"{len(self._commits()):010d}-{kind}-{uuid.uuid4().hex[:8]}-{quote(str(batch_id), safe='')}"
        df = (
            rows.to(self._schema)
            .withColumn("bucket", self._bucket())
            .hint("rebalance", "bucket")
        )
        df.sortWithinPartitions("bucket", *self._key).write.partitionBy(
            "bucket"
        ).parquet(str(self._root / name))
        (self._root / f"_commits/{name}").touch()
        self._known_commits.append(commit := _Commit.parse(name))
        self._own_parts |= {(commit, bucket) for bucket in self._buckets_in(commit)}
        if kind == SNAPSHOT:
            self._clear_own_parts()

    def _clear_own_parts(self) -> None:
        for partition in self._retired_parts:
            self._part(*partition).delete()
        self._retired_parts = self._own_parts - self._live_parts()
        self._own_parts -= self._retired_parts
