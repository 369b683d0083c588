"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new subdirectory named after its version and becomes visible only once complete.
Data is never modified or deleted in place, so an interrupted job leaves the previous state readable.
Writing an existing version is a no-op. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from gradeloom.operators.joins import join_aggregate
from gradeloom.sources.folders import Folder
from gradeloom.sources.local import create_local_df

_COMMIT_NAME = re.compile(r"(\d+)-since-(\d+)-\w+")
_VERSION, _REMOVED = "_version", "_removed"

# Compacting a keyed table writes a new snapshot once its deltas reach this fraction of the last snapshot's bytes.
_SNAPSHOT_SHARE = 0.25


class _Commit(NamedTuple):
    """A single write covering versions ``since`` through ``version``."""

    version: int
    since: int
    name: str


class VersionedTable:
    """A versioned table that supports appends and full overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self, before: int | None = None) -> bool:
        """Return whether a completed commit exists, optionally limited to versions below ``before``."""
        return any(self._live_commits(before))

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return next((commit.version + 1 for commit in self._live_commits()), 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to version ``before``."""
        return self._scan(self._live_commits(before)).select(*self.schema.names)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` and return the committed rows."""
        return self._commit(df, version)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the committed rows."""
        return self._commit(df, version, since=0)

    def superseded_paths(self) -> list[str]:
        """List subdirectories that can be cleaned up, as neither readers nor a retry of the last write need them."""
        latest_version = self.next_version() - 1
        retained = set(self._live_commits(before=latest_version))
        stale = (
            commit
            for commit in self._attempts()
            if commit.version < latest_version and commit not in retained
        )
        return [self._folder.child(commit.name).path for commit in stale]

    def _merge_appends(self, since: int, version: int, sort_by: str) -> None:
        """Compact the appends from ``since`` through ``version`` into one commit with fewer, sorted files."""
        recent_commits = takewhile(
            lambda commit: commit.version >= since,
            self._live_commits(before=version + 1),
        )
        self._commit(self._scan(recent_commits).orderBy(sort_by), version, since)

    def _commit(
        self,
        df: DataFrame,
        version: int | None,
        since: int | None = None,
        removed: Column | None = None,
    ) -> DataFrame:
        version = self.next_version() if version is None else version
        since = version if since is None else since
        prior_attempts = (
            commit
            for commit in self._attempts()
            if (commit.version, commit.since) == (version, since)
        )
        commit = next(filter(self._is_complete, prior_attempts), None)
        if commit is None:
            commit = _Commit(
                version, since, f"{version:09d}-since-{since}-{uuid.uuid4().hex}"
            )
            folder = self._folder.child(commit.name)
            df.select(
                *(col(field.name).cast(field.dataType) for field in self.schema),
                lit(version).cast("long").alias(_VERSION),
                (lit(False) if removed is None else removed).alias(_REMOVED),
            ).write.parquet(folder.path)
            folder.mark_complete()
        return self._scan([commit]).select(*self.schema.names)

    def _attempts(self) -> list[_Commit]:
        """List all commits, including incomplete ones, ordered by newest version, then widest version range."""
        matches = filter(None, map(_COMMIT_NAME.fullmatch, self._folder.child_names()))
        attempts = (
            _Commit(int(match[1]), int(match[2]), match[0]) for match in matches
        )
        return sorted(attempts, key=lambda commit: (-commit.version, commit.since))

    def _is_complete(self, commit: _Commit) -> bool:
        return self._folder.child(commit.name).is_complete()

    def _live_commits(self, before: int | None = None) -> Iterator[_Commit]:
        """Yield the completed commits that make up the table state, newest first."""
        for commit in self._attempts():
            if (before is None or commit.version < before) and self._is_complete(
                commit
            ):
                yield commit
                before = commit.since

    def _scan(self, commits: Iterable[_Commit]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField(_VERSION, LongType()),
                StructField(_REMOVED, BooleanType()),
            ]
        )
        paths = [self._folder.child(commit.name).path for commit in commits]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self._spark, [], schema)
        )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. Updates write only the changed rows.

    Reads apply the deltas to the latest snapshot. After ``compact_after`` updates, the deltas are
    compacted into one so that read cost does not grow with the table's history. The snapshot is
    rewritten only when the deltas are large relative to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._compact_after = compact_after

    def read(self, before: int | None = None) -> DataFrame:
        commits = list(self._live_commits(before))
        df = self._scan(commits[-1:])
        if len(commits) > 1:
            deltas = self._scan(commits[:-1])
            unchanged = df.alias("old").join(
                deltas.alias("new"), self._same_key(), "left_anti"
            )
            df = unchanged.unionByName(self._latest(deltas))
        return df.filter(~col(_REMOVED)).select(*self.schema.names)

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` that match ``keys``, which contains some or all of the key columns.

        The keys are broadcast if their measured size is small, so that only matching rows are shuffled.
        """
        commits = list(self._live_commits(before))
        df = self._scan(commits)
        if commits:
            df = self._latest(
                join_aggregate(df, keys.distinct(), keys.columns, "left_semi")
            )
        return df.filter(~col(_REMOVED)).select(*self.schema.names)

    def upsert(
        self, df: DataFrame, version: int | None = None, removed: Column | None = None
    ) -> DataFrame:
        """Insert or update rows by key, deleting the keys for which ``removed`` is true.

        Keys must be unique in ``df``. Returns the committed rows, including tombstones.
        """
        committed = self._commit(df, version, removed=removed)
        *deltas, snapshot = self._live_commits()
        if len(deltas) >= self._compact_after:
            self._compact(deltas, snapshot)
        return committed

    def revise(
        self, old: DataFrame, new: DataFrame, version: int | None = None
    ) -> None:
        """Replace the subset of rows in ``old`` with ``new``, writing only the differences."""
        old, new = (
            df.select(*self.key, struct(*self.schema.names).alias("row")).alias(side)
            for side, df in (("old", old), ("new", new))
        )
        differences = (
            old.join(new, self._same_key(), "full")
            .filter(~col("old.row").eqNullSafe(col("new.row")))
            .select(
                coalesce("new.row", "old.row").alias("row"),
                col("new.row").isNull().alias(_REMOVED),
            )
        )
        self.upsert(
            differences.select("row.*", _REMOVED), version, removed=col(_REMOVED)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.key)
            .agg(max_by(struct(*df.columns), _VERSION).alias("row"))
            .select("row.*")
        )

    def _compact(self, deltas: Sequence[_Commit], snapshot: _Commit) -> None:
        *delta_bytes, snapshot_bytes = (
            self._folder.child(commit.name).size() for commit in (*deltas, snapshot)
        )
        if sum(delta_bytes) >= _SNAPSHOT_SHARE * snapshot_bytes:
            self.replace(self.read(), deltas[0].version)
        else:
            self._commit(
                self._latest(self._scan(deltas)),
                deltas[0].version,
                deltas[-1].since,
                col(_REMOVED),
            )

    def _same_key(self) -> list[Column]:
        return [col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in self.key]
