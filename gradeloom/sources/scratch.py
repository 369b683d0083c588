"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradeloom.sources.folders import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Falls back to local disk only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gradeloom-"))
    return context.getCheckpointDir()


def _generate_unique_path(spark: SparkSession, name: str) -> str:
    return posixpath.join(shared_root(spark), "gradeloom", f"{name}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if given, otherwise a unique path for the job under the shared directory."""
    folder = str(output) if output else _generate_unique_path(spark, job)
    _log.info("%s writes to %s", job, folder)
    return folder


def _write_temporary(
    df: DataFrame, clustered_by: str | None
) -> tuple[DataFrame, TemporaryFolder]:
    spark = df.sparkSession
    folder = TemporaryFolder(spark, _generate_unique_path(spark, "scratch"))
    if clustered_by is None:
        df.write.mode("append").parquet(folder.path)
        return spark.read.schema(df.schema).parquet(folder.path), folder
    # Bucketing requires a catalog table. The DataFrame retains the bucket spec, so the entry is dropped immediately.
    table_name = f"gradeloom_scratch_{uuid.uuid4().hex}"
    limits = (
        int(spark.conf.get(f"spark.sql.{key}"))
        for key in ("shuffle.partitions", "sources.bucketing.maxBuckets")
    )
    df.write.bucketBy(min(limits), clustered_by).saveAsTable(
        table_name, format="parquet", path=folder.path
    )
    try:
        return spark.table(table_name), folder
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize(df: DataFrame, clustered_by: str | None = None) -> DataFrame:
    """Write an intermediate result to a temporary table that is retained until the application exits.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics, so it is broadcast only if it is small.

    ``clustered_by`` buckets the table so that aggregations and joins on that column avoid a shuffle.
    The input should already be partitioned by that column, or the write produces many small files.
    """
    return _write_temporary(df, clustered_by)[0]


class Workspace:
    """Context manager that cleans up a multi-step job's intermediate tables to limit disk usage.

    Each step's shuffle files are deleted as soon as its table is written. Tables are deleted by
    :meth:`release` or on exit from the ``with`` block, unless retained with :meth:`keep`.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def table(self, df: DataFrame, clustered_by: str | None = None) -> DataFrame:
        """Materialize ``df`` as a table managed by this workspace. See :func:`materialize`."""
        conf = df.sparkSession.conf
        previous_setting = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            table, folder = _write_temporary(df, clustered_by)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_setting)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that downstream steps no longer need."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table until the application exits. Use this when the job's result depends on it."""
        del self._folders[table]
        return table


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
