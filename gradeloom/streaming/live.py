"""Shared streaming infrastructure: query execution, checkpoint recovery and sitting deduplication."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gradeloom.functions.arithmetic import any_of
from gradeloom.operators.joins import join_aggregate
from gradeloom.sources.folders import Folder
from gradeloom.sources.schemas import TABLE_SCHEMAS
from gradeloom.sources.versioned import VersionedTable


class SittingLog(VersionedTable):
    """A log of sittings, deduplicated within and across batches."""

    # Compact each group of this many batches once, to keep small files from accumulating.
    COMPACT_EVERY = 128

    def admit(self, batch: DataFrame, version: int) -> DataFrame:
        """Deduplicate a batch, then append and return the sittings not already in the log."""
        deduplicated = batch.select(*self.schema.names).distinct()
        if self.exists(before=version):
            deduplicated = deduplicated.join(
                self.repeats(batch, version), "sitting_id", "left_anti"
            )
        new_rows = self.append(deduplicated, version)
        if version % self.COMPACT_EVERY == 0:
            self._merge_appends(
                version - self.COMPACT_EVERY + 1, version, sort_by="sitting_id"
            )
        return new_rows

    def related(
        self, df: DataFrame, keys: Sequence[str], version: int, where: Column
    ) -> DataFrame:
        """Return sittings from earlier batches that satisfy ``where`` and match ``df`` on ``keys``."""
        return join_aggregate(
            self.read(before=version).filter(where),
            df.select(*keys).distinct(),
            keys,
            "left_semi",
        )

    def repeats(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the sittings in a batch that already exist in the log.

        IDs increase in reporting order, so a few range filters around the batch's IDs prune most row
        groups. IDs are binned by the logarithm of their distance from the maximum ID. This yields fewer
        than 100 ranges and isolates a duplicate of an old sitting in its own range.
        """
        sitting_id = col("sitting_id")
        lag = float(batch.agg(F.max(sitting_id)).first()[0] or 0) - sitting_id
        ranges = (
            batch.groupBy(floor(2 * log2(1 + lag / 2**16)))
            .agg(F.min(sitting_id), F.max(sitting_id))
            .collect()
        )
        in_range = any_of(
            [
                lit(False),
                *(sitting_id.between(min_id, max_id) for _, min_id, max_id in ranges),
            ]
        )
        return self.related(batch, ["sitting_id"], version, in_range)


class LiveJob(ABC):
    """Base class for streaming queries that store their checkpoint and tables in one directory.

    Batch n writes version n + 1 of each table and depends only on earlier versions. When Spark
    retries a batch after a failure, completed writes are skipped and the rest are rerun from the
    same state, so no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder)

    @abstractmethod
    def update(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result. Safe to read at any time, including from another application."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes
        all available data and stops.
        """
        checkpoint = Folder(self._spark, self._path("checkpoint"))
        tables = (
            attr for attr in vars(self).values() if isinstance(attr, VersionedTable)
        )
        # Without the checkpoint, batch IDs would restart at 0 and writes would be skipped as already committed.
        if not checkpoint.exists() and any(
            table.next_version() > 1 for table in tables
        ):
            raise FileExistsError(
                f"{self._folder} holds tables whose checkpoint is gone; start in a new folder"
            )
        return (
            stream.writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.update(batch, batch_id + 1)

    def _path(self, name: str) -> str:
        return posixpath.join(self._folder, name)

    def _history(self, *columns: str) -> SittingLog:
        """Return this job's log of processed sittings, which stores ``sitting_id`` and ``columns``."""
        schema = StructType(
            [TABLE_SCHEMAS["sittings"][name] for name in ("sitting_id", *columns)]
        )
        return SittingLog(self._spark, self._path("history"), schema)
