"""Readers for the exam tables, each stored in a data directory as a file or folder ``<name>.parquet``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from gradeloom.sources.folders import Folder
from gradeloom.sources.schemas import TABLE_SCHEMAS

MAX_BATCH_BYTES = "spark.gradeloom.stream.maxBytesPerBatch"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the exam tables present in ``data_dir``."""
    entries = set(Folder(spark, data_dir).child_names())
    return [name for name in TABLE_SCHEMAS if f"{name}.parquet" in entries]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream. Any backlog is processed in size-limited micro-batches."""
    # Fail fast: a glob with no matches yields an empty stream, which would hide a mistyped path.
    if name not in list_tables(spark, data_dir):
        raise FileNotFoundError(f"{data_dir} holds no {name}.parquet")
    # The file source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    pattern = posixpath.join(data_dir, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", spark.conf.get(MAX_BATCH_BYTES, str(64 * 2**30)))
        # By default, Spark ignores files moved in with a modification time more than a week old.
        .option("maxFileAge", "36500d")
        .parquet(pattern)
    )
