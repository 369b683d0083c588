"""Read a directory of uploaded text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from gradeloom.session import overridden
from gradeloom.sources.scratch import materialize

# Spark's default file open cost of 4 MiB creates one task and one output file per 32 small uploads.
_OPEN_COST_BYTES = 32 * 2**10

# By default Spark runs one listing task per subdirectory, up to 10,000 tasks.
_LISTING_TASKS_PER_CORE = 4


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read UTF-8 files into the ``result_lines`` schema, plus a ``file_path`` column.

    ``file_id`` is a hash of the path, so it is stable across runs. Large files are split into blocks and
    read in parallel. Each task numbers its own lines, and ``line_no`` is derived using the line counts of
    the preceding blocks. Small files are packed thousands per task. Lines end in LF or CRLF.
    """
    block_keys = ["file_path", "block_start"]
    line = col("value")
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    small_file_settings = {
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    with overridden(spark, small_file_settings):
        # The generated IDs depend on input partitioning, so materialize them to keep both uses consistent.
        lines = materialize(
            spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
                col("_metadata.file_path").alias("file_path"),
                col("_metadata.file_block_start").alias("block_start"),
                monotonically_increasing_id().alias("running_id"),
                when(line.endswith("\r"), left(line, length(line) - 1))
                .otherwise(line)
                .alias("line_text"),
            )
        )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("n_lines"), F.max("running_id").alias("last_id"))
        .select(*block_keys, (cumulative_lines - col("last_id")).alias("shift"))
    )
    return lines.join(offsets, block_keys).select(
        xxhash64("file_path").alias("file_id"),
        (col("running_id") + col("shift")).cast("int").alias("line_no"),
        "line_text",
        "file_path",
    )
