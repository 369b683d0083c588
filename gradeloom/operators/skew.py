"""Detection and handling of hot keys, whose groups are too large for one task.

One online school can account for a third of all students. Hot keys are detected from a sample, which
only affects how work is distributed, never the results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when, xxhash64

MIN_SLICE_ROWS = "spark.gradeloom.minSliceRows"
MAX_TASK_ROWS = "spark.gradeloom.maxTaskRows"
SAMPLES_PER_SLICE = 32
MAX_SLICES = 2**16

# Slices are hash-partitioned, so using several per task evens out the load from collisions.
_SLICES_PER_TASK = 4

Transform = Callable[[DataFrame], DataFrame]


def repartition_for_parallelism(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy data. The explicit partition count prevents AQE from coalescing it."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def repartition_by_row_count(
    df: DataFrame, by: Sequence[str], n_rows: float
) -> DataFrame:
    """Repartition a table of about ``n_rows``, scaling the partition count to limit the rows per task.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed size.
    Narrow rows need many times that much memory in a task's sorts and hash tables.
    """
    conf = df.sparkSession.conf
    n_tasks = min(
        math.ceil(n_rows / int(conf.get(MAX_TASK_ROWS, "500000"))), MAX_SLICES
    )
    if n_tasks <= 1:
        return df.repartition(*by)
    return df.repartition(
        max(n_tasks, int(conf.get("spark.sql.shuffle.partitions"))), *by
    )


def _target_slice_count(spark: SparkSession) -> int:
    """Return the number of equal-sized slices needed to fully utilize the cluster."""
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(n_tasks * _SLICES_PER_TASK, MAX_SLICES)


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS, "20000"))


def target_slice_rows(spark: SparkSession, n_rows: float) -> int:
    """Return how many rows of one group a task should process, for a table of ``n_rows``."""
    return max(math.ceil(n_rows / _target_slice_count(spark)), _min_slice_rows(spark))


def group_hash(by: Sequence[str]) -> Column:
    """Return a fixed-size hash of the grouping key. A collision only causes both groups to be split."""
    return xxhash64(lit(0), *by)


def in_groups(by: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether a row's group hash is in ``hashes``."""
    return group_hash(by).isin(sorted(set(hashes)))


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of ``columns``, with each key's hash mapped to the number of tasks of ``task_rows`` it needs.

    ``n_rows`` is the table's estimated row count, or 0 if the table is too small to split.
    """

    columns: Sequence[str]
    tasks: Mapping[int, int]
    task_rows: int
    n_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return in_groups(self.columns, self.tasks)

    def n_salts(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.tasks.items():
            hashes_by_count[count].append(key_hash)
        cases = (
            when(in_groups(self.columns, hashes), count)
            for count, hashes in sorted(hashes_by_count.items())
        )
        return coalesce(*cases, lit(1))


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], task_rows: int | None = None
) -> HotKeys:
    """Find keys with too many rows for one task, in a single scan of only ``columns``.

    The threshold defaults to the target slice size. Pass a lower ``task_rows`` when per-row work is expensive.
    """
    spark = df.sparkSession
    n_slices = _target_slice_count(spark)
    min_rows = task_rows or _min_slice_rows(spark)
    sample_rate = min(1.0, SAMPLES_PER_SLICE / min_rows)
    # The rollup adds the grand total under a null key. Only the top n_slices keys can exceed 1/n_slices of the rows.
    estimated_counts = dict(
        df.select(group_hash(columns).alias("key_hash"))
        .sample(sample_rate, seed=0)
        .rollup("key_hash")
        .agg((F.count("*") / sample_rate).alias("n_rows"))
        .filter(col("n_rows") > min_rows)
        .orderBy(desc("n_rows"))
        .take(n_slices)
    )
    n_rows = estimated_counts.pop(None, 0)
    slice_rows = task_rows or target_slice_rows(spark, n_rows)
    tasks_per_key = {
        key: min(n / slice_rows, n_slices)
        for key, n in estimated_counts.items()
        if n > slice_rows
    }
    # Round up to powers of two to limit the distinct task counts and keep the lookup expression small.
    return HotKeys(
        columns,
        {key: 2 ** math.ceil(math.log2(n)) for key, n in tasks_per_key.items()},
        slice_rows,
        n_rows,
    )


def apply_per_group(
    df: DataFrame, by: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to the groups with hot keys and ``ordinary`` to the rest, and union the results.

    Each ordinary group is shuffled to a single partition, so all windows and aggregations within groups
    share one shuffle. Hot groups keep their input partitioning so they can be pre-aggregated before a shuffle.
    """
    if not by:
        return hot(df)
    hot_keys = find_hot_keys(df, by)
    if not hot_keys:
        return ordinary(repartition_by_row_count(df, by, hot_keys.n_rows))
    is_hot = hot_keys.is_hot()
    return ordinary(
        repartition_by_row_count(df.filter(~is_hot), by, hot_keys.n_rows)
    ).unionByName(hot(df.filter(is_hot)))
