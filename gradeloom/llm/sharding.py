"""Size-balanced sharding of a corpus using sample-based range partitioning.

Documents are ordered by text hash, which mixes sources and co-locates identical texts. Keys are sampled in
proportion to their size, and the sample quantiles split the key space into ranges, many per shard. Exact range
sizes are then computed. An oversized range, such as one with many duplicates, is resampled and split on a
longer key prefix. A shard consists of consecutive ranges, and each range's rows are numbered by one task.
Only the sample is collected to the driver, and its size depends on the number of ranges, not of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from gradeloom.llm.corpus import document_id, lengths_to_offsets
from gradeloom.sources.scratch import materialize

MAX_RANGES = 2**16
_RANGES_PER_SHARD = 128
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16
_MAX_RANGE_SIZE_FACTOR = 2

# The sort key has 16 hex digits each for the content hash, document id and row id. Each pass splits on one more part.
_KEY_LENGTHS = (16, 32, 48)
_UPPER_BOUND_SENTINEL = "~"


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus 1, so null and empty texts have size 1."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Set ``size`` to :func:`text_size` and assign rows to shards by text hash using :func:`assign_ranges`."""
    return assign_ranges(
        docs.withColumn("size", text_size()), xxhash64("text"), n_shards
    )


def assign_ranges(df: DataFrame, content_hash: Column, n_shards: int) -> DataFrame:
    """Assign ``shard``, ``slot`` and ``key_range`` to records that have a ``doc_id`` and a positive ``size``.

    Slots are consecutive zero-based row numbers within a shard. Shard sizes deviate from the mean by about 1%, or by
    one record's size if that is larger, since records are never split. Rows with the same ``content_hash`` share a
    shard unless they exceed 1/64 of one, in which case they may cross a boundary. Ties are ordered by id, and null ids
    and duplicate rows each get a slot. The result depends on the rows and the number of shuffle partitions, but not
    on the input layout. Other columns are unchanged, and empty input gives empty output.
    """
    if not 1 <= n_shards <= MAX_RANGES:
        raise ValueError(f"The number of shards must be from 1 to {MAX_RANGES}")
    spark = df.sparkSession
    key_parts = content_hash, zeroifnull(document_id()), monotonically_increasing_id()
    sort_key = concat(*(lpad(F.hex(part), 16, "0") for part in key_parts))
    keyed_df = materialize(
        df.select(struct("*").alias("row"), "size", sort_key.alias("key"))
    )
    total_size = keyed_df.agg(F.sum("size")).first()[0] or 1
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(
        max(n_shards * _RANGES_PER_SHARD, n_tasks * _RANGES_PER_TASK), MAX_RANGES
    )
    bounds, sizes, counts = _compute_range_bounds(
        keyed_df, total_size, max(total_size / n_ranges, 1)
    )

    # Assign each range to the shard that contains its byte midpoint.
    shards = (
        (lengths_to_offsets(sizes)[:-1] + sizes / 2) / total_size * n_shards
    ).astype(np.int32)
    row_offsets = lengths_to_offsets(counts)
    first_slots = row_offsets[:-1] - row_offsets[np.searchsorted(shards, shards)]
    range_lookup = pa.table(
        {"key_range": np.arange(len(sizes)), "shard": shards, "first_slot": first_slots}
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("key_range").orderBy("key"))
        - 1
    )
    assigned_df = _with_key_range(keyed_df, bounds).join(
        broadcast(spark.createDataFrame(range_lookup)), "key_range"
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    row = row.withField("key_range", col("key_range"))
    return assigned_df.withColumn("slot", slot).select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, with one ``shard=N`` partition per shard.

    Each shard is written by multiple tasks, and each file is sorted by slot.
    """
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _compute_range_bounds(
    df: DataFrame, total_size: int, target_size: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return range bounds about ``target_size`` bytes apart, and the exact size and row count of each range."""
    bounds = np.empty(0, "S1")
    sizes = np.array([total_size])
    counts = np.zeros(1, np.int64)
    for key_length in _KEY_LENGTHS:
        oversized_ranges = np.flatnonzero(sizes > _MAX_RANGE_SIZE_FACTOR * target_size)
        if key_length > _KEY_LENGTHS[0] and not len(oversized_ranges):
            break
        to_split_df = df
        if len(bounds):
            to_split_df = _with_key_range(df, bounds).filter(
                col("key_range").isin(oversized_ranges.tolist())
            )
        bounds = np.union1d(
            bounds, _sample_splitters(to_split_df, key_length, target_size)
        )
        range_stats = (
            _with_key_range(df, bounds)
            .groupBy("key_range")
            .agg(F.sum("size"), count("*"))
            .toArrow()
        )
        key_ranges, *aggregates = (column.to_numpy() for column in range_stats.columns)
        sizes, counts = np.zeros((2, len(bounds) + 1), np.int64)
        sizes[key_ranges], counts[key_ranges] = aggregates
    return bounds, sizes, counts


def _sample_splitters(df: DataFrame, key_length: int, target_size: float) -> np.ndarray:
    """Return range bounds from the quantiles of a size-weighted sample of key prefixes."""
    stride = target_size / _SAMPLES_PER_RANGE
    prefixes_df = df.groupBy(substring("key", 1, key_length).alias("prefix")).agg(
        F.sum("size").alias("size")
    )
    uniform = shiftrightunsigned(xxhash64("prefix"), 11) / 2.0**53
    sample = (
        prefixes_df.filter(uniform * stride < col("size")).toArrow().sort_by("prefix")
    )
    keys = sample["prefix"].to_numpy()
    weights = np.maximum(sample["size"].to_numpy(), stride)
    quantiles = (np.cumsum(weights) - weights) // target_size
    # Isolate each hot prefix in its own range, so that splitting it again does not affect its neighbours.
    is_hot = weights >= target_size
    bounds = [
        *keys[is_hot | (np.diff(quantiles, prepend=0) > 0)],
        *(key + _UPPER_BOUND_SENTINEL for key in keys[is_hot]),
    ]
    return np.array(bounds, "S")


def _with_key_range(df: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Add ``key_range``, the number of range bounds less than or equal to the row's key."""
    broadcast_bounds = df.sparkSession.sparkContext.broadcast(bounds)

    @arrow_udf("long")
    def find_range(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                broadcast_bounds.value,
                keys.to_numpy(zero_copy_only=False).astype("S"),
                side="right",
            )
        )

    return df.withColumn("key_range", find_range("key"))
