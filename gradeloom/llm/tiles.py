"""Compare hash bucket members in bounded-size tiles without materializing all candidate pairs.

A large bucket is hash-partitioned into blocks. A *tile* is a pair of blocks, or one block paired with itself,
and a bucket's tiles are distributed across tasks. Each task compares a tile as a matrix and emits only the
edges needed to connect the matching members.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from gradeloom.operators.joins import join_lookup
from gradeloom.operators.skew import find_hot_keys, repartition_for_parallelism
from gradeloom.sources.scratch import Workspace


def filter_shared_buckets(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep rows whose ``bucket`` has more than one member, and add the bucket size as ``n_members``."""
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("n_members"))
    shared_buckets = workspace.table(bucket_sizes.filter(col("n_members") > 1))
    return join_lookup(
        members,
        shared_buckets,
        ["bucket"],
        "inner",
        find_hot_keys(members, ["bucket"]),
        match_nulls=False,
    )


def build_tiles(members: DataFrame, value: Column, block_size: int) -> DataFrame:
    """Group the output of :func:`filter_shared_buckets` into one row per tile.

    Each row has the ``bucket`` and two blocks, ``rows`` and ``columns``, which list each member's ``value``.
    Members are assigned to blocks by a hash of their distinct ``node``, so a block holds at most roughly
    ``block_size`` members. ``columns`` is null for diagonal tiles, where a block is paired with itself.
    """
    n_blocks = ceil(col("n_members") / block_size)
    tile_keys = ["bucket", "low", "high"]
    tile_members = (
        members.withColumn("own", pmod(xxhash64("node"), n_blocks))
        .withColumn("other", explode(sequence(lit(0).cast("long"), n_blocks - 1)))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .select(
            *tile_keys, (col("own") == col("low")).alias("is_row"), value.alias("value")
        )
    )
    side_conditions = {"rows": col("is_row"), "columns": ~col("is_row")}
    block_aggs = (
        collect_list(when(condition, col("value"))).alias(name)
        for name, condition in side_conditions.items()
    )
    tiles = (
        repartition_for_parallelism(tile_members, tile_keys)
        .groupBy(*tile_keys)
        .agg(*block_aggs)
    )
    is_off_diagonal = col("low") < col("high")
    non_empty_tiles = tiles.filter(
        (size("rows") > 0) & (~is_off_diagonal | (size("columns") > 0))
    )
    return non_empty_tiles.select(
        "bucket", "rows", when(is_off_diagonal, col("columns")).alias("columns")
    )


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component.

    Nodes are numbered from 0, and ``src`` and ``dst`` hold the endpoints of the undirected edges.
    """
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
