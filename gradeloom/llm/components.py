"""Connected components by union-find over an edge table, using only DataFrame operations.

Every edge points from a node to a parent with a smaller id. *Find* repoints each edge to its grandparent, and
*union* attaches all parents of a node to the smallest of them. Alternating the two turns every
component into a star in O(log^2 n) steps and never increases the edge count. These are the large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from gradeloom.operators.joins import join_lookup
from gradeloom.operators.skew import HotKeys, find_hot_keys, target_slice_rows
from gradeloom.sources.scratch import Workspace


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. ``edges`` has two integer columns.

    Root nodes are omitted; :func:`with_roots` fills them in. The result is materialized in ``workspace``.
    """
    non_loop_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    parent_edges = non_loop_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    forest = workspace.table(parent_edges.distinct())
    while True:
        converged, max_degree = _check_convergence(forest)
        if converged:
            return forest.withColumnRenamed("parent", "root")
        rows_per_task = target_slice_rows(forest.sparkSession, 0)
        hot = (
            find_hot_keys(_explode_edge_endpoints(forest), ["node"])
            if max_degree > rows_per_task
            else HotKeys([], {}, rows_per_task)
        )
        previous = forest
        forest = workspace.table(_union(_find(forest, hot), hot))
        workspace.release(previous)


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself if it has no row in ``roots``."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def min_per_component(nodes: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Return each ``node`` with the minimum of ``column`` over its component."""
    nodes_with_roots = with_roots(nodes.select("node", column), roots)
    component_mins = nodes_with_roots.groupBy("root").agg(F.min(column).alias(column))
    hot = find_hot_keys(roots, ["root"])
    return join_lookup(
        nodes_with_roots.drop(column),
        component_mins,
        ["root"],
        "inner",
        hot,
        match_nulls=False,
    ).drop("root")


def _explode_edge_endpoints(forest: DataFrame) -> DataFrame:
    return forest.select(posexplode(array("parent", "node")).alias("is_child", "node"))


def _check_convergence(forest: DataFrame) -> tuple[bool, int]:
    """Return whether every child node has exactly one edge, and the maximum node degree."""
    degrees = (
        _explode_edge_endpoints(forest)
        .groupBy("node")
        .agg(F.max("is_child").alias("is_child"), count("*").alias("n_links"))
    )
    return degrees.agg(
        count_if((col("is_child") == 1) & (col("n_links") > 1)) == 0, F.max("n_links")
    ).first()


def _min_parents(forest: DataFrame) -> DataFrame:
    return forest.groupBy("node").agg(F.min("parent").alias("smallest"))


def _find(forest: DataFrame, hot: HotKeys) -> DataFrame:
    grandparents = _min_parents(forest).withColumnRenamed("node", "parent")
    joined = join_lookup(
        forest,
        grandparents,
        ["parent"],
        "left",
        replace(hot, columns=["parent"]),
        match_nulls=False,
    )
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _union(forest: DataFrame, hot: HotKeys) -> DataFrame:
    joined = join_lookup(
        forest, _min_parents(forest), ["node"], "inner", hot, match_nulls=False
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()
