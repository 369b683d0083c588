"""Exact k-nearest-neighbour search for points in the unit cube, without comparing all pairs.

1. Duplicate points are interchangeable, so at most k + 1 of each are kept as candidates.
2. Points that are close along a Z-order curve are usually close in space. The k + 1 nearest among a
   point's neighbours on the curve give a radius guaranteed to contain its true k + 1 nearest.
3. Each point searches that radius on a grid whose cells are just wider than it. Dense regions thus
   use fine grids and sparse ones coarse grids, and the search is an equi-join on the cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from gradeloom.functions.arithmetic import squared_distance
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.ordering import Ordering
from gradeloom.operators.skew import find_hot_keys
from gradeloom.sources.scratch import materialize

_MAX_GRID_LEVEL = 40
_EPSILON = 1e-12


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return the k nearest other points per ``key`` as ``neighbour_no``, ``neighbour`` and Euclidean ``distance``.

    ``axes`` must be a small number of non-null columns with values in [0, 1]. Ties are broken by lowest key.
    """
    points = materialize(points.select(key, *axes))
    duplicate_rank = row_number().over(Window.partitionBy(*axes).orderBy(key))
    candidates = materialize(
        points.withColumn("_copy_no", duplicate_rank)
        .filter(col("_copy_no") <= k + 1)
        .withColumn("_curve", _z_order(axes))
    )
    query_points = materialize(_search_radii(candidates, key, axes, k + 1))
    nearest = _nearest_within_radius(query_points, candidates, key, axes, k + 1)
    neighbours = F.slice(
        F.filter("_nearest", lambda candidate: candidate["neighbour"] != col(key)), 1, k
    )
    return (
        join_lookup(points, nearest, axes, "inner", find_hot_keys(points, axes))
        .select(key, posexplode(neighbours).alias("_index", "_found"))
        .select(
            key,
            (col("_index") + 1).alias("neighbour_no"),
            "_found.neighbour",
            "_found.distance",
        )
    )


def _z_order(axes: Sequence[str]) -> Column:
    """Compute a point's Z-order value by interleaving the bits of its coordinates."""
    bits = min(16, 62 // len(axes))
    terms = (
        f"shiftleft(shiftright(bigint(`{axis}` * {2**bits - 1}), {bit}) & 1, {bit * len(axes) + offset})"
        for offset, axis in enumerate(axes)
        for bit in range(bits)
    )
    return expr(" | ".join(terms))


def _distance(axes: Sequence[str], other: Column) -> Column:
    return sqrt(squared_distance(map(col, axes), (other[axis] for axis in axes)))


def _search_radii(
    candidates: DataFrame, key: str, axes: Sequence[str], n_neighbours: int
) -> DataFrame:
    """For each distinct point, compute a ``_radius`` containing ``n_neighbours`` candidates and its grid ``_level``."""
    ordering = Ordering(candidates, [], ["_curve", key])
    curve_window = ordering.window.rowsBetween(-2 * n_neighbours, 2 * n_neighbours)
    distances = sort_array(transform("_nearby", lambda other: _distance(axes, other)))
    radius = (
        coalesce(get(distances, n_neighbours - 1), lit(math.sqrt(len(axes)))) + _EPSILON
    )
    return (
        ordering.sliced(candidates)
        .withColumn("_nearby", collect_list(struct(*axes)).over(curve_window))
        .filter(col("_copy_no") == 1)
        .select(*axes, radius.alias("_radius"))
        .withColumn("_level", least(floor(-log2("_radius")), lit(_MAX_GRID_LEVEL)))
    )


def _nearest_within_radius(
    query_points: DataFrame,
    candidates: DataFrame,
    key: str,
    axes: Sequence[str],
    n_neighbours: int,
) -> DataFrame:
    """Collect each distinct point's ``n_neighbours`` nearest candidates into the sorted array ``_nearest``."""

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate * F.pow(2, "_level"))

    cell_cols = {f"_cell_{axis}": col(axis) for axis in axes}
    levels = query_points.agg(collect_set("_level")).first()[0]
    indexed_candidates = (
        candidates.withColumn("_level", explode(lit(levels).cast("array<bigint>")))
        .withColumns(
            {name: to_cell_index(coordinate) for name, coordinate in cell_cols.items()}
        )
        .select(
            "_level",
            *cell_cols,
            col(key).alias("neighbour"),
            struct(*axes).alias("_other"),
        )
    )
    radius = col("_radius")
    for name, coordinate in cell_cols.items():
        overlapping_cells = sequence(
            to_cell_index(coordinate - radius), to_cell_index(coordinate + radius)
        )
        query_points = query_points.withColumn(name, explode(overlapping_cells))

    join_keys = ["_level", *cell_cols]
    distance_rank = row_number().over(
        Window.partitionBy(*axes).orderBy("distance", "neighbour")
    )
    return (
        join_lookup(
            indexed_candidates,
            query_points,
            join_keys,
            "inner",
            find_hot_keys(indexed_candidates, join_keys),
        )
        .withColumn("distance", _distance(axes, col("_other")))
        .filter(col("distance") <= radius)
        .withColumn("_closeness", distance_rank)
        .filter(col("_closeness") <= n_neighbours)
        .groupBy(*axes)
        .agg(
            sort_array(collect_list(struct("distance", "neighbour"))).alias("_nearest")
        )
    )
