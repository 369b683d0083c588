"""Joins that keep tasks balanced when join keys are skewed.

A side is broadcast only after Spark or :func:`join_aggregate` has measured it to be small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from gradeloom.operators.skew import HotKeys, find_hot_keys, repartition_for_parallelism
from gradeloom.sources.local import is_small
from gradeloom.sources.scratch import materialize

_SALT = "_salt"

# Joining two blocks of this size produces a million pairs, which takes about a second.
_BLOCK_ROWS = 1000


def _explode_salts(hot: HotKeys) -> Column:
    return explode(sequence(lit(0), hot.n_salts() - 1))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    match_nulls: bool = True,
) -> DataFrame:
    """Join ``lookup`` to ``df``, using null-safe equality by default.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The ``hot`` keys are salted
    across several tasks, and their lookup rows are replicated for each salt. If ``on`` is empty,
    ``lookup`` must be a single row, which is added to every row as a scalar subquery.
    Disable ``match_nulls`` when it is not needed, as it prevents Spark from reusing a side's partitioning.
    """
    if not on:
        lookup_row = lookup.select(struct("*")).scalar()
        return df.withColumn("_single", lookup_row).select(*df.columns, "_single.*")
    # Hot keys are identified by hash, so the join keys must have the same types on both sides.
    if hot and df.select(*on).dtypes == lookup.select(*on).dtypes:
        # Salting by input partition ID spreads even duplicate rows, and is stable across task retries.
        df = df.withColumn(_SALT, spark_partition_id() % hot.n_salts())
        lookup = lookup.withColumn(_SALT, _explode_salts(hot))
        return join_lookup(df, lookup, [*on, _SALT], how, match_nulls=match_nulls).drop(
            _SALT
        )
    key_aliases = {name: f"_lookup_{name}" for name in on}
    key_pairs = [(col(name), col(alias)) for name, alias in key_aliases.items()]
    conditions = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply :func:`join_lookup` to an aggregate, whose size Spark would know only after shuffling ``df``.

    The aggregate is materialized and measured first. A small one is broadcast to avoid shuffling
    ``df``, unless the session has disabled broadcasts. Otherwise a salted join is used.
    """
    if not on:
        return join_lookup(df, agg_df, on)
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1":
        agg_df = materialize(agg_df)
        if is_small(agg_df):
            return join_lookup(df, broadcast(agg_df), on, how)
    return join_lookup(df, agg_df, on, how, find_hot_keys(df, on))


def join_aggregate_per_column(
    df: DataFrame, agg_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Look up several columns in one key-value aggregate. ``output_cols`` maps each join key to its output column.

    Uses the same join strategy as :func:`join_aggregate`, but computes, measures and broadcasts ``agg_df`` only once.
    """
    agg_df, joined = materialize(agg_df), df
    can_broadcast = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ) != "-1" and is_small(agg_df)
    for key_col, value_col in output_cols.items():
        lookup = agg_df.toDF(key_col, value_col)
        if can_broadcast:
            joined = join_lookup(joined, broadcast(lookup), [key_col])
        else:
            joined = join_lookup(
                joined, lookup, [key_col], hot=find_hot_keys(df, [key_col])
            )
    return joined


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two deduplicated DataFrames whose keys may be skewed on either or both sides.

    A key's cost is the product of its row counts on the two sides, so a few thousand rows can stall a
    task. Each side hashes its hot-key rows into blocks, and the block pairs are distributed across tasks.
    """
    hot_left, hot_right = (
        find_hot_keys(side, on, _BLOCK_ROWS) for side in (left, right)
    )
    if (
        not (hot_left or hot_right)
        or left.select(*on).dtypes != right.select(*on).dtypes
    ):
        return left.join(right, list(on))

    def compute_salt(side: DataFrame, hot: HotKeys) -> Column:
        return pmod(F.hash(*side.columns), hot.n_salts())

    left = left.withColumns(
        {"_left": compute_salt(left, hot_left), "_right": _explode_salts(hot_right)}
    )
    right = right.withColumns(
        {"_left": _explode_salts(hot_left), "_right": compute_salt(right, hot_right)}
    )
    salted_keys = [*on, "_left", "_right"]
    return (
        repartition_for_parallelism(left, salted_keys)
        .join(repartition_for_parallelism(right, salted_keys), salted_keys)
        .drop("_left", "_right")
    )


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a dimension table, such as schools, to ``df``. As in SQL, null keys never match.

    ``how`` is ``inner``, ``left`` or ``full``. A full join can be neither salted nor broadcast, so
    it runs as a left join unioned with the unmatched dimension rows.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"Unknown join type {how!r}; choose inner, left or full")
    lookup = dimension.dropna(subset=list(on))
    joined = join_lookup(
        df,
        lookup,
        on,
        "inner" if how == "inner" else "left",
        find_hot_keys(df, on),
        match_nulls=False,
    )
    if how != "full":
        return joined
    unmatched = dimension.join(df.select(*on).distinct(), list(on), "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def filter_by_roster(
    df: DataFrame,
    roster: DataFrame,
    on: Sequence[str],
    present: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Semi-join ``df`` to ``roster``, or anti-join if ``present`` is false. Null keys never match.

    The roster may contain any number of duplicate keys. If ``df`` is skewed, pass its ``hot`` keys.
    """
    roster_keys = roster.select(*on).dropna().distinct()
    return join_lookup(
        df,
        roster_keys,
        on,
        "left_semi" if present else "left_anti",
        hot,
        match_nulls=False,
    )
