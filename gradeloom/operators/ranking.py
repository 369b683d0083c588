"""Ranks, percentile ranks and top-k queries. Rows with a null score are not ranked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from gradeloom.functions.arithmetic import truncating_div
from gradeloom.operators.ordering import SLICE, Ordering, preceding_rows, so_far

_VALUE = "_rank_value"


def with_ranks(
    df: DataFrame,
    by: Sequence[str],
    score: str,
    key: str,
    ascending: bool = False,
    up_to: int | None = None,
) -> DataFrame:
    """Add all rank columns within cohorts of any size; Spark prunes the unused ones.

    ``place`` is 1 plus the number of better rows, ``dense_place`` 1 plus the number of distinct
    better scores, and ``last_place`` the number of rows that are better or tied. ``list_position``
    breaks ties by ``key``, and ``n_ranked`` is the cohort size. With ``up_to``, only rows with
    ``place <= up_to`` are kept, most other rows are dropped before the shuffle, and ``n_ranked`` is
    omitted.
    """
    scored = df.filter(col(score).isNotNull()).withColumn(
        _VALUE, _rank_sort_key(df, score, ascending)
    )
    ordering = Ordering(scored, by, [_VALUE, key])
    score_window = ordering.partition.orderBy(_VALUE)

    ranked = ordering.sliced(scored)
    if up_to is not None:
        ranked = (
            ranked.withColumn("place", F.rank().over(score_window))
            .filter(col("place") <= up_to)
            .drop("place")
        )
    # Put the most specific ordering first so that all of these windows share one sort.
    slice_ranks = {
        "list_position": row_number().over(ordering.window),
        "place": F.rank().over(score_window),
        "dense_place": dense_rank().over(score_window),
        "last_place": count("*").over(score_window),
        "n_ranked": count("*").over(ordering.partition),
    }
    ranked = ranked.withColumns(
        {name: rank.cast("long") for name, rank in slice_ranks.items()}
    )
    if ordering.is_split:
        ranked = _apply_slice_offsets(
            ordering.with_slice_facts(ranked, _compute_slice_offsets(ordering, scored))
        )
    ranked = ranked.select(
        *df.columns, "place", "dense_place", "last_place", "list_position", "n_ranked"
    )
    return (
        ranked
        if up_to is None
        else ranked.filter(col("place") <= up_to).drop("n_ranked")
    )


def _rank_sort_key(df: DataFrame, score: str, ascending: bool) -> Column:
    """Return a key that sorts the best score first. Integers use bitwise NOT because negation can overflow."""
    if ascending:
        return col(score)
    return (
        bitwise_not(score)
        if isinstance(df.schema[score].dataType, IntegralType)
        else -col(score)
    )


def _compute_slice_offsets(ordering: Ordering, scored: DataFrame) -> DataFrame:
    """Compute each slice's rank offsets within its cohort, and the ties that span its boundaries."""
    value_counts = (
        ordering.split_rows(scored)
        .groupBy(*ordering.by, SLICE, _VALUE)
        .agg(count("*").alias("_n"))
    )
    slice_stats = ordering.per_slice(
        value_counts,
        F.sum("_n").alias("_n_rows"),
        count("*").alias("_n_values"),
        F.min(_VALUE).alias("_first"),
        F.max(_VALUE).alias("_last"),
        min_by("_n", _VALUE).alias("_n_first"),
        max_by("_n", _VALUE).alias("_n_last"),
    )
    slice_window = ordering.group().orderBy(SLICE)
    tie_spans_next_slice = lead("_first").over(slice_window).eqNullSafe(col("_last"))
    return slice_stats.withColumns(
        {
            "_n_values": col("_n_values") - tie_spans_next_slice.cast("long"),
            "_n_last": F.sum("_n_last").over(
                so_far(ordering.group("_last").orderBy(SLICE))
            ),
            "_n_first": F.sum("_n_first").over(
                so_far(ordering.group("_first").orderBy(desc(SLICE)))
            ),
        }
    ).withColumns(
        {
            "_cohort_rows": F.sum("_n_rows").over(ordering.group()),
            "_rows_before": F.sum("_n_rows").over(preceding_rows(slice_window)),
            "_values_before": F.sum("_n_values").over(preceding_rows(slice_window)),
            "_tie_before": lag(
                struct(col("_last").alias("value"), col("_n_last").alias("n"))
            ).over(slice_window),
            "_tie_after": lead(
                struct(col("_first").alias("value"), col("_n_first").alias("n"))
            ).over(slice_window),
        }
    )


def _apply_slice_offsets(df: DataFrame) -> DataFrame:
    def count_tied_rows(tie_col: str) -> Column:
        return when(col(tie_col)["value"] == col(_VALUE), col(tie_col)["n"]).otherwise(
            0
        )

    row_offset = zeroifnull("_rows_before")
    return df.withColumns(
        {
            "list_position": col("list_position") + row_offset,
            "place": col("place") + row_offset - count_tied_rows("_tie_before"),
            "dense_place": col("dense_place") + zeroifnull("_values_before"),
            "last_place": col("last_place")
            + row_offset
            + count_tied_rows("_tie_after"),
            "n_ranked": coalesce("_cohort_rows", "n_ranked"),
        }
    )


def tile(n_tiles: int) -> Column:
    """Compute SQL's ``ntile`` from the output of :func:`with_ranks`: near-equal buckets, larger ones first."""
    index = col("list_position") - 1
    bucket_size = truncating_div(col("n_ranked"), n_tiles)
    n_larger = col("n_ranked") % n_tiles
    in_larger_bucket = index < n_larger * (bucket_size + 1)
    bucket = when(in_larger_bucket, truncating_div(index, bucket_size + 1)).otherwise(
        truncating_div(index - n_larger, bucket_size)
    )
    return (bucket + 1).cast("int")


def rank_students(df: DataFrame, by: Sequence[str], score: str, key: str) -> DataFrame:
    """Add ``place``, ``dense_place`` and ``list_position`` within each cohort, highest score first."""
    return with_ranks(df, by, score, key).select(
        *df.columns, "place", "dense_place", "list_position"
    )


def with_percentile_ranks(
    df: DataFrame, by: Sequence[str], score: str, key: str, n_tiles: int = 4
) -> DataFrame:
    """Add SQL's ``percent_rank``, ``cume_dist`` and ``ntile`` within each cohort, lowest score first."""
    return with_ranks(df, by, score, key, ascending=True).select(
        *df.columns,
        ((col("place") - 1) / greatest(col("n_ranked") - 1, lit(1))).alias(
            "relative_standing"
        ),
        (col("last_place") / col("n_ranked")).alias("share_at_or_below"),
        tile(n_tiles).alias("tile"),
    )


def top_k(
    df: DataFrame,
    score: str,
    key: str,
    k: int,
    ascending: bool = False,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows with their ``list_position``, without a global sort.

    With ``ties``, rows tied with the k-th row are also kept, and ``place`` is added instead.
    The top k scores are then used as a filter, so tied rows are never shuffled, however many there are.
    """
    sort_key = _rank_sort_key(df, score, ascending)
    scored = df.filter(col(score).isNotNull()).withColumn(_VALUE, sort_key)
    if ties:
        top_values = (
            scored.select(_VALUE)
            .orderBy(_VALUE)
            .limit(k)
            .agg(sort_array(collect_list(_VALUE)))
            .scalar()
        )
        top_rows = df.filter(sort_key <= try_element_at(top_values, lit(-1)))
        return top_rows.withColumn("place", array_position(top_values, sort_key))
    entry = struct(_VALUE, key, struct(*df.columns).alias("row"))
    return (
        scored.orderBy(_VALUE, key)
        .limit(k)
        .select(posexplode(sort_array(collect_list(entry))).alias("index", "entry"))
        .select("entry.row.*", (col("index") + 1).cast("long").alias("list_position"))
    )


def top_k_per_cohort(
    df: DataFrame, by: Sequence[str], score: str, key: str, k: int, ties: bool = False
) -> DataFrame:
    """Return the top ``k`` rows of each cohort, with ``place`` and ``list_position``."""
    top_rows = with_ranks(df, by, score, key, up_to=k).select(
        *df.columns, "place", "list_position"
    )
    return top_rows if ties else top_rows.filter(col("list_position") <= k)
