"""Unions, intersections and differences of cohorts. Comparisons are null-safe, as in SQL's set operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from gradeloom.functions.arithmetic import truncating_div
from gradeloom.operators.skew import repartition_for_parallelism

# A row's multiplicity in the result, given its count in each input.
_MULTIPLICITY_BY_OPERATION: dict[str, Callable[[Column, Column], Column]] = {
    "union": lambda a, b: a + b,
    "intersect": least,
    "except": lambda a, b: a - b,
}
_COPIES_PER_CHUNK = 20_000


def combine_cohorts(
    left: DataFrame, right: DataFrame, op: str, keep_duplicates: bool = False
) -> DataFrame:
    """Return the ``union``, ``intersect`` or ``except`` of two cohorts, optionally keeping duplicates."""
    if op == "union" and keep_duplicates:
        return left.unionByName(right)
    return compare_cohorts(left, right, {op: op}, keep_duplicates).drop("combination")


def compare_cohorts(
    left: DataFrame,
    right: DataFrame,
    operations: Mapping[str, str],
    keep_duplicates: bool = False,
) -> DataFrame:
    """Compute several set operations from a single aggregation of both cohorts.

    ``operations`` maps a name, which is returned in the ``combination`` column, to a set operation.
    """
    tagged = left.withColumn("_in_a", lit(True)).unionByName(
        right.withColumn("_in_a", lit(False))
    )
    counts = tagged.groupBy(*left.columns).agg(
        count_if("_in_a").alias("_a"), count_if(~col("_in_a")).alias("_b")
    )
    if not keep_duplicates:
        members = compare_conditions(counts, col("_a") > 0, col("_b") > 0, operations)
        return members.drop("_a", "_b")
    multiplicities = _compute_multiplicities(counts, col("_a"), col("_b"), operations)
    return _repeat_rows(multiplicities.drop("_a", "_b"))


def compare_conditions(
    df: DataFrame, left: Column, right: Column, operations: Mapping[str, str]
) -> DataFrame:
    """Compare two filters on one table of distinct rows, like :func:`compare_cohorts` but without a shuffle."""
    left_count, right_count = (
        condition.eqNullSafe(True).cast("long") for condition in (left, right)
    )
    return _compute_multiplicities(
        df.filter(left | right), left_count, right_count, operations
    ).drop("_copies")


def _compute_multiplicities(
    df: DataFrame,
    left_count: Column,
    right_count: Column,
    operations: Mapping[str, str],
) -> DataFrame:
    if unknown := set(operations.values()) - set(_MULTIPLICITY_BY_OPERATION):
        raise ValueError(
            f"Unknown set operations {sorted(unknown)}; choose from {list(_MULTIPLICITY_BY_OPERATION)}"
        )
    operation_structs = [
        struct(
            lit(name).alias("combination"),
            _MULTIPLICITY_BY_OPERATION[op](left_count, right_count).alias("_copies"),
        )
        for name, op in operations.items()
    ]
    return df.select(inline(array(*operation_structs)), *df.columns).filter(
        col("_copies") > 0
    )


def _repeat_rows(df: DataFrame) -> DataFrame:
    """Emit each row ``_copies`` times, splitting large counts across tasks to avoid skew."""
    columns = [name for name in df.columns if name != "_copies"]
    last_chunk = truncating_div(col("_copies") - 1, _COPIES_PER_CHUNK)
    chunk_size = least(
        col("_copies") - col("_chunk") * _COPIES_PER_CHUNK, lit(_COPIES_PER_CHUNK)
    )
    chunks = df.withColumn("_chunk", explode(sequence(lit(0), last_chunk)))
    return (
        repartition_for_parallelism(chunks, [*columns, "_chunk"])
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .select(*columns)
    )
