"""Assign letter grades from fixed cutoffs or a lookup table of score ranges."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from gradeloom.operators.joins import join_aggregate

# Maximum block width for the range join, as a base-2 exponent.
_MAX_BLOCK_LEVEL = 62


def grade_bands(df: DataFrame, score: str, cutoffs: Mapping[str, float]) -> DataFrame:
    """Add the ``grade`` of the highest cutoff that each score meets, or null if it meets none."""
    sorted_cutoffs = sorted(cutoffs.items(), key=lambda cutoff: -cutoff[1])
    return df.withColumn(
        "grade",
        _first_match((col(score) >= bound, grade) for grade, bound in sorted_cutoffs),
    )


def grade_by_scale(df: DataFrame, scale: DataFrame, score: str) -> DataFrame:
    """Add the ``grade`` from the ``scale`` row where ``lo <= score < hi``, or null if no row matches.

    Overlapping ranges are resolved by highest ``lo``, then by ascending grade. Bounds may be fractional
    or infinite, and an existing ``grade`` column is replaced. Each distinct score is graded once.
    """
    grades = _grade_distinct_scores(
        df.select(col(score).alias("_score")).distinct(), scale
    )
    graded = join_aggregate(df, grades.toDF(score, "_grade"), [score])
    return graded.withColumn("grade", col("_grade")).drop("_grade")


def _first_match(cases: Iterable[tuple[Column, str]]) -> Column:
    return coalesce(
        *(when(condition, grade) for condition, grade in cases),
        lit(None).cast("string"),
    )


def _grade_distinct_scores(scores: DataFrame, scale: DataFrame) -> DataFrame:
    """Run the range join as an equi-join: a range no wider than 2**n overlaps at most two blocks of width 2**n."""
    score = col("_score")
    lo = col("lo")
    hi = col("hi")

    def clamp(value: Column) -> Column:
        limit = lit(2.0 ** (_MAX_BLOCK_LEVEL - 1))
        return greatest(least(value.cast("double"), limit), -limit)

    def get_block_index(value: Column) -> Column:
        return floor(clamp(value) / F.pow(2, "_level"))

    ranges = (
        scale.filter(lo < hi)
        .withColumn("_level", ceil(log2(greatest(clamp(hi) - clamp(lo), lit(1.0)))))
        .withColumn(
            "_block", explode(sequence(get_block_index(lo), get_block_index(hi)))
        )
    )
    exploded_scores = scores.withColumn(
        "_level", explode(sequence(lit(0), lit(_MAX_BLOCK_LEVEL + 1)))
    )
    return (
        exploded_scores.withColumn("_block", get_block_index(score))
        .join(ranges, ["_level", "_block"])
        .filter((score >= lo) & (score < hi))
        .groupBy(score)
        .agg(min_by("grade", struct(-lo.cast("double"), "grade")))
    )


def suppress_small_counts(
    cells: DataFrame, by: Sequence[str], cell: str, count: str, min_count: int = 5
) -> DataFrame:
    """Suppress counts that could identify students by flagging them as ``suppressed`` and setting ``count`` to null.

    Counts below ``min_count`` are suppressed. If a group has only one such count, it could be derived
    from the group total, so the next smallest is also suppressed (secondary suppression). ``cells`` has
    one row per group and ``cell``, such as a grade.
    """
    window = Window.partitionBy(*by)
    is_small = col(count) < min_count
    is_secondary = (count_if(is_small).over(window) == 1) & (
        row_number().over(window.orderBy(count, cell)) == 2
    )
    flagged = cells.withColumn("suppressed", is_small | is_secondary)
    return flagged.withColumn(count, when(~col("suppressed"), col(count)))
