"""Estimate the effect of programme enrolment on practice scores, controlling for student and month.

This is a least-squares regression with student and month fixed effects. Demeaning every column by student absorbs
the student effects exactly (Frisch-Waugh-Lovell theorem). That leaves one coefficient per month and one for enrolment,
so the size of the system collected to the driver depends on the number of months, not the number of students.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from gradeloom.functions.times import utc_date, utc_month_start
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.practice import (
    STUDENT_SUBJECT,
    filter_scored_sittings,
    summarize_sittings,
)
from gradeloom.operators.skew import repartition_by_row_count
from gradeloom.sources.local import create_local_df
from gradeloom.sources.scratch import materialize

_ENROLLED, _SCORE = "enrolled", "score"

# Below this sum of squares, enrolment is collinear with the fixed effects and its residual is only rounding error.
_VARIATION_TOLERANCE = 1e-9


def estimate_enrolment_effect(
    sittings: DataFrame, enrolments: DataFrame, subjects: Sequence[str]
) -> DataFrame:
    """Return ``n_sittings``, ``n_enrolled``, the enrolment ``effect`` and its ``std_error`` for each subject.

    ``n_enrolled`` counts sittings on or after the student's first enrolment. The standard error is clustered by
    student. The effect and its standard error are null if enrolment is collinear with the fixed effects.
    """
    spark = sittings.sparkSession
    cells = materialize(
        _aggregate_panel_cells(
            filter_scored_sittings(sittings).filter(col("subject").isin(*subjects)),
            enrolments,
        )
    )
    cells = repartition_by_row_count(cells, STUDENT_SUBJECT, cells.count())
    cross_products = _demeaned_cross_products(cells).collect()
    month_effect_rows = (
        row
        for subject in subjects
        for row in _fit_month_effects(subject, cross_products)
    )
    month_effects = create_local_df(
        spark,
        month_effect_rows,
        "subject string, month string, month_enrolled double, month_score double",
    )

    n = col("n")
    student_window = Window.partitionBy(*STUDENT_SUBJECT)

    def demean_by_student(value: Column) -> Column:
        return value - F.sum(n * value).over(student_window) / F.sum(n).over(
            student_window
        )

    x = col(_ENROLLED) - col("month_enrolled")
    y = col("points") / n - col("month_score")
    student_sums = materialize(
        cells.join(broadcast(month_effects), ["subject", "month"])
        .withColumns({"x": demean_by_student(x), "y": demean_by_student(y)})
        .groupBy(*STUDENT_SUBJECT)
        .agg(
            *map(
                expr,
                [
                    "sum(n) n",
                    "sum(n * enrolled) n_enrolled",
                    "sum(n * x * x) xx",
                    "sum(n * x * y) xy",
                ],
            )
        )
    )
    effect = when(
        F.sum("xx") > _VARIATION_TOLERANCE, try_divide(F.sum("xy"), F.sum("xx"))
    )
    effects = student_sums.groupBy("subject").agg(effect.alias("effect"))
    std_error = try_divide(
        sqrt(F.sum((col("xy") - col("effect") * col("xx")) ** 2)), F.sum("xx")
    )
    estimates = (
        student_sums.join(broadcast(effects), "subject")
        .groupBy("subject", "effect")
        .agg(
            F.sum(n).alias("n_sittings"),
            F.sum("n_enrolled").alias("n_enrolled"),
            std_error.alias("std_error"),
        )
    )
    all_subjects = create_local_df(spark, zip(subjects), "subject string").join(
        estimates, "subject", "left"
    )
    count_cols = ["n_sittings", "n_enrolled"]
    return all_subjects.fillna(0, count_cols).select(
        "subject", *count_cols, "effect", "std_error"
    )


def _aggregate_panel_cells(sittings: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Count sittings and sum their scores by student, subject, month and enrolment status."""
    first_enrolments = enrolments.groupBy("student_id").agg(
        F.min("joined_on").alias("joined_on")
    )
    enrolled = (col("day") >= col("joined_on")).eqNullSafe(True).cast("int")

    def summarize(deduplicated: DataFrame) -> DataFrame:
        # Pre-aggregate by day so that even a hot student key contributes few rows to the join.
        by_day = deduplicated.groupBy(
            *STUDENT_SUBJECT, utc_date("taken_at").alias("day")
        )
        daily_totals = by_day.agg(count("*").alias("n"), F.sum("score").alias("points"))
        return (
            join_lookup(
                daily_totals, first_enrolments, ["student_id"], match_nulls=False
            )
            .groupBy(
                *STUDENT_SUBJECT,
                trunc("day", "month").cast("string").alias("month"),
                enrolled.alias(_ENROLLED),
            )
            .agg(F.sum("n").alias("n"), F.sum("points").alias("points"))
        )

    return summarize_sittings(
        sittings, ["student_id"], ["subject", "score", "taken_at"], summarize
    )


def _demeaned_cross_products(cells: DataFrame) -> DataFrame:
    """Sum the student-demeaned cross products of each ``month`` indicator with each ``column``, per subject."""
    n = col("n")
    student_window = Window.partitionBy(*STUDENT_SUBJECT)

    def make_entry(column: Column, value: Column) -> Column:
        return struct(column.alias("column"), value.cast("double").alias("value"))

    cell_totals = array(
        make_entry(col("month"), n),
        make_entry(lit(_ENROLLED), n * col(_ENROLLED)),
        make_entry(lit(_SCORE), col("points")),
    )
    window_cols = {
        "share": n / F.sum(n).over(student_window),
        "all": flatten(collect_list(cell_totals).over(student_window)),
    }
    mean_corrections = transform(
        "all", lambda entry: make_entry(entry["column"], -col("share") * entry["value"])
    )
    entries = cells.withColumns(window_cols).select(
        "subject", "month", "n", inline(concat(cell_totals, mean_corrections))
    )
    return entries.groupBy("subject", "month", "column").agg(
        F.sum("value").alias("value"), F.sum(n).alias("n")
    )


def _fit_month_effects(
    subject: str, cross_products: Sequence[Row]
) -> Iterator[tuple[str, str, float, float]]:
    """Yield each month's fixed effects in the enrolment and score regressions for one subject."""
    subject_rows = [row for row in cross_products if row.subject == subject]
    if not subject_rows:
        return
    sums = {(row.month, row.column): row.value for row in subject_rows}
    months = sorted({row.month for row in subject_rows})
    system = np.array(
        [
            [sums.get((month, column), 0) for column in (*months, _ENROLLED, _SCORE)]
            for month in months
        ]
    )
    # The effects are identified only up to a constant, so drop eigenvalues that are numerically zero.
    eigenvalues, eigenvectors = np.linalg.eigh(system[:, :-2])
    is_nonzero = eigenvalues > 1e-13 * max(row.n for row in subject_rows)
    coefficients = (
        eigenvectors[:, is_nonzero]
        / eigenvalues[is_nonzero]
        @ (eigenvectors[:, is_nonzero].T @ system[:, -2:])
    )
    yield from (
        (subject, month, *effects) for month, effects in zip(months, coefficients)
    )
