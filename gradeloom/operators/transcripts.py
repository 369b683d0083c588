"""Build one year-end transcript per student by joining the exam tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from gradeloom.functions.scores import subject_of
from gradeloom.operators.aggregate import alias_columns
from gradeloom.operators.changes import KEY, filter_approved, get_latest_changes
from gradeloom.operators.grading import grade_by_scale
from gradeloom.operators.joins import (
    join_dimension,
    join_aggregate_per_column,
    filter_by_roster,
)
from gradeloom.operators.practice import (
    SITTING_ORDER,
    filter_scored_sittings,
    aggregate_per_student,
)
from gradeloom.sources.scratch import materialize


def corrected_records(
    students: DataFrame, corrections: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each student's ``fields`` after their latest approved correction, excluding withdrawn students."""
    unchanged = filter_by_roster(
        students, filter_approved(corrections), [KEY], present=False
    )
    corrected = get_latest_changes(corrections, fields).filter(~col("withdrawn"))
    return unchanged.select(KEY, *fields).union(corrected.select(KEY, *fields))


def transcripts(
    records: DataFrame,
    schools: DataFrame,
    scale: DataFrame,
    sittings: DataFrame,
    rosters: DataFrame,
    score_cols: Sequence[str],
) -> DataFrame:
    """Build a nested transcript per record, with ``school_name``, ``roster_names`` and ``subjects``.

    Each subject holds its score, grade and ``practice_scores`` in the order they were taken.
    Arrays with no elements are empty, never null.
    """

    def collect_practice_scores(score_col: str) -> Column:
        results = collect_list(
            when(
                col("subject") == subject_of(score_col), struct(*SITTING_ORDER, "score")
            )
        )
        return sort_array(results)["score"].alias(f"{score_col}_practice")

    def build_subject_struct(score_col: str) -> Column:
        fields = {
            "subject": lit(subject_of(score_col)),
            "score": col(score_col),
            "grade": col(f"{score_col}_grade"),
        }
        return struct(
            *alias_columns(fields),
            coalesce(f"{score_col}_practice", array()).alias("practice_scores"),
        )

    records = materialize(records)
    with_school = join_dimension(
        records, schools.select("school_id", "school_name"), ["school_id"]
    )
    # All subjects use the same grade scale, so one scan finds the distinct scores across them.
    distinct_scores = materialize(
        records.select(explode(array(*score_cols)).alias("score")).distinct()
    )
    grade_lookup = grade_by_scale(distinct_scores, scale, "score")
    graded = join_aggregate_per_column(
        with_school, grade_lookup, {name: f"{name}_grade" for name in score_cols}
    )
    practice_scores = aggregate_per_student(
        filter_scored_sittings(sittings),
        ["subject", "score", "taken_at"],
        *map(collect_practice_scores, score_cols),
    )
    enrolments = rosters.groupBy(KEY).agg(
        sort_array(collect_set("roster_name")).alias("roster_names")
    )
    array_cols = {
        "roster_names": coalesce("roster_names", array()),
        "subjects": array(*map(build_subject_struct, score_cols)),
    }
    return (
        graded.join(practice_scores, KEY, "left")
        .join(enrolments, KEY, "left")
        .select(KEY, "school_name", *alias_columns(array_cols))
    )
