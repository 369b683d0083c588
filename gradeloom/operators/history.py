"""Point-in-time history of student records, derived from the exam table and its corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, inline, lit, struct, when

from gradeloom.operators.changes import KEY, filter_approved
from gradeloom.operators.joins import join_lookup, filter_by_roster
from gradeloom.operators.ordering import (
    Ordering,
    lead,
    last_non_null,
    lag,
    running_count,
)
from gradeloom.operators.skew import find_hot_keys
from gradeloom.sources.scratch import materialize


def _build_state_history(
    students: DataFrame, corrections: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each corrected student's initial ``state`` and one per distinct approved correction.

    ``state`` is null for a delete. The initial state has a null ``changed_at``, so it sorts before all corrections.
    """
    state = struct(*fields)
    changes = filter_approved(corrections).select(
        KEY,
        "changed_at",
        "correction_id",
        when(~col("withdrawn"), state).alias("state"),
    )
    initial_states = filter_by_roster(students, changes, [KEY]).select(
        KEY, state.alias("state")
    )
    return changes.distinct().unionByName(initial_states, allowMissingColumns=True)


def record_history(
    students: DataFrame, corrections: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Build a type 2 slowly changing dimension with one row per version of a student's ``fields``.

    ``valid_from`` is null for the initial state and ``valid_to`` is null for the current version.
    A correction that changes none of the fields does not create a new version.
    """
    state = col("state")
    states = materialize(_build_state_history(students, corrections, fields))
    ordering = Ordering(states, [KEY], ["changed_at", "correction_id"])
    state_changes = ordering.scan(states, before=lag(state)).filter(
        ~state.eqNullSafe(col("before"))
    )
    intervals = ordering.scan(
        state_changes,
        version_no=running_count(state.isNotNull()),
        valid_to=lead(col("changed_at")),
    )
    versions = intervals.filter(state.isNotNull()).select(
        KEY,
        col("version_no").cast("int"),
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
    unchanged = filter_by_roster(
        students, filter_approved(corrections), [KEY], present=False
    )
    return versions.unionByName(
        unchanged.select(KEY, lit(1).alias("version_no"), *fields),
        allowMissingColumns=True,
    )


def find_school_mismatches(
    sittings: DataFrame, students: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return sittings whose school differs from the student's ``enrolled_school_id`` as of ``taken_at``.

    ``correction_id`` identifies the correction that set the enrolment. Most sittings precede the
    student's first correction and need only an equi-join. The rest need an as-of join.
    """
    # Unlike a full join, groupBy leaves the result partitioned by the next join's key.
    initial_enrolments = (
        students.select(KEY, "school_id")
        .unionByName(
            filter_approved(corrections).select(KEY, "changed_at"),
            allowMissingColumns=True,
        )
        .groupBy(KEY)
        .agg(
            F.max("school_id").alias("enrolled_school_id"),
            F.min("changed_at").alias("first_changed_at"),
        )
    )
    valid_sittings = sittings.select(
        "sitting_id", KEY, "school_id", "taken_at"
    ).dropna()
    is_mismatch = col("school_id") != col("enrolled_school_id")
    after_change = col("after_change")
    candidates = materialize(
        join_lookup(
            valid_sittings,
            initial_enrolments,
            [KEY],
            "inner",
            find_hot_keys(sittings, [KEY]),
            match_nulls=False,
        )
        .withColumn(
            "after_change",
            (col("taken_at") >= col("first_changed_at")).eqNullSafe(True),
        )
        .filter(is_mismatch | after_change)
        .distinct()
    )
    as_of_matches = _join_changes_as_of(
        candidates.filter(after_change).select(*valid_sittings.columns), corrections
    )
    return (
        as_of_matches.unionByName(
            candidates.filter(~after_change), allowMissingColumns=True
        )
        .filter(is_mismatch)
        .select("sitting_id", KEY, "school_id", "enrolled_school_id", "correction_id")
    )


def _join_changes_as_of(sittings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add the ``enrolled_school_id`` and ``correction_id`` of the latest change at or before each sitting.

    Sittings and changes are unioned into one timeline per student and the latest change is
    forward-filled, so each sitting matches at most one change.
    """
    school = when(~col("withdrawn"), col("school_id")).alias("enrolled_school_id")
    changes = filter_approved(corrections).select(
        KEY,
        col("changed_at").alias("taken_at"),
        "correction_id",
        struct(school, "correction_id").alias("change"),
    )
    # A change has a null sitting_id, so it sorts before sittings with the same timestamp.
    order_cols = ["taken_at", "sitting_id", "correction_id"]
    ordering = Ordering(
        sittings.unionByName(changes, allowMissingColumns=True), [KEY], order_cols
    )
    timeline = sittings.unionByName(changes.distinct(), allowMissingColumns=True)
    filled = ordering.scan(timeline, last_change=last_non_null(col("change")))
    return filled.filter(col("sitting_id").isNotNull()).select(
        *sittings.columns, "last_change.*"
    )


def school_turnover(
    students: DataFrame, corrections: DataFrame, score_col: str
) -> DataFrame:
    """Return the count and mean score of students who joined and left each school through corrections.

    Transfers, new records and withdrawals all count. A leaver's score is their last one at the
    school, so a school that removes low-scoring students shows a low ``mean_left``.
    """
    states = materialize(
        _build_state_history(students, corrections, ["school_id", score_col])
    )
    transitions = Ordering(states, [KEY], ["changed_at", "correction_id"]).scan(
        states, before=lag(col("state"))
    )
    school_changed = col("changed_at").isNotNull() & ~col("state.school_id").eqNullSafe(
        col("before.school_id")
    )
    events = array(
        col("state").withField("joined", lit(True)),
        col("before").withField("joined", lit(False)),
    )
    is_arrival = col("joined")
    return (
        transitions.filter(school_changed)
        .select(inline(events))
        .filter(col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(
            count_if(is_arrival).alias("n_joined"),
            count_if(~is_arrival).alias("n_left"),
            avg(when(is_arrival, col(score_col))).alias("mean_joined"),
            avg(when(~is_arrival, col(score_col))).alias("mean_left"),
        )
    )
