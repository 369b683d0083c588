"""Incremental sessionization, retake matching and alerting over out-of-order sittings.

A late-arriving sitting can merge two sessions or split a fail streak, so each batch recomputes
the patterns it may affect and writes only the differences.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from gradeloom.functions.scores import PASS_MARK
from gradeloom.functions.times import to_micros
from gradeloom.operators.joins import join_lookup, filter_by_roster
from gradeloom.operators.patterns import (
    RETAKE_WINDOW,
    SESSION_GAP,
    find_fail_streaks,
    retake_pairs,
    sessionize,
)
from gradeloom.operators.practice import (
    SITTING_ORDER,
    STUDENT_SUBJECT,
    filter_scored_sittings,
)
from gradeloom.operators.skew import find_hot_keys
from gradeloom.sources.scratch import cached
from gradeloom.sources.versioned import KeyedTable, VersionedTable
from gradeloom.streaming.live import LiveJob


def _get_time_bounds(batch: DataFrame, margin: timedelta) -> tuple[Column, Column]:
    """Return the batch's min and max ``taken_at``, widened by ``margin``, as literals for predicate pushdown."""
    taken_micros = unix_micros("taken_at")
    start, end = batch.agg(
        F.min(taken_micros) - to_micros(margin), F.max(taken_micros) + to_micros(margin)
    ).first()
    return timestamp_micros(lit(start).cast("long")), timestamp_micros(
        lit(end).cast("long")
    )


class PracticeSessions(LiveJob):
    """Sessionize each student's sittings, starting a new session after a gap of more than an hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = self._history("student_id", "score", "taken_at")
        schema = """student_id bigint, first_taken_at timestamp, last_taken_at timestamp, n_sittings bigint,
            n_scored bigint, points bigint, mean_score double"""
        self.sessions = KeyedTable(
            spark, self._path("sessions"), schema, ["student_id", "first_taken_at"]
        )

    def update(self, batch: DataFrame, version: int) -> None:
        new = self.history.admit(batch.filter(col("student_id").isNotNull()), version)
        if not self.history.exists(before=version):
            self.sessions.upsert(sessionize(new), version)
            return
        start, end = _get_time_bounds(new, SESSION_GAP)
        in_range = (col("last_taken_at") >= start) & (col("first_taken_at") <= end)
        with cached(
            filter_by_roster(
                self.sessions.read(before=version).filter(in_range), new, ["student_id"]
            )
        ) as affected:
            self.sessions.revise(affected, sessionize(new, known=affected), version)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("n_scored", "points")


class RetakePairs(LiveJob):
    """Pair each failed sitting with every pass for the same student and subject in the next 30 days."""

    def __init__(self, spark: SparkSession, folder: str, mark: int = PASS_MARK) -> None:
        super().__init__(spark, folder)
        self._mark = mark
        self.history = self._history(*STUDENT_SUBJECT, "score", "taken_at")
        schema = "failed_sitting_id bigint, retake_sitting_id bigint, student_id bigint, subject string, gain bigint"
        self.pairs = VersionedTable(spark, self._path("pairs"), schema)

    def update(self, batch: DataFrame, version: int) -> None:
        new = self.history.admit(filter_scored_sittings(batch), version)
        if not self.history.exists(before=version):
            self.pairs.append(retake_pairs(new, new, self._mark), version)
            return
        in_range = col("taken_at").between(*_get_time_bounds(new, RETAKE_WINDOW))
        with cached(
            self.history.related(new, STUDENT_SUBJECT, version, in_range)
        ) as existing:
            # Each pair is emitted by the batch containing whichever of its two sittings arrives last.
            new_fail_pairs = retake_pairs(new, existing.unionByName(new), self._mark)
            self.pairs.append(
                new_fail_pairs.unionByName(retake_pairs(existing, new, self._mark)),
                version,
            )

    def result(self) -> DataFrame:
        return self.pairs.read()


class FailAlerts(LiveJob):
    """Raise an alert per streak of three or more fails in a subject. A late-arriving pass updates or retracts it.

    History is scanned back only to the last pass of the students in a batch, or to their first
    sitting if a new sitting predates that pass. ``milestones`` stores both timestamps.
    """

    def __init__(self, spark: SparkSession, folder: str, mark: int = PASS_MARK) -> None:
        super().__init__(spark, folder)
        self._mark = mark
        self.history = self._history(*STUDENT_SUBJECT, "score", "taken_at")
        schema = """first_sitting_id bigint, student_id bigint, subject string, raised_at timestamp,
            run_length bigint, cleared_at timestamp"""
        self.alerts = KeyedTable(
            spark, self._path("alerts"), schema, ["first_sitting_id"]
        )
        schema = "student_id bigint, subject string, first_taken_at timestamp, last_passed_at timestamp"
        self.milestones = KeyedTable(
            spark, self._path("milestones"), schema, STUDENT_SUBJECT
        )

    def update(self, batch: DataFrame, version: int) -> None:
        new = self.history.admit(filter_scored_sittings(batch), version)
        state = self.milestones.look_up(new.select(*STUDENT_SUBJECT), version)
        combined = state.union(
            new.select(
                *STUDENT_SUBJECT,
                "taken_at",
                when(new.score >= self._mark, new.taken_at),
            )
        )
        agg_exprs = F.min("first_taken_at").alias("first_taken_at"), F.max(
            "last_passed_at"
        ).alias("last_passed_at")
        self.milestones.upsert(
            combined.groupBy(*STUDENT_SUBJECT).agg(*agg_exprs), version
        )
        if not self.history.exists(before=version):
            self.alerts.upsert(find_fail_streaks(new, self._mark), version)
            return
        last_passed_at = col("last_passed_at")
        cutoff = when(last_passed_at < col("taken_at"), last_passed_at).otherwise(
            col("first_taken_at")
        )
        earliest = new.groupBy(*STUDENT_SUBJECT).agg(
            F.min("taken_at").alias("taken_at")
        )
        start, _ = _get_time_bounds(
            earliest.join(state, list(STUDENT_SUBJECT)).select(
                cutoff.alias("taken_at")
            ),
            timedelta(),
        )
        with cached(
            self.history.related(
                new, STUDENT_SUBJECT, version, col("taken_at") >= start
            )
        ) as existing:
            with cached(self._reopened(existing, new)) as affected:
                is_streak_start = col("first_sitting_id") == col("sitting_id")
                existing_alerts = self.alerts.read(before=version).join(
                    affected, is_streak_start, "left_semi"
                )
                self.alerts.revise(
                    existing_alerts,
                    find_fail_streaks(affected.unionByName(new), self._mark),
                    version,
                )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _reopened(self, existing: DataFrame, new: DataFrame) -> DataFrame:
        """Return existing sittings whose streaks may change: those after the last pass preceding a new sitting."""
        sort_key = struct(*SITTING_ORDER)
        hot_keys = find_hot_keys(existing, STUDENT_SUBJECT)
        earliest = new.groupBy(*STUDENT_SUBJECT).agg(
            F.min(sort_key).alias("earliest_new")
        )
        cutoffs = (
            join_lookup(
                existing.filter(col("score") >= self._mark),
                earliest,
                STUDENT_SUBJECT,
                "inner",
                hot_keys,
            )
            .filter(sort_key < col("earliest_new"))
            .groupBy(*STUDENT_SUBJECT)
            .agg(F.max(sort_key).alias("settled_until"))
        )
        is_affected = col("settled_until").isNull() | (sort_key > col("settled_until"))
        return (
            join_lookup(existing, cutoffs, STUDENT_SUBJECT, hot=hot_keys)
            .filter(is_affected)
            .select(*existing.columns)
        )
