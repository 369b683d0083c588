"""Per-school summary, updated incrementally from regrades, transfers and withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gradeloom.functions.scores import PASS_MARK
from gradeloom.operators.changes import get_latest_changes, filter_newer_changes
from gradeloom.operators.joins import join_aggregate
from gradeloom.sources.scratch import cached
from gradeloom.sources.versioned import KeyedTable
from gradeloom.streaming.live import LiveJob

_LATEST_STATE_SCHEMA = """student_id bigint, school_id bigint, score int, withdrawn boolean, changed_at timestamp,
    correction_id bigint"""
_COUNTS_SCHEMA = "school_id bigint, score int, n bigint"
_SUMMARY_SCHEMA = "school_id bigint, n_students bigint, n_scored bigint, n_passed bigint, mean_score double, max_score int"


class CorrectedSchoolSummary(LiveJob):
    """Maintain each school's student count, pass count, mean and max score in one subject as corrections arrive.

    A correction decrements the count for the student's previous (school, score) pair and increments
    the new one. Only affected schools are re-aggregated from these counts, which allows the maximum
    to decrease when the top-scoring student leaves.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        students: DataFrame,
        score: str = "math_score",
        mark: int = PASS_MARK,
    ) -> None:
        super().__init__(spark, folder)
        self._students = students.select(
            "student_id", "school_id", col(score).alias("score")
        )
        self._score, self._mark = score, mark
        self.decisions = KeyedTable(
            spark, self._path("decisions"), _LATEST_STATE_SCHEMA, ["student_id"]
        )
        self.counts = KeyedTable(
            spark, self._path("counts"), _COUNTS_SCHEMA, ["school_id", "score"]
        )
        self.summary = KeyedTable(
            spark, self._path("summary"), _SUMMARY_SCHEMA, ["school_id"]
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        initial_counts = self._students.groupBy("school_id", "score").agg(
            count("*").alias("n")
        )
        self.summary.replace(
            self._summarize(self.counts.replace(initial_counts, version=0)), version=0
        )
        return super().start(stream, every)

    def update(self, batch: DataFrame, version: int) -> None:
        latest_changes = get_latest_changes(
            batch.withColumnRenamed(self._score, "score"), ["school_id", "score"]
        )
        previous_state = self.decisions.look_up(batch.select("student_id"), version)
        changes = self.decisions.upsert(
            filter_newer_changes(latest_changes, previous_state), version
        )
        with cached(self._moves(changes, previous_state)) as deltas:
            existing_counts = self.counts.look_up(deltas.select("school_id"), version)
            counts = (
                existing_counts.unionByName(deltas)
                .groupBy("school_id", "score")
                .agg(F.sum("n").alias("n"))
            )
            counts = self.counts.upsert(counts, version, removed=col("n") == 0)
        self.summary.upsert(
            self._summarize(counts), version, removed=col("n_students") == 0
        )

    def result(self) -> DataFrame:
        return self.summary.read()

    def _moves(self, changes: DataFrame, previous_state: DataFrame) -> DataFrame:
        """Return count deltas: -1 for each changed student's previous (school, score) pair and +1 for the new one."""

        def to_deltas(df: DataFrame, alias: str, sign: int) -> DataFrame:
            delta = when(col("withdrawn"), 0).otherwise(sign).cast("long")
            return df.select(
                "student_id",
                struct("school_id", "score", delta.alias("n")).alias(alias),
            )

        initial_state = join_aggregate(
            self._students, changes.select("student_id"), ["student_id"], "left_semi"
        )
        initial_state = initial_state.withColumn("withdrawn", lit(False))
        return (
            to_deltas(changes, "now", 1)
            .join(to_deltas(previous_state, "corrected", -1), "student_id", "left")
            .join(to_deltas(initial_state, "stored", -1), "student_id", "left")
            .select(inline(array("now", coalesce("corrected", "stored"))))
            .filter(col("n") != 0)
        )

    def _summarize(self, counts: DataFrame) -> DataFrame:
        n, score = col("n"), col("score")
        n_scored = F.sum(when(score.isNotNull(), n).otherwise(0))
        return counts.groupBy("school_id").agg(
            F.sum(n).alias("n_students"),
            n_scored.alias("n_scored"),
            F.sum(when(score >= self._mark, n).otherwise(0)).alias("n_passed"),
            try_divide(F.sum(n * score), n_scored).alias("mean_score"),
            F.max(when(n > 0, score)).alias("max_score"),
        )
