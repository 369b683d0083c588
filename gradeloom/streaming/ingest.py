"""Exactly-once ingestion of the sittings stream into landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DateType, StringType, StructField, StructType

from gradeloom.functions.scores import any_out_of_range
from gradeloom.functions.times import utc_date
from gradeloom.sources.schemas import TABLE_SCHEMAS
from gradeloom.streaming.live import LiveJob, SittingLog

_LANDING_SCHEMA = StructType(
    [
        *TABLE_SCHEMAS["sittings"],
        StructField("exam_day", DateType()),
        StructField("status", StringType()),
    ]
)


class SittingIngest(LiveJob):
    """Append valid sittings to ``results`` and invalid ones to ``quarantine``, with the reason in ``status``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.results = SittingLog(spark, self._path("results"), _LANDING_SCHEMA)
        self.quarantine = SittingLog(spark, self._path("quarantine"), _LANDING_SCHEMA)

    def update(self, batch: DataFrame, version: int) -> None:
        status = (
            when(col("student_id").isNull(), "missing_student")
            .when(col("score").isNull(), "missing_score")
            .when(any_out_of_range(["score"]), "out_of_range")
            .otherwise("accepted")
        )
        with_status = batch.withColumns(
            {"exam_day": utc_date("taken_at"), "status": status}
        )
        # Duplicates of a sitting always get the same status, so each table can deduplicate independently.
        self.results.admit(with_status.filter(col("status") == "accepted"), version)
        self.quarantine.admit(with_status.filter(col("status") != "accepted"), version)

    def result(self) -> DataFrame:
        ingested = self.results.read().unionByName(self.quarantine.read())
        return ingested.select(
            "sitting_id", "student_id", "subject", "score", "exam_day", "status"
        )
