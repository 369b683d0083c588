"""Estimate the ease of each practice paper, adjusting for the ability of the students who took it.

A score is modelled as student ability plus paper ease, and the two are estimated alternately. Both
updates are linear, so one pass over the students yields a matrix of each paper's weight in the ability
estimates of another paper's students. The iterations then need only that matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, inline, struct

from gradeloom.models.sparse import SparseMatrix
from gradeloom.operators.practice import (
    STUDENT_SUBJECT,
    filter_scored_sittings,
    summarize_sittings,
)
from gradeloom.sources.scratch import Workspace


def estimate_paper_ease(sittings: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``n_sittings``, ``mean_score`` and ``ease`` (positive for easier papers) per subject and paper."""
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    valid_sittings = filter_scored_sittings(sittings).filter(
        col("paper_code").isNotNull()
    )
    n_sittings = F.sum("n")
    total_score = F.sum("points")
    with Workspace() as workspace:
        students = workspace.table(
            summarize_sittings(
                valid_sittings,
                STUDENT_SUBJECT,
                ["paper_code", "score"],
                _aggregate_student_papers,
            )
        )
        student_papers = students.select("*", inline("papers")).withColumn(
            "share", col("n") / col("n_taken")
        )
        paper_pairs = student_papers.select(
            col("key").alias("row"), "share", inline("papers")
        ).withColumnRenamed("key", "column")
        overlap_matrix = SparseMatrix(
            paper_pairs.groupBy("row", "column").agg(expr("sum(share * n) AS weight")),
            workspace,
        )
        residual_sum = total_score - F.sum(col("share") * col("points_taken"))
        agg_exprs = (
            n_sittings.alias("n_sittings"),
            (total_score / n_sittings).alias("mean_score"),
            (residual_sum / n_sittings).alias("ease"),
        )
        papers = workspace.table(
            student_papers.groupBy("key").agg(*agg_exprs, residual_sum.alias("surplus"))
        )
        for _ in range(iterations - 1):
            product_df = overlap_matrix.times(papers, col("ease"))
            ease = (col("surplus") + col("product")) / col("n_sittings")
            previous, papers = papers, workspace.table(
                product_df.withColumn("ease", ease)
            )
            workspace.release(previous)
        return workspace.keep(papers).select(
            "key.*", "n_sittings", "mean_score", "ease"
        )


def _aggregate_student_papers(sittings: DataFrame) -> DataFrame:
    """Return totals per student and subject, with one ``papers`` entry per distinct paper taken."""
    paper = struct(struct("subject", "paper_code").alias("key"), "n", "points")
    return (
        sittings.groupBy(*STUDENT_SUBJECT, "paper_code")
        .agg(count("*").alias("n"), F.sum("score").alias("points"))
        .groupBy(*STUDENT_SUBJECT)
        .agg(
            collect_list(paper).alias("papers"),
            F.sum("n").alias("n_taken"),
            F.sum("points").alias("points_taken"),
        )
        .drop(*STUDENT_SUBJECT)
    )
