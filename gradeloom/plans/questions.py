"""Named and ad hoc SQL queries over the exam tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gradeloom.functions.scores import MAX_SCORE, PASS_MARK
from gradeloom.operators.sql import (
    NamedQuery,
    run_named_queries,
    register_exam_tables,
    run_sql,
)
from gradeloom.sources.scratch import resolve_output_folder

PASS_COUNTS = """
    SELECT lunch, count(*) AS n_students
    FROM students
    WHERE math_score >= :mark
    GROUP BY lunch
"""

STANDARD_QUERIES = (
    NamedQuery(
        "students_by_gender",
        "SELECT gender AS label, count(*) AS value FROM students GROUP BY ALL",
    ),
    NamedQuery(
        "math_by_group",
        "SELECT student_group AS label, avg(math_score) AS value FROM students GROUP BY ALL",
    ),
    NamedQuery(
        "reading_by_parent_education",
        "SELECT parent_education AS label, avg(reading_score) AS value FROM students GROUP BY ALL",
    ),
    NamedQuery(
        "writing_by_test_prep",
        "SELECT test_prep AS label, avg(writing_score) AS value FROM students GROUP BY ALL",
    ),
    NamedQuery(
        "perfect_by_lunch",
        """
        SELECT lunch AS label, count_if(math_score = :top AND reading_score = :top AND writing_score = :top) AS value
        FROM students
        GROUP BY lunch
        """,
        {"top": MAX_SCORE},
    ),
    NamedQuery(
        "students_by_district",
        """
        WITH sizes AS (SELECT school_id, count(*) AS n FROM students GROUP BY school_id)
        SELECT district_id AS label, sum(n) AS value
        FROM sizes LEFT JOIN schools USING (school_id)
        GROUP BY district_id
        """,
    ),
)

DISTRICTS_REACHING_GRADE = NamedQuery(
    "districts_reaching_grade",
    """
    WITH marked AS (
        SELECT school_id, math_score >= (SELECT min(lo) FROM grade_scale WHERE grade = :grade) AS reached
        FROM students
        WHERE math_score IS NOT NULL
    ), per_school AS (
        SELECT school_id, count(*) AS n_scored, count_if(reached) AS n_reached FROM marked GROUP BY school_id
    )
    SELECT district_id, count(*) AS n_schools, sum(n_scored) AS n_scored, sum(n_reached) AS n_reached
    FROM per_school JOIN schools USING (school_id)
    GROUP BY district_id
    """,
    {"grade": "B"},
)


def sql_pass_counts(
    spark: SparkSession, data_dir: str, mark: int = PASS_MARK
) -> DataFrame:
    """Count the students who pass math in each lunch cohort."""
    register_exam_tables(spark, data_dir, ["students"])
    return run_sql(spark, PASS_COUNTS, {"mark": mark})


def sql_question_set(
    spark: SparkSession,
    data_dir: str,
    queries: Sequence[NamedQuery] = STANDARD_QUERIES,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run named SQL queries, save each result, and return the union of the results.

    Each query must return ``label`` and ``value`` columns. A restart reuses completed results.
    """
    register_exam_tables(spark, data_dir, ["students", "schools"])
    results = run_named_queries(
        spark, queries, resolve_output_folder(spark, output, "answers"), overwrite
    )
    columns = col("label").cast("string"), col("value").cast("double")
    tagged_results = (
        df.select(lit(name).alias("question"), *columns) for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, tagged_results)


def sql_ad_hoc(
    spark: SparkSession,
    data_dir: str,
    query: str | None = None,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query with named parameters against the exam tables in ``data_dir``.

    The default query counts the students in each district with a math grade of ``:grade`` or better.
    """
    register_exam_tables(spark, data_dir)
    if query is None:
        query = DISTRICTS_REACHING_GRADE.query
        args = {**DISTRICTS_REACHING_GRADE.args, **(args or {})}
    return run_sql(spark, query, args)
