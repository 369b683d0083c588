"""Row-level transformations of the exam table. None of them requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from gradeloom.functions.arithmetic import sum_columns
from gradeloom.functions.scores import PASS_MARK, passes_all, subject_of, sum_scores


def filter_students(
    df: DataFrame, condition: Column | str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Filter students by a Column or SQL condition, optionally selecting a subset of columns."""
    return df.filter(condition).select(*(columns or df.columns))


def composite_score(
    df: DataFrame, score_cols: Sequence[str], weights: Sequence[float] | None = None
) -> DataFrame:
    """Add ``total_score``, ``mean_score`` and ``weighted_score``; all are null if any score is null."""
    weights = [1] * len(score_cols) if weights is None else weights
    if len(weights) != len(score_cols) or sum(weights) == 0:
        raise ValueError("Give one weight per score, with a sum other than zero")
    weighted_sum = sum_columns(
        col(score) * float(weight) for score, weight in zip(score_cols, weights)
    )
    return df.withColumns(
        {
            "total_score": sum_scores(score_cols),
            "mean_score": sum_scores(score_cols) / len(score_cols),
            "weighted_score": weighted_sum / sum(weights),
        }
    )


def with_pass_status(
    df: DataFrame, score_cols: Sequence[str], mark: int = PASS_MARK
) -> DataFrame:
    """Add ``<subject>_pass`` and ``overall_pass``. Any fail makes the latter false, even if another score is null."""
    flags = {f"{subject_of(score)}_pass": col(score) >= mark for score in score_cols}
    return df.withColumns({**flags, "overall_pass": passes_all(score_cols, mark)})


def shortfall(
    df: DataFrame, score_cols: Sequence[str], mark: int = PASS_MARK
) -> DataFrame:
    """Add ``n_failed`` and ``shortfall``, the total extra points needed to pass every subject taken."""
    deficits = [
        greatest(lit(mark).cast("long") - col(score), lit(0)) for score in score_cols
    ]
    n_failed = sum_columns((deficit > 0).cast("int") for deficit in deficits)
    return df.withColumns({"n_failed": n_failed, "shortfall": sum_columns(deficits)})


def best_subject(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Add ``best_subject`` and ``best_score``, breaking ties alphabetically by subject."""
    best_score = greatest(*score_cols, lit(None))
    candidates = (
        when(col(score) == best_score, subject_of(score))
        for score in sorted(score_cols, key=subject_of)
    )
    return df.withColumns(
        {"best_subject": coalesce(*candidates), "best_score": best_score}
    )


def unpivot_scores(
    df: DataFrame, id_cols: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the score columns into rows of ``subject`` and ``score``, keeping null scores."""
    return df.unpivot(
        list(id_cols),
        [col(score).alias(subject_of(score)) for score in score_cols],
        "subject",
        "score",
    )
