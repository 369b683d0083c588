"""Column expressions for exam scores. A null score means "not taken" and is never treated as zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from gradeloom.functions.arithmetic import sum_columns, all_of, any_of

PASS_MARK = 60
MIN_SCORE = 0
MAX_SCORE = 100


def subject_of(score: str) -> str:
    """Return the subject name of a score column, e.g. ``math`` for ``math_score``."""
    return score.removesuffix("_score")


def sum_scores(score_columns: Sequence[str]) -> Column:
    """Sum the scores, returning null if any is null. Integers are added as 64-bit values."""
    return sum_columns([lit(0).cast("long"), *map(col, score_columns)])


def has_all_scores(score_columns: Sequence[str]) -> Column:
    """Check whether all scores are non-null."""
    return all_of(col(score).isNotNull() for score in score_columns)


def passes_all(score_columns: Sequence[str], mark: int = PASS_MARK) -> Column:
    """Return false if any score is below ``mark``, otherwise null if any is null, otherwise true."""
    return all_of(col(score) >= mark for score in score_columns)


def any_out_of_range(
    score_columns: Sequence[str], min_score: int = MIN_SCORE, max_score: int = MAX_SCORE
) -> Column:
    """Check whether any score is outside ``[min_score, max_score]``, ignoring nulls."""
    return coalesce(
        any_of(~col(score).between(min_score, max_score) for score in score_columns),
        lit(False),
    )
