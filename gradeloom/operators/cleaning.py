"""Cleaning and validation of submitted records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, count, lit, size, when

from gradeloom.functions.scores import (
    MAX_SCORE,
    MIN_SCORE,
    any_out_of_range,
    has_all_scores,
)
from gradeloom.functions.text import lower_case, normalize_whitespace
from gradeloom.operators.joins import join_aggregate


def clean_labels(
    df: DataFrame, columns: Sequence[str], keep_case: Sequence[str] = ()
) -> DataFrame:
    """Collapse whitespace, trim and lowercase labels so that formatting variants form one cohort.

    Blank labels become null. Columns in ``keep_case`` are not lowercased.
    """
    normalized = {name: normalize_whitespace(col(name)) for name in columns}
    return df.withColumns(
        {
            name: text if name in keep_case else lower_case(text)
            for name, text in normalized.items()
        }
    )


def check_results(
    df: DataFrame,
    key: str,
    scores: Sequence[str],
    lo: int = MIN_SCORE,
    hi: int = MAX_SCORE,
    allow_missing_scores: bool = False,
) -> DataFrame:
    """Add ``reasons``, an array of the validation rules that each row fails (empty for valid rows).

    The rules, in order, are ``missing_key``, ``duplicate_key`` (on every row that shares a non-null
    key), ``missing_score`` and ``out_of_range``.
    """
    duplicate_keys = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg((count("*") > 1).alias("_shared"))
        .filter("_shared")
    )
    rules = {
        "missing_key": col(key).isNull(),
        "duplicate_key": col("_shared"),
        "missing_score": (
            lit(False) if allow_missing_scores else ~has_all_scores(scores)
        ),
        "out_of_range": any_out_of_range(scores, lo, hi),
    }
    reasons = concat(
        *(
            when(failed, array(lit(name))).otherwise(array())
            for name, failed in rules.items()
        )
    )
    return join_aggregate(df, duplicate_keys, [key]).select(
        *df.columns, reasons.alias("reasons")
    )


def filter_valid_rows(checked: DataFrame) -> DataFrame:
    """Keep the rows of :func:`check_results` that pass all validation rules."""
    return checked.filter(size("reasons") == 0).drop("reasons")


def filter_rejected_rows(checked: DataFrame) -> DataFrame:
    """Keep the rows of :func:`check_results` that fail at least one validation rule."""
    return checked.filter(size("reasons") > 0)


def validate_results(
    df: DataFrame,
    key: str,
    scores: Sequence[str],
    lo: int = MIN_SCORE,
    hi: int = MAX_SCORE,
) -> DataFrame:
    """Return rows with a missing or duplicate key, or a missing or out-of-range score, with their ``reasons``."""
    return filter_rejected_rows(check_results(df, key, scores, lo, hi))
