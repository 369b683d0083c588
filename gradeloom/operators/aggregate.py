"""Counts, means and subtotals per cohort.

Every function here uses map-side partial aggregation, so the shuffle carries one row per
cohort and input partition regardless of skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gradeloom.functions.scores import PASS_MARK, subject_of
from gradeloom.operators.joins import join_lookup
from gradeloom.sources.local import create_local_df

Measures = Callable[[Column], Mapping[str, Column]]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def summarize(
    df: DataFrame, by: Sequence[str], score: str | Sequence[str], measures: Measures
) -> DataFrame:
    """Aggregate ``measures`` of a score per cohort.

    A list of scores gives one row per cohort and ``subject``. The subjects are aggregated in wide
    format and then unpivoted, which is cheaper than unpivoting the input first.
    """
    grouped = df.groupBy(*by)
    if isinstance(score, str):
        return grouped.agg(*alias_columns(measures(col(score))))
    subject_structs = [
        struct(
            lit(subject_of(name)).alias("subject"), *alias_columns(measures(col(name)))
        )
        for name in score
    ]
    return grouped.agg(array(*subject_structs).alias("_subjects")).select(
        *by, inline("_subjects")
    )


def fill_missing_combinations(
    df: DataFrame, labels: Mapping[str, Sequence[str]], count_cols: Sequence[str]
) -> DataFrame:
    """Expand a summary to every combination of ``labels``, filling nulls in ``count_cols`` with 0."""
    schema = ", ".join(f"{name} string" for name in labels)
    all_combinations = create_local_df(
        df.sparkSession, product(*labels.values()), schema
    )
    return all_combinations.join(df, list(labels), "left").fillna(0, list(count_cols))


def cohort_summary(
    df: DataFrame, by: Sequence[str], score: str | Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``n_scored``, and the sum, mean, minimum and maximum of the scores per cohort."""
    return summarize(
        df,
        by,
        score,
        lambda value: {
            "n_rows": count("*"),
            "n_scored": count(value),
            "sum_score": F.sum(value),
            "mean_score": try_divide(F.sum(value), count(value)),
            "min_score": F.min(value),
            "max_score": F.max(value),
        },
    )


def cohort_shares(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each cohort's size, ``n_students``, and its ``share`` of all rows."""
    sizes = df.groupBy(*by).agg(count("*").alias("n_students"))
    grand_total = sizes.agg(F.sum("n_students").alias("_all"))
    return join_lookup(sizes, grand_total, []).select(
        *by, "n_students", (col("n_students") / col("_all")).alias("share")
    )


def pass_rates(
    df: DataFrame,
    by: Sequence[str],
    score: str | Sequence[str],
    mark: int = PASS_MARK,
    min_rate: float | None = None,
) -> DataFrame:
    """Compute each cohort's pass rate over its scored rows, optionally keeping only rates of at least ``min_rate``."""
    counts = summarize(
        df,
        by,
        score,
        lambda value: {"n_scored": count(value), "n_passed": count_if(value >= mark)},
    )
    rates = counts.withColumn("pass_rate", try_divide("n_passed", "n_scored"))
    return rates if min_rate is None else rates.filter(col("pass_rate") >= min_rate)


def cohort_crosstab(
    df: DataFrame, row_col: str, pivot_col: str, values: Sequence[str]
) -> DataFrame:
    """Cross-tabulate two attributes, with a count column ``n_<value>`` for each of ``values``."""
    return df.groupBy(row_col).agg(
        *(count_if(col(pivot_col) == value).alias(f"n_{value}") for value in values)
    )


def subtotals(
    df: DataFrame,
    by: Sequence[str],
    scores: Sequence[str],
    sets: str | Sequence[Sequence[str]] = "rollup",
) -> DataFrame:
    """Summarize scores over several grouping sets.

    ``sets`` is ``rollup``, ``cube``, ``each`` (one set per column) or a list of column lists.
    ``level_id`` is SQL's ``grouping_id`` and distinguishes a null cohort from a subtotal. In addition to
    ``n_students``, each subject gets ``n_<subject>``, ``mean_<subject>``, ``min_<subject>`` and
    ``max_<subject>``. The input is pre-aggregated at the finest grain, so its rows are not
    replicated for each grouping set.
    """
    partial_aggs = {"n_students": count("*")}
    final_aggs = {"n_students": zeroifnull(F.sum("n_students"))}
    for score in scores:
        count_col, sum_col, mean_col, min_col, max_col = (
            f"{prefix}_{subject_of(score)}"
            for prefix in ("n", "sum", "mean", "min", "max")
        )
        partial_aggs |= {
            count_col: count(score),
            sum_col: F.sum(score),
            min_col: F.min(score),
            max_col: F.max(score),
        }
        final_aggs |= {
            count_col: zeroifnull(F.sum(count_col)),
            mean_col: try_divide(F.sum(sum_col), F.sum(count_col)),
            min_col: F.min(min_col),
            max_col: F.max(max_col),
        }
    cells = df.groupBy(*by).agg(*alias_columns(partial_aggs))
    # Add a placeholder row so that empty input still produces a grand total, as in standard SQL.
    placeholder = create_local_df(df.sparkSession, [[None]], "n_students bigint")
    grand_total_id = 2 ** len(by) - 1
    return (
        cells.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets(_resolve_grouping_sets(by, sets), *by)
        .agg(grouping_id().cast("int").alias("level_id"), *alias_columns(final_aggs))
        .filter((col("n_students") > 0) | (col("level_id") == grand_total_id))
        .select("level_id", *by, *final_aggs)
    )


def _resolve_grouping_sets(
    by: Sequence[str], sets: str | Sequence[Sequence[str]]
) -> list[Sequence[str]]:
    sizes = range(len(by) + 1)
    match sets:
        case "rollup":
            return [by[:size] for size in sizes]
        case "cube":
            return [subset for size in sizes for subset in combinations(by, size)]
        case "each":
            return [[name] for name in by]
        case str():
            raise ValueError(
                f"Unknown grouping {sets!r}; choose rollup, cube or each, or list the sets"
            )
    return list(sets)


def summarize_by_attribute(
    df: DataFrame, attributes: Sequence[str], scores: Sequence[str]
) -> DataFrame:
    """Summarize every subject by each attribute separately, with one row per ``attribute``, ``label`` and subject."""
    grand_total_id = 2 ** len(attributes) - 1
    level_ids = {
        name: grand_total_id - 2**bit for bit, name in enumerate(reversed(attributes))
    }
    measure_prefixes = {
        "n_scored": "n",
        "mean_score": "mean",
        "min_score": "min",
        "max_score": "max",
    }
    subject_structs = [
        struct(
            lit(subject).alias("subject"),
            *(
                col(f"{prefix}_{subject}").alias(name)
                for name, prefix in measure_prefixes.items()
            ),
        )
        for subject in map(subject_of, scores)
    ]
    return (
        subtotals(df, attributes, scores, "each")
        .select(
            coalesce(
                *(
                    when(col("level_id") == level_id, name)
                    for name, level_id in level_ids.items()
                )
            ).alias("attribute"),
            coalesce(*(col(name).cast("string") for name in attributes)).alias("label"),
            "n_students",
            inline(array(*subject_structs)),
        )
        .select("attribute", "label", "subject", "n_students", *measure_prefixes)
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], unique: Sequence[str] = ()
) -> DataFrame:
    """Return one row per column with exact counts of its rows, nulls and distinct non-null values.

    Each column is scanned and grouped separately, so every shuffle is one column wide. Columns that are
    known to be ``unique`` are counted without grouping.
    """

    def profile(name: str) -> DataFrame:
        values = df.select(col(name).alias("value"))
        value_counts = (
            values.withColumn("count", lit(1))
            if name in unique
            else values.groupBy("value").count()
        )
        return value_counts.agg(
            lit(name).alias("column_name"),
            zeroifnull(F.sum("count")).alias("n_rows"),
            zeroifnull(F.sum(when(col("value").isNull(), col("count")))).alias(
                "n_null"
            ),
            count("value").alias("n_distinct"),
        )

    return reduce(DataFrame.unionByName, map(profile, columns))
