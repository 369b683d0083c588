"""Association rule mining for label combinations with unusually high failure rates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, grouping

from gradeloom.functions.arithmetic import all_of, ratio_at_least, to_wide_decimal
from gradeloom.functions.scores import PASS_MARK
from gradeloom.operators.aggregate import summarize
from gradeloom.operators.joins import join_lookup


def mine_failure_rules(
    df: DataFrame,
    attributes: Sequence[str],
    scores: Sequence[str],
    mark: int = PASS_MARK,
    max_length: int = 3,
    min_support: float = 0.01,
    min_lift: float = 1.25,
) -> DataFrame:
    """Return the failure rules that meet the support and lift thresholds for each subject.

    A rule specifies non-null labels for up to ``max_length`` attributes; the others are null in its
    row. It must match at least ``min_support`` of the scored students, with a failure rate of at least ``min_lift``
    times the overall rate. All rules are counted at once, as grouping sets over the finest-grained cohorts.
    """
    n, n_failed, n_all, n_failed_all = map(
        col, ("n_students", "n_failed", "_n_all", "_failed_all")
    )
    cells = summarize(
        df,
        attributes,
        list(scores),
        lambda value: {"n_students": count(value), "n_failed": count_if(value < mark)},
    )
    attribute_subsets = [
        subset
        for length in range(1, max_length + 1)
        for subset in combinations(attributes, length)
    ]
    has_labels = all_of(
        (grouping(name) == 1) | col(name).isNotNull() for name in attributes
    )
    rules = (
        cells.groupingSets(
            [["subject", *subset] for subset in attribute_subsets],
            "subject",
            *attributes,
        )
        .agg(
            F.sum(n).alias("n_students"),
            F.sum(n_failed).alias("n_failed"),
            has_labels.alias("_has_labels"),
        )
        .filter(col("_has_labels") & (n_failed > 0))
    )
    subject_totals = cells.groupBy("subject").agg(
        F.sum(n).alias("_n_all"), F.sum(n_failed).alias("_failed_all")
    )
    return (
        join_lookup(rules, broadcast(subject_totals), ["subject"])
        .filter(ratio_at_least(n, n_all, min_support))
        .filter(
            ratio_at_least(
                to_wide_decimal(n_failed) * n_all,
                to_wide_decimal(n_failed_all) * n,
                min_lift,
            )
        )
        .select(
            "subject",
            *attributes,
            n,
            n_failed,
            (n_failed / n).alias("fail_rate"),
            (n_failed / n / (n_failed_all / n_all)).alias("lift"),
        )
    )
