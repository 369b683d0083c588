"""Statistics that compare subjects, cohorts and attributes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from gradeloom.functions.arithmetic import (
    sample_variance,
    sum_squared_deviations,
    sum_of_products,
    has_multiple_values,
    to_wide_decimal,
)
from gradeloom.functions.scores import PASS_MARK, subject_of
from gradeloom.operators.aggregate import summarize, fill_missing_combinations
from gradeloom.operators.joins import join_lookup

_MOMENTS = ("n", "total", "squares", "n_passed")


def exact_moments(
    df: DataFrame, by: Sequence[str], scores: Sequence[str], mark: int = PASS_MARK
) -> DataFrame:
    """Aggregate integer scores into ``n``, ``total``, ``squares`` and ``n_passed`` per cohort and subject.

    All four are exact and additive, so :func:`pool_moments` can merge cohorts without rescanning the input.
    """
    require_integers(df, scores)
    return summarize(
        df,
        by,
        list(scores),
        lambda value: {
            "n": count(value),
            "total": F.sum(value),
            "squares": sum_of_products(value, value),
            "n_passed": count_if(value >= mark),
        },
    ).filter(col("n") > 0)


def pool_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up the output of :func:`exact_moments` into coarser cohorts."""
    return moments.groupBy(*by, "subject").agg(
        *(F.sum(name).alias(name) for name in _MOMENTS)
    )


def squared_deviations_from_moments() -> Column:
    """Return the sum of squared deviations from the mean for a row of :func:`exact_moments`."""
    return sum_squared_deviations(col("n"), col("total"), col("squares"))


def require_integers(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``TypeError`` for column types that could be truncated or overflow in an exact sum of squares."""
    dtypes = dict(df.dtypes)
    if invalid_columns := [
        name for name in columns if dtypes[name] not in ("tinyint", "smallint", "int")
    ]:
        raise TypeError(f"{invalid_columns} must be integers of at most 32 bits")


def subject_correlation(
    df: DataFrame, scores: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's r and the least-squares fit of y on x per subject pair, using rows with both scores."""

    def build_pair_stats(x_name: str, y_name: str) -> Column:
        x = when(col(y_name).isNotNull(), col(x_name))
        y = when(col(x_name).isNotNull(), col(y_name))
        sxx = regr_sxx(y, x)
        syy = regr_syy(y, x)
        sxy = regr_sxy(y, x)
        slope = when(has_multiple_values(x) & has_multiple_values(y), sxy / sxx).when(
            has_multiple_values(x), 0.0
        )
        return struct(
            lit(subject_of(x_name)).alias("subject_x"),
            lit(subject_of(y_name)).alias("subject_y"),
            count(x).alias("n_pairs"),
            when(
                has_multiple_values(x) & has_multiple_values(y), sxy / sqrt(sxx * syy)
            ).alias("pearson_r"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
        )

    pair_stats = array(*(build_pair_stats(x, y) for x, y in combinations(scores, 2)))
    return df.groupBy(*by).agg(pair_stats.alias("_pairs")).select(*by, inline("_pairs"))


def cohort_gap(
    df: DataFrame,
    factor: str,
    a: str,
    b: str,
    score: str | Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``gap`` between the mean scores of labels ``a`` and ``b``, with Welch's ``std_error``."""

    def build_metrics(value: Column) -> dict[str, Column]:
        scores_a, scores_b = (when(col(factor) == label, value) for label in (a, b))
        se_sq_a, se_sq_b = (
            try_divide(sample_variance(sample), count(sample))
            for sample in (scores_a, scores_b)
        )
        return {
            "n_a": count(scores_a),
            "n_b": count(scores_b),
            "mean_a": avg(scores_a),
            "mean_b": avg(scores_b),
            "gap": avg(scores_a) - avg(scores_b),
            "std_error": sqrt(se_sq_a + se_sq_b),
        }

    return summarize(df.filter(col(factor).isin(a, b)), by, score, build_metrics)


def stratified_gap(
    df: DataFrame,
    factor: str,
    a: str,
    b: str,
    scores: Sequence[str],
    strata: Sequence[str],
) -> DataFrame:
    """Compute the gap between ``a`` and ``b`` per subject, controlling for ``strata``.

    Only strata with both labels are included. ``adjusted_gap`` weights each stratum's gap by its number of ``a``
    scores. ``pooled_gap`` is unstratified, so the difference between the two is the part explained by the strata.
    """
    n_a, n_b = col("n_a"), col("n_b")

    def weighted_mean(metric: str, weight: Column) -> Column:
        return F.sum(weight * col(metric)) / F.sum(weight)

    gaps = (
        cohort_gap(df, factor, a, b, list(scores), strata)
        .select("subject", "n_a", "n_b", "mean_a", "mean_b", "gap")
        .filter((n_a > 0) & (n_b > 0))
        .groupBy("subject")
        .agg(
            count("*").alias("n_strata"),
            F.sum(n_a).alias("n_a"),
            F.sum(n_b).alias("n_b"),
            weighted_mean("gap", n_a).alias("adjusted_gap"),
            (weighted_mean("mean_a", n_a) - weighted_mean("mean_b", n_b)).alias(
                "pooled_gap"
            ),
        )
    )
    return fill_missing_combinations(
        gaps,
        {"subject": [subject_of(score) for score in scores]},
        ["n_strata", "n_a", "n_b"],
    )


def effect_sizes(
    df: DataFrame,
    factor: str,
    a: str,
    b: str,
    scores: Sequence[str],
    units: DataFrame,
    on: str,
    by: str,
) -> DataFrame:
    """Compute the ``gap`` between two labels, Cohen's d and the pass rate gap per ``by`` and subject.

    ``units`` is a lookup table from ``on`` to ``by``, e.g. school to district. Scores are aggregated per
    unit before the join. Cohorts in which either label has fewer than two scores are excluded.
    """

    def build_label_stats(label: str) -> tuple[Column, Column, Column, Column]:
        n, total, squares, n_passed = (
            F.sum(when(col(factor) == label, col(name))) for name in _MOMENTS
        )
        return n, total / n, sum_squared_deviations(n, total, squares), n_passed / n

    (n_a, mean_a, ss_a, pass_rate_a), (n_b, mean_b, ss_b, pass_rate_b) = (
        build_label_stats(a),
        build_label_stats(b),
    )
    pooled_stddev = sqrt(try_divide(ss_a + ss_b, n_a + n_b - 2))
    return (
        exact_moments(df.filter(col(factor).isin(a, b)), [on, factor], scores)
        .join(units.select(on, by).dropna(), on)
        .groupBy(by, "subject")
        .agg(
            n_a.alias("n_a"),
            n_b.alias("n_b"),
            (mean_a - mean_b).alias("gap"),
            try_divide(mean_a - mean_b, pooled_stddev).alias("effect_size"),
            (pass_rate_a - pass_rate_b).alias("pass_gap"),
        )
        .filter((col("n_a") >= 2) & (col("n_b") >= 2))
    )


def variance_explained(
    df: DataFrame, factors: Sequence[str], scores: Sequence[str]
) -> DataFrame:
    """Run a one-way ANOVA for each factor and subject, returning ``eta_squared`` and ``f_statistic``.

    Rows are pre-aggregated by all factors together, so a high-cardinality factor, such as the
    school, is best analysed in a separate call.
    """
    labels = [
        struct(lit(name).alias("factor"), col(name).cast("string").alias("label"))
        for name in factors
    ]
    moments = exact_moments(df, factors, scores).select("*", inline(array(*labels)))
    n, n_groups = F.sum("n"), count("*")
    ss_within = F.sum(squared_deviations_from_moments())
    ss_total = sum_squared_deviations(n, F.sum("total"), F.sum("squares"))
    ss_between = greatest(ss_total - ss_within, lit(0.0))
    anova = (
        pool_moments(moments, ["factor", "label"])
        .groupBy("factor", "subject")
        .agg(
            n.alias("n_scored"),
            n_groups.alias("n_groups"),
            try_divide(ss_between, ss_total).alias("eta_squared"),
            try_divide(
                try_divide(ss_between, n_groups - 1),
                try_divide(ss_within, n - n_groups),
            ).alias("f_statistic"),
        )
    )
    dimensions = {"factor": factors, "subject": [subject_of(score) for score in scores]}
    return fill_missing_combinations(anova, dimensions, ["n_scored", "n_groups"])


def attribute_association(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V for each attribute pair, using rows with both labels.

    The statistic is computed as the sum of ``observed * (observed - expected) / expected``. Empty cells
    contribute zero in this form, so the contingency table only needs rows for observed label pairs.
    """
    pair_keys = ["attribute_a", "attribute_b"]
    attribute_pairs = list(combinations(sorted(attributes), 2))
    pair_structs = [
        struct(
            lit(a).alias("attribute_a"),
            lit(b).alias("attribute_b"),
            col(a).cast("string").alias("a"),
            col(b).cast("string").alias("b"),
        )
        for a, b in attribute_pairs
    ]
    cells = (
        df.groupBy(*attributes)
        .count()
        .select(inline(array(*pair_structs)), "count")
        .dropna()
        .groupBy(*pair_keys, "a", "b")
        .agg(F.sum("count").alias("observed"))
    )
    row_totals = cells.groupBy(*pair_keys, "a").agg(
        F.sum("observed").alias("row_total")
    )
    column_totals = cells.groupBy(*pair_keys, "b").agg(
        F.sum("observed").alias("column_total")
    )
    table_stats = (
        row_totals.groupBy(*pair_keys)
        .agg(F.sum("row_total").alias("n_students"), count("*").alias("n_rows"))
        .join(
            column_totals.groupBy(*pair_keys).agg(
                count("column_total").alias("n_columns")
            ),
            pair_keys,
        )
    )
    n = col("n_students")
    observed = col("observed")
    margin_product = to_wide_decimal(col("row_total")) * col("column_total")
    contribution = (
        observed
        * (to_wide_decimal(observed) * n - margin_product).cast("double")
        / margin_product.cast("double")
    )
    min_dim = least("n_rows", "n_columns")
    chi_square = when(min_dim > 1, greatest(F.sum(contribution), lit(0.0)))
    associations = (
        join_lookup(
            join_lookup(
                join_lookup(cells, row_totals, [*pair_keys, "a"]),
                column_totals,
                [*pair_keys, "b"],
            ),
            table_stats,
            pair_keys,
        )
        .groupBy(*table_stats.columns)
        .agg(
            chi_square.alias("chi_square"),
            when(min_dim > 1, (col("n_rows") - 1) * (col("n_columns") - 1)).alias(
                "degrees_of_freedom"
            ),
            sqrt(try_divide(chi_square / n, min_dim - 1)).alias("cramers_v"),
        )
        .drop("n_rows", "n_columns")
    )
    all_pairs = fill_missing_combinations(
        associations, dict.fromkeys(pair_keys, attributes), ["n_students"]
    )
    return all_pairs.filter(col("attribute_a") < col("attribute_b"))
