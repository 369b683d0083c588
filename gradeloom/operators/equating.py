"""Convert the raw scores of practice papers to the scale of the final exam."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gradeloom.functions.scores import MAX_SCORE, MIN_SCORE, subject_of
from gradeloom.operators.joins import join_lookup
from gradeloom.operators.practice import deduplicate_sittings
from gradeloom.operators.skew import find_hot_keys

_PAPER = ["subject", "paper_code"]


def equate_papers(
    sittings: DataFrame, students: DataFrame, scores: Sequence[str]
) -> DataFrame:
    """Compute ``n_sittings``, ``midrank_share`` and ``equated_score`` for each paper and possible ``raw_score``.

    Uses single-group equipercentile equating: a raw score maps to the final score with the same rank among the
    students who sat the paper, with linear interpolation. Only in-range raw and final scores are used, so each
    paper is aggregated to two histograms of at most 101 bins.
    """
    is_valid = (
        col("score").between(MIN_SCORE, MAX_SCORE)
        & isnotnull("paper_code")
        & isnotnull("student_id")
    )
    valid_sittings = sittings.filter(is_valid)
    deduplicated = deduplicate_sittings(valid_sittings, "student_id", *_PAPER, "score")
    finals = students.select("student_id", *scores)
    joined = join_lookup(
        deduplicated,
        finals,
        ["student_id"],
        "inner",
        find_hot_keys(valid_sittings, ["student_id"]),
        match_nulls=False,
    )
    final_score = coalesce(
        *(when(col("subject") == subject_of(name), col(name)) for name in scores)
    )

    def build_histogram(side: int) -> Column:
        return sort_array(
            collect_list(when(col("side") == side, struct("value", "count")))
        )

    def count_up_to(histogram: str, value: Column) -> Column:
        bins_at_or_below = F.filter(histogram, lambda x: x["value"] <= value)
        return aggregate(
            bins_at_or_below, lit(0).cast("long"), lambda acc, x: acc + x["count"]
        )

    def get_final_score_at(position: Column) -> Column:
        return get("finals", size(F.filter("last_positions", lambda x: x < position)))[
            "value"
        ]

    raw_score = col("raw_score")
    n = col("n")
    position = col("position")
    midrank = (col("n_below") + col("n_up_to")) / 2
    lower = get_final_score_at(floor(position))
    upper = get_final_score_at(ceil(position))
    return (
        joined.filter(final_score.between(MIN_SCORE, MAX_SCORE))
        .select(*_PAPER, posexplode(array("score", final_score)).alias("side", "value"))
        .groupBy(*_PAPER, "side", "value")
        .count()
        .groupBy(*_PAPER)
        .agg(build_histogram(0).alias("raws"), build_histogram(1).alias("finals"))
        .withColumn(
            "last_positions",
            transform("finals", lambda x: count_up_to("finals", x["value"])),
        )
        .withColumn("n", array_max("last_positions"))
        .withColumn("raw_score", explode(sequence(lit(MIN_SCORE), lit(MAX_SCORE))))
        .withColumns(
            {
                "n_below": count_up_to("raws", raw_score - 1),
                "n_up_to": count_up_to("raws", raw_score),
            }
        )
        .withColumn("position", greatest(least(midrank + 0.5, n), lit(1)))
        .select(
            *_PAPER,
            raw_score,
            (col("n_up_to") - col("n_below")).alias("n_sittings"),
            (midrank / n).alias("midrank_share"),
            (lower + position % 1 * (upper - lower)).alias("equated_score"),
        )
    )
