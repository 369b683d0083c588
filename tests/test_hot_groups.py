"""Splitting and salting skewed groups must balance the load across tasks without changing results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bit_xor,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    lag,
    last,
    lead,
    lit,
    ntile,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from gradeloom.operators import ordering, practice, ranking, sets
from gradeloom.operators.joins import join_lookup, join_aggregate, join_many_to_many
from gradeloom.operators.ordering import SLICE, Ordering, so_far
from gradeloom.operators.skew import find_hot_keys
from gradeloom.sources.local import MAX_LOCAL_BYTES, create_local_df
from tests.support import assert_rows, at, get_query_plan, collect_sorted_rows, settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def tied(spark):
    """Rows with two hot keys (one of them null), ties that span many slices, and frequent null values."""
    rng = random.Random(5)
    rows = [
        (
            row_id,
            rng.choice(["hot", None, f"cold {rng.randrange(40)}"]),
            rng.choice(
                [
                    None,
                    -(2**31),
                    2**31 - 1,
                    50,
                    50,
                    50,
                    rng.randrange(20),
                    rng.randrange(1000),
                ]
            ),
            rng.choice([None, at(microseconds=rng.randrange(5))]),
            (
                rng.choice([None] * 30 + [rng.randrange(-9, 9)])
                if row_id < 400
                else rng.randrange(-9, 9)
            ),
        )
        for row_id in range(900)
    ]
    return create_local_df(
        spark,
        rows,
        "id bigint, cohort string, score int, taken_at timestamp, value int",
    )


@pytest.fixture
def lopsided(spark):
    """Enough rows to trigger skew handling with default settings; a third share one school and one score."""
    is_hot = col("id") % 3 == 0
    return spark.range(0, 600_000, 1, 16).select(
        "id",
        when(is_hot, -1).otherwise(col("id") % 5000).alias("school"),
        when(is_hot, 50).otherwise(col("id") % 101).alias("score"),
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("by", [["cohort"], []])
def test_scan_matches_native_window_functions(tied, as_if_large, by):
    value = col("value")
    window = Window.partitionBy(*by).orderBy("taken_at", "id")
    order = Ordering(tied, by, ["taken_at", "id"])
    assert order.sliced(tied).select(SLICE).distinct().count() > 10
    actual_df = order.scan(
        tied,
        number=ordering.row_number(),
        total=ordering.running_sum(value),
        positives=ordering.running_count(value > 0),
        least=ordering.running_min(value),
        known=ordering.last_non_null(value),
        before=ordering.lag(value),
        after=ordering.lead(value),
    )
    running_aggs = [
        F.sum(zeroifnull(value)),
        count_if(value > 0),
        F.min(value),
        last(value, ignorenulls=True),
    ]
    expected_df = tied.select(
        "*",
        row_number().over(window),
        *(aggregate.over(so_far(window)) for aggregate in running_aggs),
        lag(value).over(window),
        lead(value).over(window),
    )
    assert_rows(actual_df, collect_sorted_rows(expected_df))


def test_slice_boundaries_from_another_dataframe_give_same_result(tied, as_if_large):
    other_df = tied.withColumn("id", col("id") * 7 - 2000)
    actual_df = Ordering(other_df, ["cohort"], ["id"]).scan(
        tied, number=ordering.row_number()
    )
    assert_rows(
        actual_df,
        collect_sorted_rows(
            tied.select(
                "*", row_number().over(Window.partitionBy("cohort").orderBy("id"))
            )
        ),
    )


@pytest.mark.parametrize(
    ("by", "ascending", "kind"),
    [(["cohort"], False, "int"), ([], True, "int"), ([], False, "double")],
)
def test_ranks_match_native_window_functions(tied, as_if_large, by, ascending, kind):
    scores_df = tied.withColumn("score", col("score").cast(kind))
    cohort_window = Window.partitionBy(*by)
    score_order = asc("score") if ascending else desc("score")
    score_window = cohort_window.orderBy(score_order)
    tiebreak_window = cohort_window.orderBy(score_order, "id")
    expected_df = scores_df.dropna(subset="score").select(
        "*",
        *(rank.over(score_window) for rank in (F.rank(), dense_rank(), count("*"))),
        row_number().over(tiebreak_window),
        count("*").over(cohort_window),
        ntile(7).over(tiebreak_window),
    )
    assert_rows(
        ranking.with_ranks(scores_df, by, "score", "id", ascending).select(
            "*", ranking.tile(7)
        ),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize(
    ("ties", "limited"), [(True, "place"), (False, "list_position")]
)
def test_top_k_spans_multiple_slices(tied, as_if_large, ties, limited):
    ranked_df = ranking.rank_students(tied, ["cohort"], "score", "id").drop(
        "dense_place"
    )
    top_k_df = ranking.top_k_per_cohort(tied, ["cohort"], "score", "id", 90, ties)
    assert_rows(top_k_df, collect_sorted_rows(ranked_df.filter(col(limited) <= 90)))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tied, as_if_large, how):
    lookup_df = create_local_df(
        spark, [(None, 1), ("cold 3", 2), ("absent", 3)], "cohort string, extra int"
    )
    hot_keys = find_hot_keys(tied, ["cohort"])
    assert len(hot_keys.tasks) == 2
    expected_df = tied.join(
        lookup_df.toDF("other", "extra"), col("cohort").eqNullSafe(col("other")), how
    ).drop("other")
    assert_rows(
        join_lookup(tied, lookup_df, ["cohort"], how, hot_keys),
        collect_sorted_rows(expected_df),
    )


def test_salted_join_matches_keys_of_wider_type(spark, tied, as_if_large):
    lookup_df = create_local_df(spark, [(50,)], "score bigint")
    matched_df = join_lookup(
        tied, lookup_df, ["score"], "left_semi", find_hot_keys(tied, ["score"])
    )
    assert_rows(matched_df, collect_sorted_rows(tied.filter("score = 50")))


def test_rows_with_identical_timestamps_are_split(tied, as_if_large):
    same_time_df = tied.withColumn("taken_at", lit(at(microseconds=7)))
    assert (
        Ordering(same_time_df, [], ["taken_at", "id"])
        .sliced(same_time_df)
        .select(SLICE)
        .distinct()
        .count()
        > 10
    )


def test_uniform_data_skips_skew_handling(lopsided):
    uniform_df = lopsided.filter("school >= 0")
    assert not find_hot_keys(uniform_df, ["school"])
    assert not Ordering(uniform_df, ["school"], ["id"]).is_split


def test_join_and_ranking_distribute_hot_key_across_tasks(spark, lopsided):
    with settings(
        spark, {**NO_AQE_OR_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        means_df = lopsided.groupBy("school").agg(avg("score").alias("mean"))
        assert (
            largest_task_share(join_lookup(lopsided, means_df, ["school"], "inner"))
            > 0.33
        )
        hot_keys = find_hot_keys(lopsided, ["school"])
        assert (
            largest_task_share(
                join_lookup(lopsided, means_df, ["school"], "inner", hot_keys)
            )
            < 0.15
        )
        ranked_df = ranking.rank_students(lopsided, ["school"], "score", "id")
        assert largest_task_share(ranked_df.filter("list_position > 0")) < 0.15


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("1000", "SortMergeJoin")]
)
def test_aggregate_is_broadcast_only_within_size_limit(spark, lopsided, limit, join):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.shuffle.partitions": "32",
        MAX_LOCAL_BYTES: limit,
    }
    with settings(spark, NO_AQE_OR_BROADCAST_CONF | conf):
        joined_df = join_aggregate(
            lopsided,
            lopsided.groupBy("school").agg(count("*").alias("n")),
            ["school"],
            "inner",
        )
        assert join in get_query_plan(joined_df)
        assert largest_task_share(joined_df) < 0.15
        assert_rows(joined_df.groupBy("n").count(), [(200_000, 200_000), (80, 400_000)])


@pytest.mark.parametrize(
    ("hot_sitting", "n_sittings"), [("id", 600_000), ("-1", 400_001)]
)
def test_hot_student_or_duplicated_sitting_does_not_skew_partitions(
    spark, lopsided, hot_sitting, n_sittings
):
    sittings_df = lopsided.selectExpr(
        f"if(school < 0, {hot_sitting}, id) AS sitting_id", "school AS student_id"
    )
    with settings(
        spark, {**NO_AQE_OR_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        deduplicated_df = practice.summarize_sittings(
            sittings_df, ["student_id"], [], lambda df: df
        )
        assert "Union" in get_query_plan(deduplicated_df)
        assert deduplicated_df.count() == n_sittings
        assert largest_task_share(deduplicated_df) < 0.15


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(5000, 5000), (40_000, 3), (3, 40_000)]
)
def test_many_to_many_join_distributes_hot_key_and_emits_each_pair_once(
    spark, n_left, n_right
):
    left_df = spark.range(-2, n_left).selectExpr("least(id, 0) AS key", "id AS a")
    right_df = spark.range(-1, n_right).selectExpr("least(id, 0) AS key", "id AS b")
    checksum_aggs = count("*"), bit_xor(xxhash64("a", "b"))
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        pairs_df = join_many_to_many(left_df, right_df, ["key"])
        assert_rows(
            pairs_df.agg(*checksum_aggs),
            collect_sorted_rows(left_df.join(right_df, "key").agg(*checksum_aggs)),
        )
        assert largest_task_share(pairs_df) < 0.15


def test_except_all_distributes_duplicate_rows_across_tasks(lopsided):
    schools_df = lopsided.select("school")
    difference_df = sets.combine_cohorts(
        schools_df, schools_df.filter("school >= 0"), "except", keep_duplicates=True
    )
    assert_rows(difference_df.groupBy("school").count(), [(-1, 200_000)])
    assert largest_task_share(difference_df) <= 0.5
