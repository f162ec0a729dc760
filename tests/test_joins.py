"""Tests that skew-aware joins match regular joins and spread hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from tests.comparison import assert_same_rows, get_physical_plan, values
from wardline.operators.joins import (
    skew_join,
    skew_anti_join,
    fan_out_join,
    flag_matched_rows,
    skew_semi_join,
    lookup_dimension,
)
from wardline.operators.quality import find_duplicate_key_rows
from wardline.operators.skew import SALTS_PER_PARTITION, find_hot_keys
from wardline.storage import materialize


def keyed(seed: int, hot: list, num_rows: int = 90) -> list[tuple]:
    """Generate (key, value) rows in which each ``hot`` key accounts for a quarter of the rows."""
    rng = random.Random(seed)
    keys = hot * (num_rows // 4) + rng.choices(
        [None, *range(10, 40)], k=num_rows - len(hot) * (num_rows // 4)
    )
    return [(key, rng.randrange(20)) for key in rng.sample(keys, num_rows)]


def nested_loop_join(
    left: list[tuple], right: list[tuple], how: str, nulls_equal: bool = False
) -> list[tuple]:
    joined = []
    for key, left_value in left:
        matches = [
            right_value
            for right_key, right_value in right
            if right_key == key and (nulls_equal or key is not None)
        ]
        if how in ("semi", "anti"):
            joined += [(key, left_value)] if bool(matches) == (how == "semi") else []
        else:
            joined += [
                (key, left_value, right_value)
                for right_value in matches or ([None] if how == "left" else [])
            ]
    return joined


def frames(spark, left: list[tuple], right: list[tuple]):
    return spark.createDataFrame(left, "k long, a int"), spark.createDataFrame(
        right, "k long, b int"
    )


@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_nested_loop_join(spark, either_strategy, how, nulls_equal):
    left = keyed(1, [1, 2, None])
    right = keyed(2, []) + [(1, 0), (1, 0), (None, 5)]
    joined_df = skew_join(
        *frames(spark, left, right), "k", how, nulls_equal=nulls_equal
    )
    assert_same_rows(joined_df, nested_loop_join(left, right, how, nulls_equal))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_with_hot_keys_on_both_sides(spark, either_strategy, how):
    left = keyed(3, [1, 2, None]) + [(3, 0), (3, 0)]
    right = keyed(4, [2, 3, None]) + [(1, 0)]
    assert_same_rows(
        fan_out_join(*frames(spark, left, right), "k", how),
        nested_loop_join(left, right, how),
    )


def test_fan_out_join_emits_left_row_once_when_all_matches_are_filtered_out(
    spark, shuffled
):
    left_df, right_df = frames(
        spark, [(1, 7), (1, 7), (2, 8)], [(1, n) for n in range(50)] + [(2, -1)]
    )
    joined_df = fan_out_join(
        left_df, right_df.filter("b < 0"), "k", "left", sample_from=(left_df, right_df)
    )
    assert_same_rows(joined_df, [(1, 7, None), (1, 7, None), (2, 8, -1)])


def test_existence_joins_classify_child_rows_without_duplicating_them(
    spark, either_strategy
):
    child_df, parent_df = frames(
        spark, [(1, 1), (1, 1), (2, 2), (None, 3)], [(1, 0), (1, 1), (None, 0)]
    )
    assert values(skew_semi_join(child_df, parent_df, "k"), "a") == [1, 1]
    assert values(skew_anti_join(child_df, parent_df, "k"), "a") == [2, 3]
    assert values(flag_matched_rows(child_df, parent_df, "k", "known"), "known") == [
        False,
        False,
        True,
        True,
    ]


def test_duplicate_dimension_key_duplicates_fact_row(spark, either_strategy):
    fact_df, dimension_df = frames(
        spark, [(1, 1), (2, 2), (None, 3)], [(1, 5), (1, 6), (None, 7)]
    )
    expected = [(1, 1, 5), (1, 1, 6), (2, 2, None), (None, 3, None)]
    assert_same_rows(lookup_dimension(fact_df, dimension_df, "k", ["b"]), expected)


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_small_batch_prefilters_large_table_with_broadcast_semi_join(
    spark, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    left = [(1, 0), (1, 0), (None, 1), (-5, 2)]
    right = [(key, 7) for key in [None, *range(30_000)]]
    batch_df, table_df = (
        materialize(df.coalesce(1)) for df in frames(spark, left, right)
    )
    joined_df = skew_join(batch_df, table_df, "k", how, nulls_equal=True)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, nested_loop_join(left, right, how, nulls_equal=True))


def test_unsupported_join_types_and_mismatched_key_types_raise(spark):
    left_df, right_df = frames(spark, [], [])
    with pytest.raises(ValueError, match="full"):
        skew_join(left_df, right_df, "k", "full")
    with pytest.raises(ValueError, match="semi"):
        fan_out_join(left_df, right_df, "k", "semi")
    with pytest.raises(TypeError, match="type of k"):
        skew_join(left_df, right_df.withColumn("k", col("k").cast("int")), "k")


@pytest.fixture
def many_partitions(configure, shuffled):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_skewed_df(spark, hot_key: int | None = 0, copies: bool = False):
    """Build a DataFrame in which ``hot_key`` accounts for a third of the rows."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, hot_key).otherwise(col("id"))
    return spark.range(30_000, numPartitions=32).select(
        key.alias("k"), (key if copies else col("id")).alias("a")
    )


def max_partition_share(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(("hot_key", "copies"), [(0, False), (None, False), (0, True)])
def test_left_hot_key_is_spread_across_partitions(
    spark, many_partitions, hot_key, copies
):
    left_df = make_skewed_df(spark, hot_key, copies)
    right_df = spark.range(30_000).toDF("k")
    assert max_partition_share(left_df.join(right_df, "k", "left")) > 0.33
    assert max_partition_share(skew_join(left_df, right_df, "k", "left")) < 0.125


def test_right_hot_key_is_spread_across_partitions(spark, many_partitions):
    assert (
        max_partition_share(
            fan_out_join(
                spark.range(30_000).toDF("k"), make_skewed_df(spark), "k", "left"
            )
        )
        < 0.125
    )


def test_uniformly_distributed_keys_are_not_salted(spark, many_partitions):
    assert not find_hot_keys(
        spark.range(30_000).select((col("id") % 100).alias("k")), ["k"]
    )


def test_total_hot_key_replication_is_bounded_by_partition_count(
    spark, many_partitions
):
    df = spark.range(30_000).withColumn("k", col("id") % 20)
    hot_keys = find_hot_keys(df, ["k"])
    assert len(hot_keys.salts) == 20
    assert (
        hot_keys.replicate(df.select("k").distinct()).count()
        <= 2 * SALTS_PER_PARTITION * 16
    )


@pytest.mark.parametrize("copies", [False, True])
def test_salting_is_deterministic_when_task_retry_reorders_rows(
    spark, many_partitions, copies
):
    df = make_skewed_df(spark, copies=copies)
    hot_keys = find_hot_keys(df, ["k"])
    assert hot_keys.has_copies == copies
    assert_same_rows(
        hot_keys.scatter(df), hot_keys.scatter(df.sortWithinPartitions(desc("a")))
    )


def test_hot_key_duplicates_are_all_reported_without_partition_skew(
    spark, many_partitions
):
    df = spark.range(400_005, numPartitions=32).select(
        greatest(col("id") - 400_000, lit(0)).alias("k")
    )
    duplicates_df = find_duplicate_key_rows(df, "k")
    assert_same_rows(
        duplicates_df.groupBy(duplicates_df.columns).count(), [(0, 400_001, 1, 400_001)]
    )
    assert max_partition_share(duplicates_df) < 0.125
