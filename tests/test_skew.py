"""Tests that skew-safe operators match their standard equivalents and balance partition sizes."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapledger.operators import ordered
from tapledger.operators.components import connected_components
from tapledger.operators.skew import (
    BROADCAST_BYTES_SETTING,
    find_heavy_keys,
    lookup_join,
    salted_join,
)
from tapledger.session import session_conf
from tests.comparison import to_sorted_rows
from tests.plain_python import find_connected_components
from tests.tables import make_df_from_columns

_FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 3,000 rows, two thirds of which have key 0."""
    return spark.range(3000).selectExpr(
        "if(id % 3 > 0, 0, id div 9) AS key", "id", "hash(id) AS v"
    )


def get_max_partition_rows(df):
    """Return the largest partition's row count. Collects all columns to prevent plan pruning."""
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(Counter(partition_ids).values())


def test_find_heavy_keys_matches_only_keys_above_threshold(skewed):
    assert find_heavy_keys(skewed, ["key"]) is None
    heavy_df = skewed.filter(find_heavy_keys(skewed, ["key"], threshold=5))
    assert to_sorted_rows(heavy_df.select("key").distinct()) == [(0,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, small_tasks, how):
    left_df = skewed.union(skewed.selectExpr("null", "id", "v").filter("id < 20"))
    right_df = make_df_from_columns(spark, key=[0, 0, 5, None, 9999], tag=list("abcde"))
    assert to_sorted_rows(
        salted_join(left_df, right_df, ["key"], how)
    ) == to_sorted_rows(left_df.join(right_df, "key", how))


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="unmatched right rows"):
        salted_join(skewed, skewed, ["key"], "full")
    with pytest.raises(ValueError, match="same type"):
        salted_join(skewed, skewed.selectExpr("int(key) AS key"), ["key"])


@pytest.mark.parametrize(
    ("length", "strategy"), [(10, "BroadcastHash"), (2000, "SortMerge")]
)
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, skewed, capsys, length, strategy
):
    lookup_df = spark.range(1).selectExpr(
        "id AS key", f"struct(repeat('x', {length}) AS text) AS s"
    )
    with session_conf(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        joined_df = lookup_join(skewed, lookup_df, ["key"])
    joined_df.explain()
    assert f"{strategy}Join" in capsys.readouterr().out
    assert joined_df.count() == skewed.filter("key = 0").count()


def test_heavy_key_is_spread_across_partitions(spark, skewed, small_tasks):
    groups = ordered.OrderedGroups(skewed, ["key"], ["id"])
    with session_conf(spark, _FORCE_SHUFFLE_CONF):
        assert (
            get_max_partition_rows(skewed.join(skewed.groupBy("key").count(), "key"))
            > 2000
        )
        assert (
            get_max_partition_rows(
                salted_join(skewed, skewed.groupBy("key").count(), ["key"])
            )
            < 750
        )
        assert (
            get_max_partition_rows(
                groups.annotate(skewed, before=ordered.lag_value("v"))
            )
            < 750
        )


def test_duplicate_rows_are_spread_across_partitions(spark, small_tasks):
    duplicates_df = spark.range(0, 3000, numPartitions=60).selectExpr(
        "id div 3000 AS key"
    )
    with session_conf(spark, _FORCE_SHUFFLE_CONF):
        assert (
            get_max_partition_rows(
                salted_join(duplicates_df, spark.range(1).toDF("key"), ["key"])
            )
            < 1000
        )


def test_sliced_windows_match_standard_windows(skewed, small_tasks):
    groups = ordered.OrderedGroups(skewed, ["key"], ["id"])
    sliced_df = groups.annotate(
        skewed,
        before=ordered.lag_value("v"),
        after=ordered.lead_value("v"),
        record=ordered.max_before("v"),
        so_far=ordered.running_sum("v"),
        total=ordered.group_sum("v"),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        F.lag("v").over(window),
        F.lead("v").over(window),
        F.max("v").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("v").over(window),
        F.sum("v").over(Window.partitionBy("key")),
    )
    assert groups.is_split
    assert to_sorted_rows(sliced_df) == to_sorted_rows(expected_df)


def test_subsecond_burst_for_one_key_is_sliced_by_row_count(spark, small_tasks):
    burst_df = spark.range(400).selectExpr(
        "'a' AS key", "timestamp_micros(id) AS at", "id AS v"
    )
    groups = ordered.OrderedGroups(burst_df, ["key"], ["at"])
    assert (
        groups.slices(burst_df).groupBy("_slice").count().agg(F.max("count")).first()[0]
        == 5
    )
    running_sum_df = groups.annotate(burst_df, so_far=ordered.running_sum("v"))
    assert dict(running_sum_df.select("v", "so_far").collect()) == {
        v: v * (v + 1) // 2 for v in range(400)
    }


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1001 + n) for n in range(200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(130)]
    input_edges = [*edges, (1, 0), (7, 7), (5000, 5000)]
    src, dst = zip(*input_edges, strict=True)

    component_by_node = dict(
        to_sorted_rows(connected_components(make_df_from_columns(spark, a=src, b=dst)))
    )

    assert find_connected_components(
        list(component_by_node.items())
    ) == find_connected_components(edges)
    assert len(set(component_by_node.values())) == len(
        set(find_connected_components(edges).values())
    )
