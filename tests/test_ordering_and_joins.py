"""Sliced windows and salted joins match plain Spark results and distribute hot keys."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbtide.operators import ordering
from ebbtide.operators.joins import fits_broadcast, join_dimension, salted_left_join
from ebbtide.operators.skew import hot_keys
from tests.support import assert_same_rows, make_df


def max_partition_fraction(df, partition_id):
    sizes = dict(
        df.withColumn("task", partition_id).groupBy("task").count().collect()
    ).values()
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    rng = random.Random(2)
    keys = [rng.choice([7, 7, 7, 7, None, rng.randrange(200)]) for _ in range(3000)]
    rows = [
        (key, n, rng.choice([None, rng.randrange(-9, 50)]))
        for n, key in enumerate(keys)
    ]
    return make_df(spark, "key bigint, step bigint, value bigint", rows)


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_scans_match_window_functions(skewed, as_if_large, by):
    value, step = F.col("value"), F.col("step")
    scanned = (
        ordering.sort_into_slices(skewed, by, [F.desc("step")])
        .scan(
            place=ordering.row_number(),
            so_far=ordering.running_sum(value),
            record=ordering.preceding_max(value),
            following=ordering.next_value(step),
            total=ordering.group_sum(value),
        )
        .scan(twice=ordering.running_sum(F.col("so_far")))
    )
    window = Window.partitionBy(*by).orderBy(F.desc("step"))
    expected_df = skewed.withColumns(
        {
            "place": F.row_number().over(window).cast("long"),
            "so_far": F.zeroifnull(F.sum(value).over(window)),
            "record": F.max(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "following": F.lead(step).over(window),
            "total": F.sum(value).over(Window.partitionBy(*by)),
        }
    ).withColumn("twice", F.sum("so_far").over(window))
    assert scanned.slice_count > 1
    assert_same_rows(scanned.rows, expected_df)


def test_hot_group_is_distributed_across_slices(skewed, as_if_large):
    slices = ordering.sort_into_slices(skewed, ["key"], ["step"])
    assert max_partition_fraction(slices.sliced, F.col(ordering.SLICE)) < 0.2


@pytest.mark.parametrize(
    ("by", "descending"), [(["key"], False), (["key"], True), ([], True)]
)
def test_scan_values_matches_window_functions(
    spark, skewed, as_if_large, by, descending
):
    edge_case_rows = [(7, step, 5) for step in (None, math.nan, math.inf, -math.inf)]
    counts = make_df(
        spark, "key bigint, step double, value bigint", edge_case_rows
    ).union(skewed)
    value = F.col("value")
    scans = {"so_far": ordering.running_sum(value), "total": ordering.group_sum(value)}
    group_window = Window.partitionBy(*by)
    window = group_window.orderBy(F.desc("step") if descending else "step")
    expected_columns = {
        "so_far": F.zeroifnull(F.sum(value).over(window)),
        "total": F.sum(value).over(group_window),
    }
    scanned_df = ordering.scan_values(counts, by, "step", descending, **scans)
    assert_same_rows(scanned_df, counts.withColumns(expected_columns))
    assert ordering.scan_values(counts.filter("key < 0"), by, "step", **scans).isEmpty()


def test_scan_values_distributes_hot_group_in_one_shuffle(skewed, as_if_large, capsys):
    scanned_df = ordering.scan_values(
        skewed, ["key"], "step", place=ordering.row_number()
    )
    scanned_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert sum("step" in columns for columns in shuffle_inputs) == 1
    assert (
        max_partition_fraction(
            scanned_df.filter("key = 7 AND place > 0"), F.spark_partition_id()
        )
        < 0.4
    )


def test_hot_keys_returns_only_keys_above_size_threshold(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id") % 100)
    df = spark.range(600_000).select(key.alias("key"))
    assert hot_keys(df, "key") == {-1: pytest.approx(16, abs=2)}
    assert hot_keys(df.filter("key >= 0"), "key") == hot_keys(df.limit(0), "key") == {}


def test_sort_groups_slices_only_hot_groups_and_matches_window_functions(
    skewed, as_if_large
):
    df = skewed.dropna(subset="key")
    value = F.col("value")
    groups = ordering.sort_groups(df, "key", ["step"])
    assert groups.hot.rows.select("key").distinct().collect() == [(7,)]
    scanned_df = groups.scan(so_far=ordering.running_sum(value)).rows
    running_total = F.zeroifnull(
        F.sum(value).over(Window.partitionBy("key").orderBy("step"))
    )
    assert_same_rows(scanned_df, df.withColumn("so_far", running_total))


def test_row_numbers_are_stable_after_shuffle_file_loss(spark, as_if_large):
    df = spark.range(50_000, numPartitions=8).withColumn("tied", F.col("id") % 3)
    numbered_df = ordering.number_rows(df, ["tied"], "n")
    expected = numbered_df.toArrow()
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnHost(spark.conf.get("spark.driver.host"))
    assert_same_rows(numbered_df.select("*"), expected)


def test_duplicate_rows_are_distributed_and_numbered_consecutively(spark, as_if_large):
    duplicates_df = spark.range(4000, numPartitions=32).select(
        F.col("id").between(0, 4000).alias("same")
    )
    slices = ordering.sort_into_slices(duplicates_df, [], ["same"])
    assert max_partition_fraction(slices.sliced, F.col(ordering.SLICE)) < 0.2
    row_numbers = [
        row.n for row in ordering.number_rows(duplicates_df, ["same"], "n").collect()
    ]
    assert sorted(row_numbers) == list(range(1, 4001))


def test_join_dimension_distributes_hot_and_null_keys(spark, skewed, as_if_large):
    dimension_df = make_df(
        spark, "key bigint, name string", [(key, f"n{key}") for key in range(150)]
    )
    joined_df = join_dimension(skewed, dimension_df, "key")
    assert_same_rows(joined_df, skewed.join(dimension_df, "key", "left"))
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.3


def test_fits_broadcast_accounts_for_string_size(spark):
    long_text = F.repeat(F.lit("x"), 200_000).alias("text")
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(2_000_000))
    assert not fits_broadcast(spark.range(100).select(long_text))


def test_salted_join_handles_small_hot_key_among_large_key_values(spark):
    fact_df = make_df(spark, "key bigint", [(0,), (0,), (2**62,)])
    dimension_df = make_df(
        spark, "key bigint, name string", [(0, "small"), (2**62, "large")]
    )
    joined_df = salted_left_join(fact_df, dimension_df, "key", {0: 3})
    assert sorted(joined_df.collect()) == [(0, "small"), (0, "small"), (2**62, "large")]
