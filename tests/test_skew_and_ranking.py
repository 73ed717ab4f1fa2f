"""Test that salted joins, tiling, ranking and timelines are correct and split hot keys across tasks."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyard.operators.ranking import add_global_rank, top_k
from tallyard.operators.skew import (
    HotKeys,
    compact_duplicates,
    salted_join,
    deduplicate_within_batches,
    expand_duplicates,
)
from tallyard.operators.stripes import find_heavy_items
from tallyard.operators.tiles import Groups, suffix_pair_columns
from tallyard.operators.timeline import with_adjacent_states
from tallyard.session import session_options
from tests.building import create_df
from tests.comparing import assert_same_rows, to_sorted_rows

SKEWED_ROWS = [
    ("hot" if n % 3 == 0 else f"k{n % 40}" if n % 50 else None, n) for n in range(300)
]


@pytest.fixture
def skewed(spark, tiny_thresholds):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_df(spark, "key string, value bigint", SKEWED_ROWS)


def test_only_hot_keys_are_salted(skewed):
    salted = HotKeys.of(skewed, ["key"]).scatter(skewed, ["key"]).select("key", "_salt")
    salts_per_key = Counter(key for key, _ in set(to_sorted_rows(salted)))
    assert salts_per_key.pop("hot") == 8
    assert set(salts_per_key.values()) == {1}


def test_salt_count_scales_with_key_size(spark, tiny_thresholds):
    sizes = create_df(
        spark, "key string, n bigint", [("calm", 25), ("warm", 26), ("huge", 10**12)]
    )
    replicated = HotKeys.from_sizes(sizes, ["key"], "n").replicate(sizes, ["key"])
    assert dict(to_sorted_rows(replicated.groupBy("key").count())) == {
        "calm": 1,
        "warm": 8,
        "huge": 32,
    }


def test_small_max_rows_skips_hot_key_detection(skewed):
    assert not HotKeys.of(skewed, ["key"], max_rows=25)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("k1", "c"),
        ("absent", "d"),
        (None, "e"),
    ]
    lookup = create_df(spark, "key string, name string", lookup_rows)
    assert_same_rows(
        salted_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_compacted_duplicates_are_distributed_across_salts(spark, tiny_thresholds):
    df = create_df(
        spark, "key string, value int", [("hot", 1)] * 190 + [("calm", None)]
    )
    salted = HotKeys.of(df, ["key"]).scatter(compact_duplicates(df), ["key"])
    restored = expand_duplicates(salted)
    assert_same_rows(restored.drop("_salt"), df)
    assert (
        max(n for _, n in to_sorted_rows(restored.groupBy("_salt").count())) < 190 / 3
    )


def test_detects_heavy_item_in_few_large_baskets(spark, tiny_thresholds):
    rows = [
        (n, item) for n in range(1, 4) for item in (0, *range(100 * n, 100 * n + 15))
    ]
    basket_items = create_df(spark, "basket int, item int", rows)
    hot_items = HotKeys.of(basket_items, ["item"])
    heavy_items = find_heavy_items(
        basket_items, Groups.of(basket_items, ["basket"]), hot_items
    )
    assert not hot_items
    assert to_sorted_rows(basket_items.filter(heavy_items.holds(["item"]))) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_batch_deduplication_keeps_each_distinct_row_once_per_batch(spark):
    df = spark.range(30_000, numPartitions=1).select(
        F.least("id", F.lit(9)).alias("key")
    )
    key_counts = Counter(
        key for (key,) in to_sorted_rows(deduplicate_within_batches(df))
    )
    assert key_counts == dict.fromkeys(range(9), 1) | {9: 3}


def test_tiled_join_emits_each_pair_once_and_splits_large_groups(skewed):
    left, right = (suffix_pair_columns(skewed, side, ["key"]) for side in "ab")
    pairs = Groups.of(skewed, ["key"]).join(
        left, right, F.col("value_a") < F.col("value_b")
    )
    actual = to_sorted_rows(pairs.withColumn("task", F.spark_partition_id()))

    expected = [
        (k, a, b)
        for (k, a), (other_key, b) in combinations(SKEWED_ROWS, 2)
        if k == other_key and k
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


def test_top_k_overall_and_per_group(spark):
    df = create_df(
        spark, "g string, n int", [("a", 1), ("a", 3), ("a", 2), (None, 5), (None, 4)]
    )
    assert to_sorted_rows(top_k(df, [F.desc("n")], 2)) == [(1, None, 5), (2, None, 4)]
    assert to_sorted_rows(top_k(df, [F.desc("n")], 1, per=["g"])) == [
        ("a", 1, 3),
        (None, 1, 5),
    ]


def test_global_rank_and_running_total_continue_across_partitions(skewed):
    ranked = add_global_rank(skewed, [F.desc("value")], accumulate="value").drop("key")
    values = range(299, -1, -1)
    assert sorted(to_sorted_rows(ranked)) == list(
        zip(range(1, 301), accumulate(values), values)
    )


def test_adjacent_states_are_linked_across_hot_key_time_slices(spark, tiny_thresholds):
    rng, start = Random(0), datetime(2024, 3, 1)
    histories = {
        key: [
            start + timedelta(seconds=s) for s in sorted(rng.sample(range(2_000), size))
        ]
        for key, size in (("hot", 60), ("calm", 5), ("lone", 1))
    }
    rows = [
        (key, ts, n)
        for key, timestamps in histories.items()
        for ts in timestamps
        for n in (1, 7, 7, 3)
    ]
    readings = create_df(spark, "key string, ts timestamp_ntz, n int", rows)

    linked = with_adjacent_states(readings, "key", "n", HotKeys.of(readings, ["key"]))
    values = linked.select(F.explode(F.array("previous.n", "n", "next.n")))
    assert set(to_sorted_rows(values)) == {(7,), (None,)}
    actual = to_sorted_rows(
        linked.select("key", "previous.ts", "ts", "next.ts", "slice")
    )
    assert Counter(row[:4] for row in actual) == Counter(
        (key, *timestamps)
        for key, history in histories.items()
        for timestamps in zip([None, *history], history, [*history[1:], None])
    )
    assert len({row[4] for row in actual if row[0] == "hot"}) > 20


def test_salting_supports_map_columns_and_dotted_column_names(spark, tiny_thresholds):
    df = spark.range(500).selectExpr(
        "0 AS key", "map('n', id) AS tags", "'x' AS `meta.url`"
    )
    salted = HotKeys.of(df, ["key"]).scatter(df, ["key"])
    assert salted.select("_salt").distinct().count() > 8
