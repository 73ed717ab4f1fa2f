"""Test that sketch- and sample-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyard.analytics.baskets import build_product_baskets
from tallyard.analytics.product_pairs import find_frequent_pairs
from tallyard.analytics.readings import occupancy_quantiles
from tallyard.analytics.text_files import estimate_vocabulary_sizes
from tallyard.analytics.timeslot_reports import estimate_criticality_from_sample
from tallyard.operators.heavy_hitters import find_heavy_hitters
from tallyard.session import session_options
from tests.building import READINGS_SCHEMA, create_df
from tests.comparing import to_sorted_rows

MONDAY = datetime(2024, 3, 4)


@pytest.mark.parametrize("arrange", [sorted, list], ids=["sorted", "mixed"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, arrange):
    rng = Random(0)
    values = [f"rare{n}" for n in range(30_000)]
    values += [f"often{n}" for n in (700, 840, 1_000, 1_001, 16_459) for _ in range(n)]
    rng.shuffle(values)
    words_df = create_df(
        spark, "word string", [(value,) for value in [*arrange(values), None]]
    )

    estimates = dict(
        to_sorted_rows(find_heavy_hitters(words_df, "word", share=0.02, error=0.002))
    )
    exact_counts = Counter(values)
    assert set(estimates) == {"often1000", "often1001", "often16459"}
    assert all(
        abs(estimate - exact_counts[word]) <= 100
        for word, estimate in estimates.items()
    )


def test_vocabulary_sizes_count_shared_words_once(spark):
    lines = [("a", f"w{n} w{n // 2}") for n in range(20_000)]
    lines += [("b", f"W{n}") for n in range(15_000, 30_000)] + [("blank", "12")]
    sizes_df = estimate_vocabulary_sizes(
        create_df(spark, "file_name string, line string", lines)
    )
    assert to_sorted_rows(sizes_df) == [
        ("a", 40_000, pytest.approx(20_000, rel=0.04)),
        ("b", 15_000, pytest.approx(15_000, rel=0.04)),
        ("blank", 0, 0),
        (None, 55_000, pytest.approx(30_000, rel=0.04)),
    ]


def test_occupancy_quantiles_are_within_rank_error(spark):
    rng = Random(0)
    valid_readings = [
        (n % 3 // 2, rng.randrange(500), rng.randrange(1, 99)) for n in range(20_000)
    ]
    valid_readings += [(2, 2**31 - 1, 2**31 - 1)]
    invalid_readings = [(0, 0, 0), (0, -1, 5), (0, "n/a", 5), (None, 1, 1), (3, 0, 0)]
    rows = [
        (station, str(used), str(free), MONDAY)
        for station, used, free in valid_readings + invalid_readings
    ]
    occupancies = defaultdict(list)
    for station, used, free in valid_readings:
        for group in (station, None):
            occupancies[group].append(used / (used + free))

    actual = to_sorted_rows(
        occupancy_quantiles(create_df(spark, READINGS_SCHEMA, rows))
    )
    assert {row[0]: row[1] for row in actual} == {
        group: len(occupancies[group]) for group in occupancies
    }
    for station, n, *quantiles in actual:
        sorted_values = sorted(occupancies[station])
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in sorted_values
            assert bisect_left(sorted_values, value) <= (probability + 0.005) * n + 1
            assert bisect_right(sorted_values, value) >= (probability - 0.005) * n - 1


def test_duplicate_readings_are_sampled_independently_and_deterministically(
    spark, tmp_path
):
    rows = [(1, "1", free, MONDAY) for free in "0555"] * 5_000
    rows += [(None, "1", "0", MONDAY + timedelta(hours=1)), (1, "1", "0", None)] * 500
    create_df(spark, READINGS_SCHEMA, rows).write.parquet(str(tmp_path / "readings"))

    def collect_estimates() -> list[tuple]:
        return to_sorted_rows(
            estimate_criticality_from_sample(
                spark.read.parquet(str(tmp_path / "readings"))
            )
        )

    ((day, hour, n_sampled, n_busy, criticality),) = first_result = collect_estimates()
    assert (day, hour, criticality) == ("Mon", "0", n_busy / n_sampled)
    assert n_sampled == pytest.approx(2_000, abs=sqrt(20_000))
    assert n_busy == pytest.approx(500, abs=sqrt(5_000))
    with session_options(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert collect_estimates() == first_result


def test_frequent_pairs_use_inclusive_min_support(spark):
    pair_counts = {"AB": 900, "CD": 6, "EF": 5, "GH": 2, "IJ": 1}
    rows = [(f"U{n}", f"own{n}") for n in range(6_000 - sum(pair_counts.values()))]
    for pair, n_users in pair_counts.items():
        rows += [(f"{pair}{n}", item) for n in range(n_users) for item in pair * 2]
    baskets = build_product_baskets(
        create_df(spark, "user_id string, product_id string", rows)
    )
    assert to_sorted_rows(find_frequent_pairs(baskets)) == [
        ("A", "B", 900),
        ("C", "D", 6),
    ]
    assert find_frequent_pairs(baskets, one_in=10**6).count() == 4
