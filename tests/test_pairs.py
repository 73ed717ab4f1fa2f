"""Test pair counts, frequent itemsets and basket similarity against brute-force results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyard.analytics.baskets import count_id_character_pairs, build_product_baskets
from tallyard.operators.held_items import mark_held_items
from tallyard.operators.itemsets import mine_frequent_itemsets
from tallyard.operators.pairs import Baskets
from tallyard.operators.similarity import find_similar_baskets
from tallyard.session import session_options
from tests.building import TINY_THRESHOLDS, create_df
from tests.comparing import to_sorted_rows

PURCHASES = {"U1": "P1 P3 P2", "U2": "P1 P2 P2", "U3": "P4 P1 P3", "U4": "P9"}


def generate_small_baskets(rng: Random) -> list[set[int]]:
    """Generate baskets of up to five items. Half of the baskets contain item 0."""
    return [
        {*rng.sample(range(1, 60), rng.randint(1, 4)), n % 2 * n} for n in range(70)
    ]


BASKET_SCENARIOS = {
    "one giant": [set(range(70)), *generate_small_baskets(Random(1))],
    "overlapping giants": [
        *(
            set(range(*span))
            for span in [(70,), (60, 85), (0, 90, 9), (55, 65), (5, 15)]
        ),
        *generate_small_baskets(Random(2)),
    ],
    "equal giants": [set(range(20))] * 3 + generate_small_baskets(Random(3)),
    "copies among giants": [
        *[set(range(5, 20))] * 9,
        *[set(range(60, 68))] * 2,
        *(set(range(*span)) for span in [(70,), (15, 95, 2)]),
        *generate_small_baskets(Random(6)),
    ],
}


def stored(spark, baskets: list[set[int]]) -> Baskets:
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return Baskets(create_df(spark, "basket int, item int", rows))


def count_frequent_itemsets(
    baskets: list[set[int]], size: int, min_count: int
) -> dict[tuple, int]:
    counts = Counter(
        items for basket in baskets for items in combinations(sorted(basket), size)
    )
    return {items: n for items, n in counts.items() if n >= min_count}


def collect_pair_counts(pairs) -> dict[tuple, int]:
    rows = to_sorted_rows(pairs)
    counts = {row[:-1]: row[-1] for row in rows}
    assert len(counts) == len(rows)
    return counts


@pytest.fixture
def purchases(spark):
    rows = [
        (user, product)
        for user, products in PURCHASES.items()
        for product in products.split()
    ]
    return create_df(
        spark, "user_id string, product_id string", [*rows, (None, "P1"), ("", "P2")]
    )


def test_product_pair_counts_match_hand_computed_values(purchases):
    baskets = build_product_baskets(purchases)
    frequent_pairs = {("P1", "P2"): 2, ("P1", "P3"): 2}
    infrequent_pairs = {("P1", "P4"): 1, ("P2", "P3"): 1, ("P3", "P4"): 1}
    assert collect_pair_counts(baskets.pair_counts()) == frequent_pairs
    assert (
        collect_pair_counts(baskets.pair_counts(min_count=1))
        == frequent_pairs | infrequent_pairs
    )


def test_character_pair_counts_match_hand_computed_values(spark, purchases):
    assert collect_pair_counts(count_id_character_pairs(purchases)) == {
        ("1", "P"): 3,
        ("2", "P"): 2,
        ("3", "P"): 2,
    }
    repeated_chars_df = create_df(
        spark, purchases.schema.toDDL(), [("U", "X77"), ("U", "😀😀"), ("U", "Y")]
    )
    expected = {("7", "X"): 2, ("7", "7"): 1, ("😀", "😀"): 1}
    assert (
        collect_pair_counts(count_id_character_pairs(repeated_chars_df, min_count=1))
        == expected
    )


@pytest.mark.parametrize("shape", BASKET_SCENARIOS)
def test_pair_counts_with_oversized_baskets(spark, tiny_thresholds, shape):
    assert collect_pair_counts(
        stored(spark, BASKET_SCENARIOS[shape]).pair_counts()
    ) == count_frequent_itemsets(BASKET_SCENARIOS[shape], 2, 2)


def test_pair_counts_are_exact_per_scope_for_random_baskets(spark, tiny_thresholds):
    rng = Random(7)

    def generate_baskets() -> list[set[int]]:
        sizes = rng.choices([1, 2, 3, 5, 8, 12, 50], k=rng.randint(1, 12))
        baskets = [set(rng.sample(range(120), size)) for size in sizes]
        return baskets + [set(rng.sample(range(120), 9))] * rng.choice([0, 2, 30])

    cases = [generate_baskets() for _ in range(40)]
    rows = [
        (case_id, basket_id, item)
        for case_id, baskets in enumerate(cases)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    actual = Baskets(
        create_df(spark, "shape int, basket int, item int", rows), ["shape"]
    ).pair_counts()
    assert collect_pair_counts(actual) == {
        (case_id, *pair): n
        for case_id, baskets in enumerate(cases)
        for pair, n in count_frequent_itemsets(baskets, 2, 2).items()
    }


def test_oversized_basket_is_excluded_from_pair_expansion(spark, tiny_thresholds):
    baskets = stored(spark, BASKET_SCENARIOS["one giant"])
    marked = mark_held_items(baskets.members, baskets.groups, baskets.hot_items)
    oversized_and_held_flags = to_sorted_rows(
        marked.select(F.col("basket") == 0, "held")
    )
    assert set(oversized_and_held_flags) == {(True, True), (False, False)}


def test_identical_baskets_are_deduplicated_with_counts(spark, tiny_thresholds):
    baskets = [set(range(10))] * 30 + [set(range(1, 11))] + [set(range(9))] * 2
    basket_items = stored(spark, baskets).condensed().members
    assert set(to_sorted_rows(basket_items.select("basket", "n_copies"))) == {
        (0, 30),
        (30, 1),
        (31, 2),
    }


def test_occurrences_can_be_filtered_on_extra_columns(spark, tiny_thresholds):
    baskets = BASKET_SCENARIOS["overlapping giants"]
    rows = [
        (n, item, (n + item) % 3) for n, basket in enumerate(baskets) for item in basket
    ]
    marked_baskets = Baskets(create_df(spark, "basket int, item int, mark int", rows))
    filtered_pairs = marked_baskets.occurrences(where=F.col("mark_a") < F.col("mark_b"))
    actual = Counter(to_sorted_rows(filtered_pairs.select("item_a", "item_b")))

    expected = Counter(
        (a, b)
        for n, basket in enumerate(baskets)
        for a, b in combinations(sorted(basket), 2)
        if (n + a) % 3 < (n + b) % 3
    )
    assert actual <= expected
    assert all(actual[pair] == n for pair, n in expected.items() if n > 1)


def test_top_pairs_after_pruning_break_ties_by_item(spark, tiny_thresholds):
    baskets = BASKET_SCENARIOS["overlapping giants"]
    ranked = sorted(
        count_frequent_itemsets(baskets, 2, 2).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )
    expected = [(rank, *pair, n) for rank, (pair, n) in enumerate(ranked[:12], 1)]
    assert sorted(to_sorted_rows(stored(spark, baskets).top_pairs(12))) == expected


@pytest.mark.parametrize(("n_copies", "options"), [(2, {}), (40, TINY_THRESHOLDS)])
def test_frequent_itemsets_respect_max_size(spark, n_copies, options):
    baskets = [set(range(9))] * n_copies + generate_small_baskets(Random(4))
    with session_options(spark, options):
        actual = to_sorted_rows(
            mine_frequent_itemsets(stored(spark, baskets), min_count=2, max_size=4)
        )
    expected = (
        count_frequent_itemsets(baskets, 2, 2)
        | count_frequent_itemsets(baskets, 3, 2)
        | count_frequent_itemsets(baskets, 4, 2)
    )
    assert sorted((tuple(items), n) for items, n in actual) == sorted(expected.items())


@pytest.mark.parametrize(("threshold", "min_shared"), [(0.5, 3), (0.25, 1)])
def test_similar_baskets_match_brute_force(
    spark, tiny_thresholds, threshold, min_shared
):
    rng = Random(5)
    templates = [rng.sample(range(1, 80), size) for size in (4, 8, 15, 40)]
    baskets = [
        {0, *(i for i in rng.choice(templates) if rng.random() < 0.7)}
        for _ in range(60)
    ]
    expected = [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(enumerate(baskets), 2)
        if len(left & right) >= max(min_shared, threshold * len(left | right))
    ]
    similar_pairs = find_similar_baskets(stored(spark, baskets), threshold, min_shared)
    assert sorted(to_sorted_rows(similar_pairs.drop("similarity"))) == expected


def test_similar_baskets_include_matches_for_every_duplicate(spark, tiny_thresholds):
    baskets = (
        [set(range(6))] * 40 + [set(range(1, 8))] * 9 + [set(range(5))] + [{1, 2}] * 5
    )
    baskets += [set(range(20, 26))] * 2 + [set(range(30, 36))]
    Random(0).shuffle(baskets)
    expected = [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(enumerate(baskets), 2)
        if len(left & right) >= max(3, 0.5 * len(left | right))
    ]
    similar_pairs = find_similar_baskets(stored(spark, baskets), 0.5, min_shared=3)
    assert sorted(to_sorted_rows(similar_pairs.drop("similarity"))) == expected


@pytest.mark.parametrize("shape", ["overlapping giants", "equal giants"])
def test_band_join_keeps_all_frequent_pairs_within_range(spark, tiny_thresholds, shape):
    rng = Random(0)
    times_by_basket = [
        {item: rng.randrange(200) for item in sorted(basket)}
        for basket in BASKET_SCENARIOS[shape]
    ]
    expected = Counter(
        (a, b)
        for times in times_by_basket
        for a, b in combinations(times, 2)
        if abs(times[a] - times[b]) <= 20
    )
    rows = [
        (basket_id, *entry)
        for basket_id, times in enumerate(times_by_basket)
        for entry in times.items()
    ]
    pairs_in_range = Baskets(
        create_df(spark, "basket int, item int, t int", rows)
    ).occurrences(where=F.expr("abs(t_a - t_b) <= 20"), band=F.expr("t DIV 20"))
    counts = pairs_in_range.groupBy("item_a", "item_b").count().filter("count > 1")
    frequent_pairs = sorted((*pair, n) for pair, n in expected.items() if n > 1)
    assert frequent_pairs and sorted(to_sorted_rows(counts)) == frequent_pairs


def test_band_join_skips_non_adjacent_bands(spark, tiny_thresholds):
    pairs = stored(spark, [set(range(50))]).occurrences(min_count=1, band=F.col("item"))
    assert sorted(to_sorted_rows(pairs.select("item_a", "item_b"))) == [
        (n, n + 1) for n in range(49)
    ]
