"""Test that incremental tables apply each batch exactly once and lose no data when interrupted."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations
from random import Random

import pytest

from tallyard.filesystem import Location
from tallyard.incremental.pairs import ProductPairCounts
from tallyard.incremental.reviews import LatestReviews
from tallyard.incremental.stations import BusyIncidents, DailyOccupancy, TimeslotCounts
from tallyard.incremental.words import WordCounts
from tallyard.session import session_options
from tallyard.sinks.store import TableStore, Transaction, every_partition
from tallyard.workspace import get_app_checkpoint_dir
from tests.building import READINGS_SCHEMA, create_df
from tests.comparing import get_max_partition_rows, to_sorted_rows

SUNDAY = datetime(2024, 3, 3)
LOADED_READINGS_SCHEMA = f"{READINGS_SCHEMA}, load_date date"


def create_lines_df(spark, text: str):
    return create_df(spark, "line string", [(text,)])


def stop_before_commit(*arguments):
    raise InterruptedError


def test_batch_is_applied_exactly_once_after_interrupted_commit(
    spark, tmp_path, monkeypatch
):
    def open_table() -> WordCounts:
        return WordCounts(spark, str(tmp_path))

    open_table().apply(create_lines_df(spark, "old both both"), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "publish", stop_before_commit)
        open_table().apply(create_lines_df(spark, "both new"), "second")
    assert to_sorted_rows(open_table().read().drop("n_before")) == [
        ("both", 2),
        ("old", 1),
    ]

    assert open_table().apply(create_lines_df(spark, "both new"), "second")
    assert not open_table().apply(create_lines_df(spark, "both new"), "second")
    assert not open_table().apply(create_lines_df(spark, "old both both"), "first")
    assert to_sorted_rows(open_table().read()) == [
        ("both", 2, 3),
        ("new", 0, 1),
        ("old", 1, 1),
    ]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    slow_writer, fast_writer = (TableStore(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(FileExistsError), slow_writer.transaction("slow"):
        with fast_writer.transaction("fast"):
            pass
    assert slow_writer.snapshot().has_applied(
        "fast"
    ) and not slow_writer.snapshot().has_applied("slow")


def test_store_removes_only_its_own_superseded_versions(spark, tmp_path):
    def rewrite(store: TableStore, n: int) -> None:
        with store.transaction("counter", n) as transaction:
            df = create_df(spark, "n int, part int", [(n, 0)])
            transaction.rewrite("numbers", df, "part", every_partition)

    rewrite(TableStore(spark, str(tmp_path)), 1)
    reopened_store = TableStore(spark, str(tmp_path))
    for n in (2, 3, 4):
        rewrite(reopened_store, n)

    versions = sorted(
        version_dir.name.partition("-")[0]
        for version_dir in (tmp_path / "numbers").iterdir()
    )
    assert versions == ["version=1", "version=3", "version=4"]
    assert to_sorted_rows(reopened_store.snapshot().read("numbers")) == [(4, 0)]

    (tmp_path / "numbers" / "version=5-unfinished").mkdir()
    assert reopened_store.superseded_folders() == [
        str(*(tmp_path / "numbers").glob("version=1-*"))
    ]


def test_late_data_rewrites_only_affected_date_partitions(spark, tmp_path):
    saturday = SUNDAY - timedelta(days=1)
    load_date = date(2024, 3, 9)
    history = [
        (n, "1", "0", ts, SUNDAY.date()) for n in (1, 2) for ts in (saturday, SUNDAY)
    ]
    table = DailyOccupancy(spark, str(tmp_path))
    table.apply(create_df(spark, LOADED_READINGS_SCHEMA, history), "history")
    versions_before = table.store.snapshot().versions("days")

    table.apply(
        create_df(spark, LOADED_READINGS_SCHEMA, [(1, "1", "4", saturday, load_date)]),
        "late",
    )
    versions_after = table.store.snapshot().versions("days")
    assert [
        day for day in versions_after if versions_after[day] != versions_before[day]
    ] == ["2024-03-02"]
    assert to_sorted_rows(
        table.read().filter("reading_date = '2024-03-02'").drop("reading_date")
    ) == [
        (1, 2, 1, 0.5, load_date),
        (2, 1, 1, 1.0, SUNDAY.date()),
    ]


def test_timeslot_counts_report_criticality_transitions(spark, tmp_path):
    def create_readings_df(free_slots: dict[int, str]):
        rows = [
            (n, "1", free, SUNDAY)
            for n, values in free_slots.items()
            for free in values
        ]
        return create_df(spark, READINGS_SCHEMA, rows)

    table = TimeslotCounts(spark, str(tmp_path))
    table.apply(create_readings_df({1: "0", 2: "0", 3: "5", 5: "5"}), "history")
    table.apply(create_readings_df({2: "555555", 3: "0", 4: "0"}), "load")
    assert to_sorted_rows(
        table.read().select("station", "criticality_before", "change")
    ) == [
        (1, 1.0, "stayed"),
        (2, 1.0, "left"),
        (3, 0.0, "entered"),
        (4, None, "entered"),
    ]


def test_late_arriving_review_does_not_overwrite_newer_review(spark, tmp_path):
    schema = (
        "user_id string, product_id string, review_id bigint, review_time bigint, score int, "
        "summary string"
    )
    table = LatestReviews(spark, str(tmp_path))
    initial_rows = [("U", "A", 1, 50, None, "a"), ("U", "B", 2, 50, 1, "b")]
    table.apply(create_df(spark, schema, initial_rows), "1")
    late_rows = [("U", "A", 3, 10, 5, "older"), ("U", "A", 4, None, 5, "undated")]
    table.apply(
        create_df(spark, schema, [*late_rows, ("U", "B", 5, 50, 2, "same day")]), "2"
    )
    assert to_sorted_rows(table.read()) == [
        ("U", "A", 1, 50, None, "a", 3),
        ("U", "B", 5, 50, 2, "same day", 2),
    ]


def test_late_reading_merges_incidents_across_week_boundary(spark, tmp_path):
    def create_busy_readings_df(*hours: int):
        return create_df(
            spark,
            READINGS_SCHEMA,
            [(1, "9", "0", SUNDAY + timedelta(hours=h)) for h in hours],
        )

    table = BusyIncidents(spark, str(tmp_path))
    table.apply(create_busy_readings_df(-200, 23, 25), "first")
    assert table.read().count() == 3
    table.apply(create_busy_readings_df(24), "late")
    old_ts, start_ts, end_ts = (
        SUNDAY + timedelta(hours=hours) for hours in (-200, 23, 25)
    )
    assert to_sorted_rows(table.read()) == [
        (1, old_ts, old_ts, 1),
        (1, start_ts, end_ts, 3),
    ]


def test_small_batches_do_not_rewrite_review_history(spark, tmp_path):
    def create_reviews_df(start_id: int, end_id: int):
        exprs = ("STRING(id % 20000)", "'P'", "id", "id", "5", "md5(STRING(id))")
        column_names = (
            "user_id",
            "product_id",
            "review_id",
            "review_time",
            "score",
            "summary",
        )
        return spark.range(start_id, end_id).selectExpr(*exprs).toDF(*column_names)

    LatestReviews(spark, str(tmp_path)).apply(create_reviews_df(0, 20_000), "history")
    for start_id in range(20_000, 20_210, 30):
        table = LatestReviews(spark, str(tmp_path))
        table.apply(create_reviews_df(start_id, start_id + 30), str(start_id))

    all_versions_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "reviews")
    )
    assert all_versions_df.count() <= 20_000 + 2 * 210
    assert len(table.store.snapshot().versions("reviews")) < 8
    totals_df = table.read().selectExpr(
        "count(*)", "sum(n_reviews)", "count_if(review_id >= 20000)"
    )
    assert to_sorted_rows(totals_df) == [(20_000, 20_210, 210)]


def test_small_batches_do_not_rewrite_vocabulary(spark, tmp_path):
    vocabulary_df = spark.range(20_000).selectExpr("concat('w', id) AS line")
    WordCounts(spark, str(tmp_path)).apply(vocabulary_df, "history")
    for batch_id in range(7):
        table = WordCounts(spark, str(tmp_path))
        table.apply(create_lines_df(spark, "w1 w1 new"), str(batch_id))

    all_versions_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "counts")
    )
    assert all_versions_df.count() <= 20_000 + 2 * 14
    assert len(table.store.snapshot().versions("counts")) < 8
    assert to_sorted_rows(table.read().filter("n != n_before")) == [
        ("new", 6, 7),
        ("w1", 13, 15),
    ]

    table.apply(create_lines_df(spark, ""), "wordless")
    assert table.read().filter("n = n_before").count() == 20_001


def test_pairs_are_stored_only_for_products_with_multiple_users(spark, tmp_path):
    schema = "user_id string, product_id string"
    checkpoint_dir = Location(spark, get_app_checkpoint_dir(spark))
    table = ProductPairCounts(spark, str(tmp_path))
    checkpoints_before = set(checkpoint_dir.names())
    table.apply(
        create_df(spark, schema, [(f"U{n // 900}", f"P{n}") for n in range(9_000)]), "1"
    )
    assert table.store.snapshot().read("pairs").isEmpty()

    table.apply(create_df(spark, schema, [("new", "P1"), ("new", "P2")]), "2")
    assert table.store.snapshot().read("pairs").count() == 1
    assert to_sorted_rows(table.read()) == [("P1", "P2", 1, 2)]
    assert set(checkpoint_dir.names()) <= checkpoints_before


def test_pairs_are_merged_and_read_with_bounded_partition_size(spark, tmp_path):
    table = ProductPairCounts(spark, str(tmp_path))
    products = [f"P{n:03d}" for n in range(150)]
    with session_options(spark, {"spark.tallyard.rows_per_task": "1000"}):
        for users in ("ab", "cd"):
            rows = [(user, product) for user in users for product in products]
            table.apply(
                create_df(spark, "user_id string, product_id string", rows), users
            )
        counts_df = table.read()
    file_names_df = table.store.snapshot().read("pairs").selectExpr("input_file_name()")
    assert max(Counter(to_sorted_rows(file_names_df)).values()) <= 1_200
    assert get_max_partition_rows(counts_df) <= 1_200
    assert to_sorted_rows(counts_df) == [
        (*pair, 2, 4) for pair in combinations(products, 2)
    ]


def generate_random_batches(rng: Random) -> list[dict[str, list[int]]]:
    """Generate four batches for 20 shops with disjoint users and products.

    In each shop, some baskets gain many products in a single batch.
    """
    return [
        {
            f"{shop}-{user}": rng.sample(
                range(shop, shop + 40), rng.choice([1, 2, 3, 9, 15])
            )
            for shop in range(0, 800, 40)
            for user in rng.sample(range(5), 2)
        }
        for _ in range(4)
    ]


GROWING_BASKETS = {
    "by hand": [
        {"a": range(10), "b": range(8, 12), "small": (1, 2, 11)},
        {"b": range(5, 22), "small": (20, 2), "new": (1, 20, 21)},
        {"a": range(15, 35), "small": (30,)},
        {"new": (2, 30)},
    ],
    "at random": generate_random_batches(Random(0)),
}


@pytest.mark.parametrize("deliveries", GROWING_BASKETS.values(), ids=GROWING_BASKETS)
def test_pair_counts_stay_exact_when_largest_basket_changes(
    spark, tmp_path, tiny_thresholds, monkeypatch, deliveries
):
    monkeypatch.setattr("tallyard.sinks.layers.FOLD_FACTOR", 0)
    table, baskets, previous_counts = (
        ProductPairCounts(spark, str(tmp_path)),
        {},
        Counter(),
    )
    for batch_id, batch in enumerate(deliveries):
        rows = [
            (user, f"P{n:02d}") for user, products in batch.items() for n in products
        ]
        table.apply(
            create_df(spark, "user_id string, product_id string", rows), str(batch_id)
        )
        for user, product in rows:
            baskets.setdefault(user, set()).add(product)
        current_counts = Counter(
            pair
            for items in baskets.values()
            for pair in combinations(sorted(items), 2)
        )
        expected = [
            (*pair, previous_counts[pair], n)
            for pair, n in current_counts.items()
            if n > 1
        ]
        assert to_sorted_rows(table.read()) == sorted(expected)
        previous_counts = current_counts
