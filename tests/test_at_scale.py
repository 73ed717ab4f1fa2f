"""Test that the jobs are cluster-ready: physical plans and recovery from executor loss."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyard.analytics.baskets import build_product_baskets
from tallyard.analytics.words import word_counts
from tallyard.plans import criticality, pairs, stations, words
from tallyard.session import session_options
from tallyard.settings import Settings
from tallyard.sources.tables import read_table, read_text_table
from tallyard.workspace import materialize, get_app_checkpoint_dir
from tests.building import create_df
from tests.comparing import assert_same_rows, to_sorted_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister all shuffle output and drop cached blocks, as if their executors were lost."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    for rdd in jsc.getPersistentRDDs().values():
        jsc.sc().env().blockManager().master().removeRdd(rdd.id(), True)


@contextmanager
def losing_state_after_every_checkpoint(spark: SparkSession) -> Iterator[None]:
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
        yield


def test_criticality_report_uses_column_pruning_and_partial_aggregation(
    spark, small_tables
):
    plan = get_executed_plan(criticality.criticality_report(spark, small_tables))
    assert (
        "ReadSchema: struct<station:bigint,free_slots:string,ts:timestamp_ntz>" in plan
    )
    assert "station_name" not in plan
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    [
        words.document_common_words,
        words.word_prefix_completions,
        pairs.user_recommendations,
        criticality.criticality_report,
        criticality.district_criticality_totals,
        stations.station_full_episodes,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, small_tables, query
):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, small_tables))
    for forbidden_node in (
        "Python",
        "Pandas",
        "Cartesian",
        "Broadcast",
        "Exchange SinglePartition",
    ):
        assert forbidden_node not in plan.partition("Subquery")[0]


def test_window_group_limit_is_applied_before_shuffle(spark, small_tables):
    plan = get_executed_plan(words.language_top_words(spark, small_tables))
    assert "100, Partial" in plan


def test_pair_counts_do_not_shuffle_pairs(spark, small_tables):
    plan = get_executed_plan(
        build_product_baskets(read_table(spark, small_tables, "reviews")).pair_counts()
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert [re.sub(r"#\d+", "", keys) for keys in shuffle_keys] == ["item_a", "basket"]


def test_percent_of_max_filter_reuses_exchange(spark):
    counts_df = word_counts(
        create_df(spark, "line string", [("a a b",)]), percent_of_max=60
    )
    assert counts_df.collect() == [("a", 2)]
    assert "ReusedExchange" in get_executed_plan(counts_df)


def test_text_is_repartitioned_only_with_too_few_files(spark, tmp_path):
    lines_df = create_df(spark, "line string", [(f"line {n}",) for n in range(500)])
    parallelism = spark.sparkContext.defaultParallelism
    for name, n_files in (("one", 1), ("many", parallelism)):
        lines_df.repartition(n_files).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert "Exchange" not in get_executed_plan(
        read_text_table(spark, str(tmp_path), "many", "line")
    )
    assert (
        read_text_table(spark, str(tmp_path), "one", "line").rdd.getNumPartitions()
        == parallelism
    )


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(get_app_checkpoint_dir(spark).removeprefix("file:"))
    assert checkpoint_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    checkpointed_df = materialize(spark.range(3).groupBy("id").count())
    simulate_executor_loss(spark)
    assert set(checkpoint_dir.iterdir()) > entries_before
    assert to_sorted_rows(checkpointed_df) == [(0, 1), (1, 1), (2, 1)]


@pytest.mark.parametrize("query", [words.word_rank_table, pairs.product_pagerank])
def test_results_are_unchanged_after_executor_loss(spark, small_tables, query):
    expected = query(spark, small_tables).toArrow()
    with losing_state_after_every_checkpoint(spark):
        assert_same_rows(query(spark, small_tables), expected)


def test_settings_reject_non_positive_threshold(spark):
    with session_options(spark, {"spark.tallyard.tile_rows": "0"}):
        with pytest.raises(ValueError, match="tile_rows"):
            Settings.of(spark)
    assert Settings.of(spark) == Settings()
