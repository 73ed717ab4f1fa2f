"""Aggregation of item pairs in baskets without shuffling one row per pair.

A *stripe* is an item with an array of the greater items in its basket (Lin and Dyer,
"Data-intensive text processing with MapReduce", 2010). Stripes are partitioned by item, so all
occurrences of a pair reach one task as arrays, and the task outputs only the pairs the caller keeps.

Stripes of an item with very many co-occurring items would overload a task. They are instead
exploded and partially aggregated map-side, then shuffled by the full pair key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import HotKeys
from tallyard.operators.tiles import Groups
from tallyard.settings import get_shuffle_partitions, get_task_slots

# Each task aggregates its pairs in memory, so many small tasks are faster than a few large ones.
COUNTING_TASKS_PER_SLOT = 8


def aggregate_pairs(
    members: DataFrame, baskets: Groups, hot_items: HotKeys, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` per scope and pair ``item_a < item_b`` over baskets containing both.

    The expressions can reference a basket's ``n_copies``, and any other column as ``<name>_a`` and
    ``<name>_b``.
    """
    constant_cols = [name for name in members.columns if name == "n_copies"]
    value_cols = [
        name
        for name in members.columns
        if name not in (*baskets.keys, *constant_cols, "item")
    ]
    stripe_key = [*baskets.keys[:-1], "item_a"]

    # Arrays of plain items are much smaller than arrays of structs.
    element = F.struct("item", *value_cols) if value_cols else F.col("item")

    def unpack_element(side: str) -> dict[str, Column]:
        if not value_cols:
            return {f"item_{side}": F.col(side)}
        return {f"{name}_{side}": F.col(side)[name] for name in ("item", *value_cols)}

    def aggregate_stripes(stripes: DataFrame) -> DataFrame:
        pairs = stripes.withColumn("b", F.explode("partners")).withColumns(
            unpack_element("b")
        )
        return pairs.groupBy(*stripe_key, "item_b").agg(*agg_exprs)

    stripes = (
        baskets.tiles(members, element, constant_cols)
        .select("*", F.posexplode("left").alias("place", "a"))
        .withColumns({"partners": _greater_partners(baskets), **unpack_element("a")})
    )
    heavy_items = find_heavy_items(members, baskets, hot_items)
    spark = members.sparkSession
    is_hot = heavy_items.holds(stripe_key)
    max_tasks = max(
        COUNTING_TASKS_PER_SLOT * get_task_slots(spark), get_shuffle_partitions(spark)
    )
    non_hot_pairs = aggregate_stripes(
        stripes.filter(~is_hot).repartition(baskets.n_tasks(max_tasks), *stripe_key)
    )
    return (
        non_hot_pairs.unionByName(aggregate_stripes(stripes.filter(is_hot)))
        if heavy_items
        else non_hot_pairs
    )


def find_heavy_items(
    members: DataFrame, baskets: Groups, hot_items: HotKeys
) -> HotKeys:
    """Find the items whose stripes are too numerous or too long for a single task.

    Each stripe counts as one row, plus one for every ``pairs_per_row`` items in its basket.
    """
    pairs_per_row = baskets.settings.pairs_per_row
    if baskets.largest <= pairs_per_row:
        return hot_items
    item_key = [*baskets.keys[:-1], "item"]
    with_sizes = baskets.hot.join(members, baskets.sizes, baskets.keys)
    loads = with_sizes.groupBy(*item_key).agg(
        F.sum(1 + F.col("_size") / pairs_per_row).alias("load")
    )
    return HotKeys.from_sizes(
        loads, item_key, "load", baskets.n_groups + baskets.n_rows // pairs_per_row
    )


def _greater_partners(baskets: Groups) -> Column:
    """Return the tile's elements greater than ``a``, which is at index ``place`` in ``left``."""
    same_block_partners = F.slice("left", F.col("place") + 2, F.size("left"))
    if not baskets.n_large:
        return same_block_partners
    return F.coalesce(
        F.filter("right", lambda partner: partner > F.col("a")), same_block_partners
    )
