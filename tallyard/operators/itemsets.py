"""Frequent itemset mining beyond item pairs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.pairs import Baskets
from tallyard.operators.skew import HotKeys
from tallyard.workspace import materialize


def mine_frequent_itemsets(
    baskets: Baskets, min_count: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` items that occur in at least ``min_count`` baskets.

    Each row holds the ``items`` in ascending order and their support count ``n``.

    Itemsets are extended by prefix projection (Zaki, "Scalable algorithms for association mining",
    2000). The frequent extensions of a prefix form a smaller pair-counting problem, whose frequent
    pairs give the itemsets of the next size. All prefixes of one size are processed together, as
    the scopes of a single pair count. Unlike FP-growth, this stops at ``max_size``, so many
    duplicate baskets do not cause exponential work.
    """
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        baskets = baskets.condensed(always=size == 2)
        item_columns = baskets.pair_key
        occurrences = baskets.occurrences(min_count)
        counts = occurrences.groupBy(*item_columns).agg(
            F.sum(baskets.weight).alias("n")
        )
        frequent = counts.filter(F.col("n") >= min_count)
        if size < max_size:
            frequent = materialize(frequent)
            hot_keys = HotKeys.from_sizes(
                frequent, item_columns, "n", baskets.n_baskets
            )
            extensions = hot_keys.join(
                occurrences, frequent.select(*item_columns), item_columns, "semi"
            )
            prefix = f"prefix_{size - 1}"
            members = extensions.withColumnsRenamed(
                {"item_a": prefix, "item_b": "item"}
            )
            baskets = Baskets(members, scope=[*baskets.scope, prefix])
        itemsets_by_size.append(
            frequent.select(F.array(*item_columns).alias("items"), "n")
        )
    return reduce(DataFrame.unionByName, itemsets_by_size)
