"""Avoid exploding very large baskets into all of their item pairs.

Each item is *held back* from pair generation in the largest basket that contains it, its
``holder``, provided that basket is larger than a tile. Pairs are generated only from the remaining
(*listed*) memberships. A pair shared by two baskets is still generated from the smaller one, and is
then looked up in the holders of its items. As a result, the largest basket is never expanded, and
other large baskets are expanded only where they overlap.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import HotKeys, salted_join
from tallyard.operators.tiles import Groups, suffix_pair_columns


@dataclass(frozen=True)
class HeldBackMembers:
    """The output of :func:`mark_held_items`, plus the listed members and their basket groups."""

    marked: DataFrame
    listed: DataFrame
    listed_groups: Groups


def mark_held_items(
    members: DataFrame,
    baskets: Groups,
    hot_items: HotKeys,
    may_hold: Column | None = None,
) -> DataFrame:
    """Add the item's ``holder`` (null if it has none) and a ``held`` flag to each membership.

    If ``may_hold`` is given, only baskets that satisfy this predicate can be holders.
    """
    item_key = [*baskets.keys[:-1], "item"]
    eligible = members if may_hold is None else members.filter(may_hold)
    holders = (
        baskets.hot.join(eligible, baskets.large, baskets.keys)
        .groupBy(*item_key)
        .agg(F.max(F.struct("_size", "basket"))["basket"].alias("holder"))
    )
    marked = hot_items.join(members, holders, item_key, "left")
    return marked.withColumn("held", F.col("basket").eqNullSafe(F.col("holder")))


def find_held_occurrences(
    pairs: DataFrame, marked: DataFrame, scope: Sequence[str], n_pairs: int
) -> DataFrame:
    """Return the occurrences of the ``n_pairs`` distinct ``pairs`` where either item is ``held``.

    An item is held in at most one basket, so each pair needs at most one probe per side.
    """
    basket_key = [*scope, "basket"]
    members = marked.drop("holder")
    held = members.filter("held").drop("held")
    listed = members.filter(~F.col("held")).drop("held")
    pairs = pairs.select(*scope, "item_a", "item_b")

    def probe_holders(
        held_side: str, other_side: str, other_members: DataFrame
    ) -> DataFrame:
        holders = suffix_pair_columns(held, held_side, basket_key)
        probes = salted_join(
            pairs, holders, [*scope, f"item_{held_side}"], max_rows=n_pairs
        )
        return probes.join(
            suffix_pair_columns(other_members, other_side, basket_key),
            [*basket_key, f"item_{other_side}"],
        )

    return probe_holders("a", "b", members.drop("held")).unionByName(
        probe_holders("b", "a", listed)
    )
