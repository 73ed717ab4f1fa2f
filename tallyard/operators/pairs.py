"""Exact co-occurrence counts for item pairs across baskets.

Pair generation is quadratic in basket size. Unless the measured workload is small, four
optimizations reduce that cost without changing any count:

* Items whose support is below the minimum count are pruned first.
* Identical baskets are deduplicated before pairing (:mod:`tallyard.operators.copies`).
* Very large baskets are probed by lookup instead of exploded (:mod:`tallyard.operators.held_items`).
* The remaining rows are paired in tiles of bounded size (:mod:`tallyard.operators.tiles`).

When only counts are needed, pairs are shuffled as arrays (:mod:`tallyard.operators.stripes`).
"""

from collections.abc import Sequence
from functools import cached_property
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.copies import deduplicate_baskets
from tallyard.operators.held_items import (
    HeldBackMembers,
    find_held_occurrences,
    mark_held_items,
)
from tallyard.operators.ranking import top_k
from tallyard.operators.skew import HotKeys, salted_join
from tallyard.operators.stripes import aggregate_pairs
from tallyard.operators.tiles import Groups, suffix_pair_columns, count_possible_pairs
from tallyard.settings import get_task_slots
from tallyard.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_as_parquet,
)

PAIR_COLUMNS = ("item_a", "item_b")

# Pruning rare items rewrites all baskets, so only prune if less than this fraction of rows remains.
PRUNING_THRESHOLD = 0.9

# Minimum ratio of max to mean support for top-k pruning, which only helps with skewed supports.
MIN_RATIO_TO_MEAN = 4

# Banding shuffles each member three times and generates about a third of the pairs within three
# adjacent bands. It is worthwhile while those pairs are fewer than this multiple of all pairs.
MAX_BAND_PAIRS = 1.5


def pair_order() -> list[Column]:
    """Return the sort order for pairs: count descending, with ties broken by item."""
    return [F.desc("n"), F.asc("item_a"), F.asc("item_b")]


def symmetrize_pairs(pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Emit each pair in both directions, with the items in ``first_col`` and ``second_col``."""
    forward = F.struct(
        F.col("item_a").alias(first_col), F.col("item_b").alias(second_col)
    )
    backward = F.struct(
        F.col("item_b").alias(first_col), F.col("item_a").alias(second_col)
    )
    other_cols = [name for name in pairs.columns if name not in PAIR_COLUMNS]
    return pairs.select(F.inline(F.array(forward, backward)), *other_cols)


class Baskets:
    """Baskets of items, materialized once as ``basket`` and ``item`` rows.

    Rows must be distinct and non-null in these columns. ``scope`` columns, such as a year, split
    the data into independent subsets. An optional ``n_copies`` column gives each basket's weight.
    Any other column is a membership attribute, which :meth:`occurrences` passes through as
    ``<name>_a`` and ``<name>_b``.
    """

    def __init__(self, members: DataFrame, scope: Sequence[str] = ()):
        self.members = materialize_as_parquet(members)
        self.scope = list(scope)
        self.basket_key = [*scope, "basket"]
        self.item_key = [*scope, "item"]
        self.pair_key = [*scope, *PAIR_COLUMNS]
        self.weight = F.col("n_copies") if "n_copies" in members.columns else F.lit(1)

    @cached_property
    def groups(self) -> Groups:
        return Groups.of(self.members, self.basket_key)

    @property
    def n_baskets(self) -> int:
        """The number of stored baskets."""
        return self.groups.n_groups

    @cached_property
    def hot_items(self) -> HotKeys:
        return HotKeys.of(self.members, self.item_key, self.n_baskets)

    def supports(self, min_support: int = 1) -> DataFrame:
        """Return each item's ``support`` (basket count), filtered by ``min_support``."""
        supports = self.members.groupBy(*self.item_key).agg(
            F.sum(self.weight).alias("support")
        )
        return supports.filter(F.col("support") >= min_support)

    def restricted_to(self, items: DataFrame) -> "Baskets":
        """Return the baskets filtered to the given items."""
        item_keys = items.select(*self.item_key)
        return Baskets(
            self.hot_items.join(self.members, item_keys, self.item_key, "semi"),
            self.scope,
        )

    def condensed(self, always: bool = False) -> "Baskets":
        """Deduplicate baskets, weighting them by ``n_copies``, if the pairs saved justify the cost.

        Set ``always`` to accept any saving, for workloads that grow faster than the pair count.
        """
        cost = 0 if always else self.groups.n_rows * self.groups.settings.pairs_per_row
        if self.groups.n_pairs <= cost or (self._is_light and not always):
            return self
        deduplicated, metrics = materialize_with_metrics(
            deduplicate_baskets(self.members, self.scope, self.weight),
            spared=F.sum(
                (F.col("n_baskets") - 1) * count_possible_pairs(F.col("n_items"))
            ),
        )
        if metrics["spared"] <= cost:
            return self
        members = self.members.drop("n_copies")
        weights = deduplicated.select(*self.basket_key, "n_copies")
        return Baskets(
            self.groups.hot.join(members, weights, self.basket_key), self.scope
        )

    def occurrences(
        self,
        min_count: int = 2,
        where: Column | None = None,
        band: Column | None = None,
    ) -> DataFrame:
        """Return one row per basket and pair ``item_a < item_b`` that satisfies ``where``.

        The result is complete for pairs with at least ``min_count`` occurrences. Rows for rarer
        pairs may be missing, so callers must aggregate and then filter by ``min_count``.

        ``band`` assigns each member an integer, such as a period, that must differ by at most one
        for any pair satisfying ``where``. This lets the join skip members in non-adjacent bands.
        """
        where = F.lit(True) if where is None else where
        if self._is_light:
            return _generate_pairs(self.members, self.groups).filter(where)
        if min_count < 2:
            return _generate_pairs(self.members, self.groups, band).filter(where)
        return self.restricted_to(self.supports(min_count))._shared_occurrences(
            where, band
        )

    def pair_counts(self, min_count: int = 2) -> DataFrame:
        """Return ``item_a``, ``item_b`` and ``n`` for pairs in at least ``min_count`` baskets."""
        if min_count < 2 or self._is_light:
            return self.condensed()._expanded_counts().filter(F.col("n") >= min_count)
        return self._pruned(self.supports(min_count))._counts(min_count)

    def top_pairs(self, k: int, min_count: int = 2) -> DataFrame:
        """Return the ``k`` most frequent pairs per scope, with their ``rank``."""
        if min_count < 2 or self._is_light:
            return top_k(self.pair_counts(min_count), pair_order(), k, self.scope)
        supports = self.supports(min_count)
        n_rows, skew_ratio = supports.agg(
            F.sum("support"), F.max("support") / F.avg("support")
        ).first()
        if (skew_ratio or 0) >= MIN_RATIO_TO_MEAN:
            pruned = self._pruned(materialize(self._contenders(k, min_count)))
        else:
            pruned = self._pruned(supports, n_rows or 0)
        return top_k(pruned._counts(min_count), pair_order(), k, self.scope)

    @property
    def _is_light(self) -> bool:
        """Whether all pairs fit in one wave of tasks, making pruning not worth an extra pass."""
        budget = self.groups.settings.pairs_per_task * get_task_slots(
            self.members.sparkSession
        )
        return self.groups.n_pairs <= budget

    def _contenders(self, k: int, min_count: int) -> DataFrame:
        """Return the candidate items for the top ``k`` pairs.

        Pairs of the most frequent items are counted first. Their ``k``-th count is a lower bound
        for the final top ``k``, and a pair's count cannot exceed the support of either item.
        """
        supports = materialize(self.supports(min_count))
        n_top_items = 3 * isqrt(2 * k)
        top_items = top_k(
            supports, [F.desc("support"), "item"], n_top_items, self.scope
        )
        top_item_pairs = self.restricted_to(top_items)._counts(min_count)
        initial_top_k = top_k(top_item_pairs, pair_order(), k, self.scope)
        lower_bounds = initial_top_k.filter(F.col("rank") == k).select(
            *self.scope, F.col("n").alias("floor")
        )
        if self.scope:
            supports = salted_join(
                supports, lower_bounds, self.scope, "left", self.groups.n_rows
            )
        else:
            supports = supports.withColumn("floor", lower_bounds.scalar())
        return supports.filter(
            F.col("support") >= F.coalesce("floor", F.lit(min_count))
        )

    def _expanded_counts(self) -> DataFrame:
        pair_count = F.sum(self.weight).alias("n")
        return aggregate_pairs(self.members, self.groups, self.hot_items, pair_count)

    def _pruned(self, supports: DataFrame, n_rows: int | None = None) -> "Baskets":
        """Filter the baskets to the items in ``supports``, unless that removes too few rows."""
        if n_rows is None:
            n_rows = supports.agg(F.sum("support")).first()[0] or 0
        should_prune = n_rows < PRUNING_THRESHOLD * self.groups.n_rows
        return self.restricted_to(supports) if should_prune else self

    def _counts(self, min_count: int) -> DataFrame:
        return self.condensed()._shared_counts().filter(F.col("n") >= min_count)

    def _hold_back(self) -> HeldBackMembers | None:
        """Hold back items of large baskets from pairing, or return None if that saves too little.

        The pair count must drop by more than half. Baskets with duplicates are never held back,
        because all of their pairs occur more than once.
        """
        if self._is_light or not self.groups.n_large:
            return None
        marked = materialize(
            mark_held_items(
                self.members, self.groups, self.hot_items, may_hold=self.weight == 1
            )
        )
        listed = marked.filter(~F.col("held")).drop("held")
        listed_groups = Groups.of(listed, self.basket_key)
        if 2 * listed_groups.n_pairs >= self.groups.n_pairs:
            return None
        return HeldBackMembers(marked, listed, listed_groups)

    def _shared_occurrences(self, where: Column, band: Column | None) -> DataFrame:
        """Return all occurrences of pairs that satisfy ``where`` in at least two baskets."""
        held_back = self._hold_back()
        if held_back is None:
            return _generate_pairs(self.members, self.groups, band).filter(where)
        direct_pairs = _generate_pairs(
            held_back.listed, held_back.listed_groups, band
        ).filter(where)
        candidates = direct_pairs.dropna(subset=["holder_a", "holder_b"]).select(
            *self.pair_key
        )
        candidates, n_candidates = materialize_with_count(candidates.distinct())
        held_pairs = find_held_occurrences(
            candidates, held_back.marked, self.scope, n_candidates
        )
        return direct_pairs.drop("holder_a", "holder_b").unionByName(
            _deduplicate_weight_column(held_pairs).filter(where)
        )

    def _shared_counts(self) -> DataFrame:
        """Return exact counts for all pairs in at least two baskets, and possibly some others.

        A pair is held back in at most one basket: the smaller of its items' holder baskets. If both
        items have the same holder, the pair is known to occur there and needs no lookup.
        """
        held_back = self._hold_back()
        if held_back is None:
            return self._expanded_counts()
        counts = aggregate_pairs(
            held_back.listed,
            held_back.listed_groups,
            self.hot_items,
            F.sum(self.weight).alias("n"),
            F.bool_or(F.col("holder_a") == F.col("holder_b")).alias("same_holder"),
        )
        is_held = same_holder = F.col("same_holder")
        if self.groups.n_large > 1:
            may_be_shared = (F.col("n") > 1) | same_holder.isNotNull()
            counts, n_pairs = materialize_with_count(counts.filter(may_be_shared))
            unresolved_pairs = counts.filter(~same_holder)
            held_pairs = find_held_occurrences(
                unresolved_pairs, held_back.marked, self.scope, n_pairs
            )
            counts = counts.join(
                held_pairs.select(*self.pair_key, "basket"), self.pair_key, "left"
            )
            is_held = same_holder | F.col("basket").isNotNull()
        pair_count = F.col("n") + F.when(is_held, 1).otherwise(0)
        return counts.select(*self.pair_key, pair_count.alias("n"))


def _generate_pairs(
    members: DataFrame, groups: Groups, band: Column | None = None
) -> DataFrame:
    """Generate the pairs in each group, limited to adjacent bands if that is clearly cheaper."""
    left = right = members
    if band is not None:
        replicated = members.withColumn(
            "_band", F.explode(F.sequence(band - 1, band + 1))
        )
        band_groups = Groups.of(replicated, [*groups.keys, "_band"])
        if band_groups.n_pairs < MAX_BAND_PAIRS * groups.n_pairs:
            left = members.withColumn("_band", band)
            right = replicated
            groups = band_groups
    left = suffix_pair_columns(left, "a", groups.keys)
    right = suffix_pair_columns(right, "b", groups.keys)
    pairs = groups.join(left, right, F.col("item_a") < F.col("item_b"))
    return _deduplicate_weight_column(pairs.drop("_band"))


def _deduplicate_weight_column(pairs: DataFrame) -> DataFrame:
    """Collapse the identical ``n_copies_a`` and ``n_copies_b``, if present, into ``n_copies``."""
    return pairs.withColumnRenamed("n_copies_a", "n_copies").drop("n_copies_b")
