"""Incrementally maintained baskets and product pair counts."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyard.analytics.baskets import to_basket_items
from tallyard.incremental.base import IncrementalTable
from tallyard.operators.held_items import find_held_occurrences, mark_held_items
from tallyard.operators.pairs import PAIR_COLUMNS
from tallyard.operators.skew import HotKeys, join_lookup
from tallyard.operators.tiles import Groups, suffix_pair_columns, count_possible_pairs
from tallyard.settings import size_partitions_for_rows, estimate_tasks_for_rows
from tallyard.sinks.layers import LAYER_COLUMN, append
from tallyard.sinks.store import Transaction
from tallyard.workspace import Scratch

# Basket membership states. A membership can only move forward through them.
LONE, HELD, LISTED = range(3)


class ProductPairCounts(IncrementalTable):
    """Counts of pairs shared by multiple users, as ``n`` and ``n_before`` (before the last batch).

    Each batch pairs only its new products with the rest of their baskets and writes only the deltas
    (:mod:`tallyard.sinks.layers`). Three tables are committed atomically: ``baskets``, ``pairs``
    and ``items``, which tracks whether a product has more than one user.

    A product with a single user is ``LONE`` and excluded from pairing. In very large baskets, items
    may be deferred as ``HELD`` (:mod:`tallyard.operators.held_items`) until a larger basket
    contains them. A pair is stored once both of its items are ``LISTED`` in the same basket, and
    from then on its ``n`` is exact.
    """

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            incoming = scratch.store(to_basket_items(batch_df).distinct())
            items = scratch.store(_get_incoming_items(transaction, incoming))
            affected = scratch.store(
                _get_affected_members(transaction, incoming, items, scratch)
            )
            single_user = affected.filter("is_lone AND is_new").withColumn(
                "state", F.lit(LONE)
            )
            shared = affected.filter("NOT is_lone")
            groups = Groups.of(shared, ["basket"])
            members = _with_deferred_flag(shared, groups, scratch)

            deltas, max_delta_rows = _compute_pair_deltas(
                transaction, members, groups, scratch
            )
            with size_partitions_for_rows(deltas.sparkSession, max_delta_rows):
                append(transaction, "pairs", deltas, _sum_pair_counts)
            with_state = members.withColumn(
                "state", F.when(F.col("held"), HELD).otherwise(LISTED)
            )
            changed = (
                with_state.filter("is_new OR state != old_state")
                .drop("held")
                .unionByName(single_user)
            )
            append(
                transaction,
                "baskets",
                changed.select("basket", "item", "state"),
                _get_latest_states,
            )
            append(
                transaction, "items", items.drop("lone_user"), _min_max_users_per_item
            )

    def read(self) -> DataFrame:
        snapshot = self.store.snapshot()
        latest_delta = F.when(
            F.col(LAYER_COLUMN) == snapshot.number, F.col("n_new")
        ).otherwise(0)
        grouped = _group_by_pair(snapshot.read("pairs"))
        totals = grouped.agg(
            F.sum(F.col("n") - latest_delta).alias("n_before"), F.sum("n").alias("n")
        )
        return totals.filter(F.col("n") > 1)


def _group_by_pair(layers: DataFrame) -> GroupedData:
    """Group stored rows by pair, repartitioning first to bound the task size.

    A pair has at most one row per layer, so map-side aggregation would only waste memory.
    """
    n_tasks = estimate_tasks_for_rows(layers.sparkSession, layers.count())
    return layers.repartition(n_tasks, *PAIR_COLUMNS).groupBy(*PAIR_COLUMNS)


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return _group_by_pair(pairs).agg(
        F.sum("n").alias("n"), F.sum("n_new").alias("n_new")
    )


def _get_latest_states(members: DataFrame) -> DataFrame:
    return members.groupBy("basket", "item").agg(F.max("state").alias("state"))


def _min_max_users_per_item(items: DataFrame) -> DataFrame:
    """Return the min and max user ID per item. They differ if the item has multiple users."""
    return items.groupBy("item").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def _get_incoming_items(transaction: Transaction, incoming: DataFrame) -> DataFrame:
    """Return the batch's items with their updated min and max user IDs.

    For an item that had exactly one user before this batch, ``lone_user`` is that user.
    """
    items = _min_max_users_per_item(
        incoming.select("item", "basket", "basket").toDF("item", "low", "high")
    )
    stored = (
        transaction.read("items") if transaction.has_table("items") else items.limit(0)
    )
    previous = _min_max_users_per_item(stored).toDF("item", "old_low", "old_high")
    return items.join(previous, "item", "left").select(
        "item",
        F.least("low", "old_low").alias("low"),
        F.greatest("high", "old_high").alias("high"),
        F.when(F.col("old_low") == F.col("old_high"), F.col("old_low")).alias(
            "lone_user"
        ),
    )


def _get_affected_members(
    transaction: Transaction, incoming: DataFrame, items: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the memberships of all baskets that the batch may affect.

    These baskets appear in the batch, were the only basket with one of its items, or have deferred
    items.
    """
    members = incoming.withColumn("state", F.lit(None).cast("int"))
    if transaction.has_table("baskets"):
        stored = transaction.read("baskets").drop(LAYER_COLUMN)
        deferred_baskets = stored.filter(F.col("state") == HELD).select("basket")
        users = deferred_baskets.union(incoming.select("basket")).union(
            items.select("lone_user")
        )
        users = scratch.store(users.distinct())
        members = members.unionByName(join_lookup(stored, users, ["basket"], "semi"))
    members = _get_latest_states(members).withColumnRenamed("state", "old_state")
    shared = items.filter("low != high").select("item", F.lit(True).alias("is_shared"))
    old_state = F.coalesce("old_state", F.lit(LONE))
    return join_lookup(members, shared, ["item"], "left").select(
        *members.columns,
        F.isnull("old_state").alias("is_new"),
        (old_state < LISTED).alias("was_unpaired"),
        ((old_state == LONE) & F.isnull("is_shared")).alias("is_lone"),
    )


def _with_deferred_flag(
    members: DataFrame, groups: Groups, scratch: Scratch
) -> DataFrame:
    """Add the ``held`` flag. Memberships whose pairs are already counted stay ``LISTED``."""
    if not groups.n_large:
        return members.withColumn("held", F.lit(False))
    flagged = mark_held_items(
        members, groups, HotKeys.of(members, ["item"], groups.n_groups)
    )
    return scratch.store(
        flagged.drop("holder").withColumn("held", F.expr("held AND was_unpaired"))
    )


def _compute_pair_deltas(
    transaction: Transaction, members: DataFrame, groups: Groups, scratch: Scratch
) -> tuple[DataFrame, float]:
    """Return the per-pair deltas to ``n`` and an upper bound on the number of delta rows.

    A delta counts the new occurrences, plus the historical ones if the pair is not stored yet.
    """
    max_delta_rows = _count_new_occurrences(members)
    n_stored = (
        transaction.read("pairs").count() if transaction.has_table("pairs") else 0
    )
    with size_partitions_for_rows(
        members.sparkSession, max_delta_rows + (n_stored if groups.n_large else 0)
    ):
        counts = _count_pair_occurrences(_generate_new_occurrences(members, groups))
        if groups.n_large:
            counts = scratch.store(counts)
            combined = counts.unionByName(
                _count_pair_occurrences(
                    _get_deferred_occurrences(
                        transaction, members, groups, counts, scratch
                    )
                )
            )
            counts = combined.groupBy(*PAIR_COLUMNS).agg(
                *(F.sum(name).alias(name) for name in ("n_new", "n_old"))
            )
        if transaction.has_table("pairs"):
            counts = scratch.store(counts)
    if transaction.has_table("pairs"):
        max_delta_rows = counts.count()
        stored = transaction.read("pairs").select(*PAIR_COLUMNS)
        backfill_candidates = counts.filter("n_old > 0").select(*PAIR_COLUMNS)
        with size_partitions_for_rows(stored.sparkSession, max_delta_rows + n_stored):
            stored = scratch.store(
                join_lookup(
                    stored, backfill_candidates, PAIR_COLUMNS, "semi"
                ).distinct()
            )
        counts = counts.join(
            stored.withColumn("counted", F.lit(0)), list(PAIR_COLUMNS), "left"
        )
        counts = counts.withColumn("n_old", F.coalesce("counted", "n_old"))
    return (
        counts.selectExpr(*PAIR_COLUMNS, "n_old + n_new AS n", "n_new").filter("n > 0"),
        max_delta_rows,
    )


def _count_new_occurrences(members: DataFrame) -> float:
    """Compute the row count of :func:`_generate_new_occurrences` from basket sizes alone."""
    n_new_pairs = count_possible_pairs(F.count("*")) - count_possible_pairs(
        F.count_if(~F.col("was_unpaired"))
    )
    baskets = (
        members.filter(~F.col("held"))
        .groupBy("basket")
        .agg(n_new_pairs.alias("gained"))
    )
    return baskets.agg(F.sum("gained")).first()[0] or 0


def _generate_new_occurrences(members: DataFrame, groups: Groups) -> DataFrame:
    """Pair each newly ``LISTED`` item with the other ``LISTED`` items in its basket."""
    listed = members.filter(~F.col("held")).select(
        "basket", "item", "is_new", F.col("was_unpaired").alias("joins")
    )
    joined = groups.join(
        suffix_pair_columns(listed.filter("joins"), "a", ["basket"]),
        suffix_pair_columns(listed, "b", ["basket"]),
        ~F.col("joins_b") | (F.col("item_a") < F.col("item_b")),
    )
    return joined.withColumns(
        {"item_a": F.least(*PAIR_COLUMNS), "item_b": F.greatest(*PAIR_COLUMNS)}
    )


def _get_deferred_occurrences(
    transaction: Transaction,
    members: DataFrame,
    groups: Groups,
    new_pairs: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return the deferred occurrences of the pairs that the batch may change.

    These are the newly generated pairs, plus stored pairs with an item added to a large basket.
    """
    pairs = new_pairs.select(*PAIR_COLUMNS)
    if transaction.has_table("pairs"):
        stored = transaction.read("pairs").select(*PAIR_COLUMNS)
        added_members = groups.hot.join(
            members.filter("is_new"), groups.large, ["basket"], "semi"
        )
        added_items = scratch.store(added_members.select("item").distinct())
        for join_key in PAIR_COLUMNS:
            pairs = pairs.unionByName(
                join_lookup(stored, added_items.toDF(join_key), [join_key], "semi")
            )
    pairs = scratch.store(pairs.distinct())
    flagged = members.select("basket", "item", "is_new", "held")
    return find_held_occurrences(pairs, flagged, (), pairs.count())


def _count_pair_occurrences(occurrences: DataFrame) -> DataFrame:
    """Count each pair's occurrences from this batch (``n_new``) and earlier ones (``n_old``)."""
    is_new = F.col("is_new_a") | F.col("is_new_b")
    return occurrences.groupBy(*PAIR_COLUMNS).agg(
        F.count_if(is_new).alias("n_new"), F.count_if(~is_new).alias("n_old")
    )
