"""Exact Jaccard similarity self-join on sets, without a cross join.

Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008). With elements sorted by ascending frequency, two similar sets must share an element in their
prefixes. Only sets that share a rare element are therefore compared, and an element that appears in
nearly every set generates no candidates. If many sets are identical, they are deduplicated before
the join and the results are expanded to the duplicates afterwards.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.copies import deduplicate_baskets, map_to_canonical_baskets
from tallyard.operators.pairs import Baskets
from tallyard.operators.skew import salted_join
from tallyard.operators.tiles import Groups, suffix_pair_columns, count_possible_pairs
from tallyard.settings import Settings, get_shuffle_partitions, get_task_slots
from tallyard.workspace import materialize, materialize_with_count

# Elements are ordered by a level that increases with frequency. There are only about ten thousand
# levels, so sorting a set's levels is cheap regardless of the set's size.
LEVELS_PER_DOUBLING = 8
TIE_LEVELS = 64


def find_similar_baskets(
    baskets: Baskets, min_similarity: float, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Find basket pairs with a Jaccard similarity of at least ``min_similarity``.

    Both baskets must have at least ``min_size`` items and share at least ``min_shared``. Returns
    one row per pair ``basket_a < basket_b``, with the intersection size ``n_shared``, the union
    size ``n_either`` and their ratio ``similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    min_size = max(min_size, min_shared)
    join_fn = (
        _similarity_join_deduplicated
        if _has_many_duplicates(baskets, min_size)
        else _similarity_join
    )
    return join_fn(baskets, threshold, min_shared, min_size).select(
        F.least("basket_a", "basket_b").alias("basket_a"),
        F.greatest("basket_a", "basket_b").alias("basket_b"),
        "n_shared",
        "n_either",
        (F.col("n_shared") / F.col("n_either")).alias("similarity"),
    )


def _similarity_join(
    baskets: Baskets, threshold: Fraction, min_shared: int, min_size: int
) -> DataFrame:
    members = materialize(_get_shared_members(baskets, min_size))
    prefixes = materialize(
        _apply_prefix_filter(members, baskets.groups.largest, threshold, min_shared)
    )
    candidates, n_candidates = materialize_with_count(
        _generate_candidate_pairs(prefixes, threshold)
    )
    overlaps = _count_shared_items(candidates, n_candidates, members)

    n_shared = F.col("n_shared")
    union_size = F.col("size_a") + F.col("size_b") - n_shared
    similar_pairs = overlaps.filter(
        (n_shared >= min_shared) & _meets_threshold(n_shared, union_size, threshold)
    )
    return similar_pairs.select(
        "basket_a", "basket_b", n_shared, union_size.alias("n_either")
    )


def _has_many_duplicates(baskets: Baskets, min_size: int) -> bool:
    """Check whether comparing duplicate baskets item by item would exceed one wave of tasks."""
    deduplicated = deduplicate_baskets(baskets.members, (), F.lit(1)).filter(
        F.col("n_items") >= min_size
    )
    n_comparisons = (
        deduplicated.agg(
            F.sum(count_possible_pairs(F.col("n_baskets")) * F.col("n_items"))
        ).first()[0]
        or 0
    )
    return n_comparisons > baskets.groups.settings.pairs_per_task * get_task_slots(
        deduplicated.sparkSession
    )


def _similarity_join_deduplicated(
    baskets: Baskets, threshold: Fraction, min_shared: int, min_size: int
) -> DataFrame:
    """Join the canonical baskets, add self-pairs, and expand the result to all duplicates."""
    canonical_mapping = materialize(map_to_canonical_baskets(baskets.members, min_size))
    canonical_ids = canonical_mapping.filter("basket = original")
    canonical_baskets = Baskets(
        baskets.groups.hot.join(baskets.members, canonical_ids, ["basket"], "semi")
    )
    self_pairs = canonical_baskets.groups.sizes.select(
        "basket", "basket", "_size", "_size"
    )
    pairs = _similarity_join(canonical_baskets, threshold, min_shared, min_size).union(
        self_pairs
    )

    duplicate_lists = materialize(_collect_duplicate_lists(canonical_mapping))
    for side in "ab":
        pairs = salted_join(
            materialize(pairs),
            suffix_pair_columns(duplicate_lists, side),
            [f"basket_{side}"],
        )
    pairs = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "copies_a", "copies_b"
    )
    for side in "ab":
        pairs = pairs.withColumn(f"basket_{side}", F.explode(f"copies_{side}"))
    return pairs.filter("n_shared < n_either OR basket_a < basket_b")


def _collect_duplicate_lists(canonical_mapping: DataFrame) -> DataFrame:
    """Collect each canonical ``basket`` and its duplicates into tile-sized ``copies`` arrays."""
    list_size = Settings.of(canonical_mapping.sparkSession).tile_rows
    list_counts = canonical_mapping.groupBy("original").agg(
        F.ceil(F.count("*") / list_size).alias("n_lists")
    )
    with_counts = salted_join(canonical_mapping, list_counts, ["original"])
    grouped = with_counts.groupBy(
        "original", F.pmod(F.xxhash64("basket"), "n_lists").alias("number")
    )
    return (
        grouped.agg(F.sort_array(F.collect_list("basket")))
        .drop("number")
        .toDF("basket", "copies")
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _get_shared_members(baskets: Baskets, min_size: int) -> DataFrame:
    """Return members whose item is in two or more baskets of at least ``min_size`` items.

    Adds the item's frequency ``level`` and the basket's ``size``.
    """
    sizes = baskets.groups.sizes.toDF("basket", "size").filter(
        F.col("size") >= min_size
    )
    members = baskets.groups.hot.join(baskets.members, sizes, ["basket"])
    supports = members.groupBy("item").agg(F.count("*").alias("support"))
    frequency_bucket = F.floor(F.log2("support") * LEVELS_PER_DOUBLING)
    level = frequency_bucket * TIE_LEVELS + F.pmod(F.xxhash64("item"), TIE_LEVELS)
    levels = supports.filter(F.col("support") > 1).select("item", level.alias("level"))
    return baskets.hot_items.join(members, levels, ["item"])


def _apply_prefix_filter(
    members: DataFrame, max_basket_size: int, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Keep the members that could be the rarest shared item of two similar baskets.

    ``rest`` is the suffix length: the number of a basket's items at or above a level. At the rarest
    shared item, it is an upper bound on the overlap of two baskets.
    """
    suffix_window = Window.partitionBy("basket").orderBy(F.desc("level"))
    suffix_lengths = (
        members.groupBy("basket", "level")
        .agg(F.count("*").alias("n"))
        .select("basket", "level", F.sum("n").over(suffix_window).alias("rest"))
    )
    suffix_length = F.col("rest")
    joined = salted_join(
        members, suffix_lengths, ["basket", "level"], max_rows=max_basket_size
    ).drop("level")
    return joined.filter(
        (suffix_length >= min_shared)
        & _meets_threshold(suffix_length, F.col("size"), threshold)
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate basket pairs, with the smaller basket as side ``a``."""
    min_overlap_ratio = threshold / (1 + threshold)
    short_prefixes = prefixes.filter(
        _meets_threshold(F.col("rest"), F.col("size") * 2, min_overlap_ratio)
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("basket_a") < F.col("basket_b"))
    )
    joined = Groups.of(prefixes, ["item"]).join(
        suffix_pair_columns(short_prefixes, "a", ["item"]),
        suffix_pair_columns(prefixes, "b", ["item"]),
        is_ordered
        & _meets_threshold(
            F.least("rest_a", "rest_b"), size_a + size_b, min_overlap_ratio
        ),
    )
    return joined.select("basket_a", "size_a", "basket_b", "size_b").distinct()


def _count_shared_items(
    candidates: DataFrame, n_candidates: int, members: DataFrame
) -> DataFrame:
    """Add ``n_shared`` to each candidate pair by intersecting item arrays.

    Large baskets are split into blocks by item hash. The block count is a power of two, so each
    block of the larger basket maps to exactly one block of the smaller.
    """
    array_size = Settings.of(members.sparkSession).tile_rows

    def count_blocks(size_col: str) -> Column:
        return F.pow(
            2, F.greatest(F.ceil(F.log2(F.col(size_col) / array_size)), F.lit(0))
        ).cast("long")

    block = F.pmod(F.xxhash64("item"), count_blocks("size")).alias("block")
    item_arrays = members.groupBy("basket", block).agg(
        F.collect_list("item").alias("items")
    )
    block_ids_b = F.sequence(F.lit(0), count_blocks("size_b") - 1)
    probes = candidates.withColumn("block_b", F.explode(block_ids_b))
    probes = probes.withColumn("block_a", F.col("block_b") % count_blocks("size_a"))
    for side in "ab":
        join_keys = [f"basket_{side}", f"block_{side}"]
        probes = salted_join(
            probes,
            suffix_pair_columns(item_arrays, side),
            join_keys,
            max_rows=n_candidates,
        )
    n_shared = F.size(F.array_intersect("items_a", "items_b"))
    return probes.groupBy(*candidates.columns).agg(F.sum(n_shared).alias("n_shared"))
