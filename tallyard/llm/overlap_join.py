"""Size-aware overlap join for finding sets that share at least two elements.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). Small
sets are joined to each other on their two-element subsets. Large sets have too many subsets to
enumerate, so they scan the inverted lists of their elements and count the matches per set. A cost
model chooses the size boundary between the two strategies.

Sets are represented as *postings*: rows of ``doc_id`` and ``shingle``, with the document's
``n_shingles`` and ``n_left``, the number of its shingles at or after this one in a global order.
"""

import logging
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import join_lookup, salted_join
from tallyard.workspace import Scratch

log = logging.getLogger(__name__)

# Predicate on two posting structs: whether they can belong to a candidate pair.
PairFilter = Callable[[Column, Column], Column]

# Maximum size of a small set. Bounds the cost table and the number of subsets per row.
MAX_BOUNDARY = 1_000

# Approximate cost of a subset relative to a scanned list entry. A subset row is shuffled and
# sorted on both sides of a join, whereas a scanned entry is only compared within the join.
SUBSET_COST = 25


def find_overlapping_pairs(
    postings: DataFrame,
    pair_filter: PairFilter,
    n_sets: int,
    scratch: Scratch,
    boundary: int | None = None,
) -> DataFrame:
    """Return set pairs (``item_a``, ``item_b``) sharing two or more elements that pass the filter.

    Sets with the same ``label`` are already in the same group and are not paired. ``boundary`` is
    the maximum size of a small set, and is chosen by the cost model if omitted.
    """
    postings = scratch.store(_filter_mixed_label_postings(postings, scratch))
    sizes = scratch.store(
        postings.groupBy("doc_id").agg(
            F.count("*").alias("size"), F.sum("n_met").alias("n_met")
        )
    )
    if boundary is None:
        boundary = choose_size_boundary(sizes)
        log.info("sets of up to %d elements are joined by their subsets", boundary)
    size_classes = sizes.select("doc_id", (F.col("size") > boundary).alias("is_large"))
    postings = join_lookup(postings, size_classes, ["doc_id"])
    small_set_pairs = _join_by_subsets(
        postings.filter(~F.col("is_large")), pair_filter, n_sets
    )
    return small_set_pairs.unionByName(
        _join_by_inverted_lists(postings, pair_filter, n_sets)
    )


def choose_size_boundary(sizes: DataFrame) -> int:
    """Return the size boundary that maximizes the savings of subset enumeration over list scans.

    A set of ``size`` elements costs either one row per subset or ``n_met`` scanned list entries.
    """
    size = F.col("size")
    saving = F.sum(F.col("n_met") - SUBSET_COST * size * (size - 1) / 2)
    savings_by_size = (
        sizes.filter(size <= MAX_BOUNDARY).groupBy("size").agg(saving).collect()
    )
    boundaries, savings = zip((0, 0), *sorted(savings_by_size))
    return max(zip(accumulate(savings), boundaries))[1]


def _filter_mixed_label_postings(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the postings whose inverted list contains more than one label.

    Postings with their list's most frequent label are flagged ``settled`` and are not compared with
    each other. A large group of near-duplicates therefore costs its size times the number of
    postings with other labels, rather than its size squared.
    """
    label_counts = postings.groupBy("shingle", "label").count()
    list_stats = label_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "label")).alias("most"),
        F.sum("count").alias("n_entries"),
    )
    n_other_entries = F.col("n_entries") - F.col("most.count")
    has_top_label = F.col("label") == F.col("most.label")
    n_comparisons = F.when(has_top_label, n_other_entries).otherwise(
        F.col("n_entries") - 1
    )
    mixed = join_lookup(
        postings, scratch.store(list_stats.filter(n_other_entries > 0)), ["shingle"]
    )
    return mixed.select(
        *postings.columns, has_top_label.alias("settled"), n_comparisons.alias("n_met")
    )


def _join_by_subsets(
    postings: DataFrame, pair_filter: PairFilter, n_sets: int
) -> DataFrame:
    """Self-join small sets on two-element subsets, each a posting plus an ``earlier`` element."""
    elements = postings.select(
        "doc_id", F.col("shingle").alias("earlier"), F.col("n_left").alias("at")
    )
    subsets = postings.join(elements, "doc_id").filter(F.col("at") > F.col("n_left"))
    matches = _join_probes_to_entries(
        subsets, subsets, ["earlier", "shingle"], pair_filter, n_sets
    )
    return matches.filter("a.doc_id < b.doc_id").select(*_pair_columns()).distinct()


def _join_by_inverted_lists(
    postings: DataFrame, pair_filter: PairFilter, n_sets: int
) -> DataFrame:
    matches = _join_probes_to_entries(
        postings.filter("is_large"), postings, ["shingle"], pair_filter, n_sets
    )
    counts = (
        matches.filter("a.doc_id < b.doc_id OR NOT b.is_large")
        .groupBy(*_pair_columns())
        .count()
    )
    return counts.filter("count >= 2").drop("count")


def _join_probes_to_entries(
    probes: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    pair_filter: PairFilter,
    n_sets: int,
) -> DataFrame:
    """Join probes ``a`` to entries ``b`` on ``keys``, skipping pairs where both are ``settled``."""
    posting = F.struct("doc_id", "label", "is_large", "n_shingles", "n_left")
    flags_to_match = F.when(F.col("settled"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    probes = probes.select(
        *keys, F.explode(flags_to_match).alias("settled"), posting.alias("a")
    )
    entries = entries.select(*keys, "settled", posting.alias("b"))
    matches = salted_join(entries, probes, [*keys, "settled"], max_rows=n_sets)
    return matches.filter(
        (F.col("a.label") != F.col("b.label")) & pair_filter(F.col("a"), F.col("b"))
    )


def _pair_columns() -> tuple[Column, Column]:
    return F.col("a.doc_id").alias("item_a"), F.col("b.doc_id").alias("item_b")
