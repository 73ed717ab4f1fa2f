"""Deduplication of baskets with identical items, such as repeated lines or cloned accounts.

Baskets are compared by size and a 128-bit fingerprint aggregated from per-item hashes, so a
basket's items never have to be collected in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import salted_join
from tallyard.workspace import materialize_with_count

FINGERPRINT_COLUMNS = ("n_items", "hash_1", "hash_2")


def compute_fingerprints(members: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the ``FINGERPRINT_COLUMNS`` for each group. Items must be distinct within a group."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(name), "item")).alias(name)
        for name in FINGERPRINT_COLUMNS[1:]
    ]
    return members.groupBy(*keys).agg(F.count("*").alias("n_items"), *hashes)


def deduplicate_baskets(
    members: DataFrame, scope: Sequence[str], weight: Column
) -> DataFrame:
    """Return the minimum ``basket`` ID for each fingerprint, along with its ``n_items``.

    ``n_baskets`` counts the baskets with that fingerprint, and ``n_copies`` sums their ``weight``.
    """
    fingerprints = compute_fingerprints(
        members, *scope, "basket", weight.alias("weight")
    )
    return fingerprints.groupBy(*scope, *FINGERPRINT_COLUMNS).agg(
        F.min("basket").alias("basket"),
        F.count("*").alias("n_baskets"),
        F.sum("weight").alias("n_copies"),
    )


def map_to_canonical_baskets(members: DataFrame, min_items: int) -> DataFrame:
    """Map each ``basket`` with at least ``min_items`` items to its canonical basket.

    The canonical basket, ``original``, has the minimum ID among baskets with identical items.
    """
    fingerprints = compute_fingerprints(members, "basket").filter(
        F.col("n_items") >= min_items
    )
    fingerprints, n_baskets = materialize_with_count(fingerprints)
    canonical = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("basket").alias("original")
    )
    return salted_join(
        fingerprints, canonical, FINGERPRINT_COLUMNS, max_rows=n_baskets
    ).select("basket", "original")
