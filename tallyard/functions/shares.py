"""Confidence intervals for proportions, and deterministic hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The z-score for a two-sided 95 percent confidence interval.
Z_95 = 1.96


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson (1927) score bounds for a proportion, reliable even for small samples."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    return (centre - margin) / (trials + z * z), (centre + margin) / (trials + z * z)


def hash_draw(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number between 0 and 1 that is stable across task retries."""
    return F.xxhash64(*keys) / 2.0**64 + 0.5
