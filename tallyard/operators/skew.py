"""Hot key detection and salted joins for skewed data."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.names import quoted_column
from tallyard.settings import Settings, get_shuffle_partitions

# Only the largest keys are salted. Any other key then has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 5_000

# Key sizes are estimated from a sample, in which a key at the threshold has about this many rows.
SAMPLE_HITS = 200

# Salt bucket counts are rounded up to a power of this, so a few set lookups resolve a key's count.
PARTS_BASE = 8

# Salt buckets are hashed to partitions, so several per partition are needed to balance the load.
MAX_PARTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table. They affect partitioning only, never the result.

    ``parts`` maps each key's hash to its number of salt buckets. This scales with the key's row
    count, so a key just over the threshold replicates its lookup rows only a few times.
    """

    parts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> "HotKeys":
        """Sample for hot keys, unless ``max_rows``, a known per-key row bound, rules them out."""
        fraction = min(1.0, SAMPLE_HITS / Settings.of(df.sparkSession).hot_key_rows)
        sample = df.select(*keys).sample(fraction, seed=0)
        sizes = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_size"))
        return cls.from_sizes(sizes, keys, "_size", max_rows)

    @classmethod
    def from_sizes(
        cls,
        sizes: DataFrame,
        keys: Sequence[str],
        size_col: str,
        max_rows: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys from a table of row counts per key."""
        threshold = Settings.of(sizes.sparkSession).hot_key_rows
        if max_rows is not None and max_rows <= threshold:
            return cls()
        max_buckets = MAX_PARTS_PER_PARTITION * get_shuffle_partitions(
            sizes.sparkSession
        )

        def count_salt_buckets(n_rows: float) -> int:
            return min(
                PARTS_BASE ** ceil(log(n_rows / threshold, PARTS_BASE)), max_buckets
            )

        hot_keys = (
            sizes.filter(F.col(size_col) > threshold)
            .orderBy(F.desc(size_col))
            .limit(MAX_HOT_KEYS)
        )
        hot_key_sizes = hot_keys.select(F.xxhash64(*keys), size_col).collect()
        return cls(
            {key_hash: count_salt_buckets(n_rows) for key_hash, n_rows in hot_key_sizes}
        )

    def __bool__(self) -> bool:
        return bool(self.parts)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return _is_key_hash_in(keys, self.parts) if self else F.lit(False)

    def scatter(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``_salt`` column that distributes each hot key's rows across its salt buckets.

        The salt is a hash of the row, so it is deterministic across task retries. Duplicate rows
        get the same salt; aggregate them first, or see :func:`compact_duplicates`.
        """
        return df.withColumn("_salt", F.pmod(_hash_row(df), self._n_parts(keys)))

    def replicate(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate the rows of hot keys once per ``_salt`` value that :meth:`scatter` assigns."""
        return lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._n_parts(keys) - 1))
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join a skewed ``df`` to a lookup with few rows per key (inner, left, semi or anti)."""
        if not self:
            return df.join(lookup, list(keys), how)
        replicated = self.replicate(lookup, keys)
        return (
            self.scatter(df, keys).join(replicated, [*keys, "_salt"], how).drop("_salt")
        )

    def _n_parts(self, keys: Sequence[str]) -> Column:
        tiers = [
            F.when(
                _is_key_hash_in(
                    keys,
                    (h for h, n_buckets in self.parts.items() if n_buckets == tier),
                ),
                tier,
            )
            for tier in sorted(set(self.parts.values()))
        ]
        return F.coalesce(*tiers, F.lit(1))


def _hash_row(df: DataFrame) -> Column:
    """Hash all columns, casting any with maps or variants to string as Spark cannot hash those."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = quoted_column(name)
        return (
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )

    return F.hash(*(to_hashable(name, dtype) for name, dtype in df.dtypes))


def _is_key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate on the key hash, since ``isin`` makes one JVM call per value."""
    columns = ", ".join(f"`{key}`" for key in keys)
    return F.expr(f"xxhash64({columns}) IN ({', '.join(f'{h}L' for h in hashes)})")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting any hot keys. ``df`` should be cheap to read twice."""
    return HotKeys.of(df, keys, max_rows).join(df, lookup, keys, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized lookup table: broadcast it if small, otherwise salt the join.

    Spark can split a skewed join automatically only if neither side is an aggregate on the join
    keys, which is another reason to materialize the lookup first.
    """
    if lookup.count() <= Settings.of(df.sparkSession).broadcast_rows:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def compact_duplicates(df: DataFrame) -> DataFrame:
    """Collapse duplicates into numbered chunks of bounded ``_n_copies``, each salted separately."""
    chunk_size = Settings.of(df.sparkSession).tile_rows
    counts = df.groupBy(*(df[i] for i in range(len(df.columns))))
    counts = counts.agg(F.count("*").alias("_n_copies"))
    chunks = counts.withColumn(
        "_bundle", F.expr(f"explode(sequence(_n_copies, 1, -{chunk_size}))")
    )
    return chunks.withColumn("_n_copies", F.least("_bundle", F.lit(chunk_size)))


def expand_duplicates(compacted: DataFrame) -> DataFrame:
    """Undo :func:`compact_duplicates`. Rows with a null count from an outer join appear once."""
    expanded = compacted.withColumn(
        "_bundle", F.explode_outer(F.sequence(F.lit(1), "_n_copies"))
    )
    return expanded.drop("_bundle", "_n_copies")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``distinct`` has no partial aggregation, so it sends all copies of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
