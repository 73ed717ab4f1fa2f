"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Candidate filtering has no false negatives, and every match is verified on the full sets:

1. Documents with identical sets are deduplicated to one canonical document.
2. A document is pruned if it has too many singleton shingles (those in no other document) to reach
   the similarity threshold.
3. With shingles sorted by ascending frequency, similar documents share two in their prefixes. The
   prefixes are matched by the size-aware join in :mod:`tallyard.llm.overlap_join`.

Shingles are compared by 64-bit hashes. For two documents of 10,000 words, the probability that a
hash collision changes their intersection is below one in 10^11.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.names import quoted_columns
from tallyard.llm.arrays import Ragged, mix64
from tallyard.llm.batches import Batches, rebatch_by_size
from tallyard.llm.inputs import deduplicate_by_id
from tallyard.llm.lone_shingles import count_singleton_shingles
from tallyard.llm.overlap_join import find_overlapping_pairs
from tallyard.llm.words import hash_shingles, hash_words
from tallyard.operators.components import compute_component_labels, canonicalize_labels
from tallyard.operators.skew import HotKeys, join_lookup, salted_join
from tallyard.workspace import Scratch, materialize_as_parquet

# Singletons are first counted on a sample of the hash space, sized at this multiple of the fraction
# of shingles a match may lack. That prunes most documents; the rest are then counted in full.
SCREENED_SHARE = 3

# Documents in longer posting lists are compared with the list's most typical one before pairing.
CROWD = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    size_boundary: int | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its group.

    A document's shingles are its distinct n-grams of ``n_words`` words; a shorter document forms a
    single shingle. Two documents match if their Jaccard similarity is at least ``percent`` / 100.
    ``size_boundary`` is the largest set size the join treats as small and does not affect results.

    A null or wordless text has an empty set and no matches. Rows with a null ``doc_id`` are
    dropped, and duplicate ids keep the text that sorts first. Other columns are ignored.
    """
    if n_words < 1 or not 50 < percent <= 100:
        raise ValueError(
            "n_words must be positive, and percent above 50 and at most 100"
        )
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )

    with Scratch(docs.sparkSession) as scratch:
        sample_fraction = min(SCREENED_SHARE * max(100 - percent, 1) / 100, 1.0)
        sketches = scratch.store(_build_sketches(texts, n_words, sample_fraction))
        members = scratch.store(_with_canonical_ids(sketches, scratch))
        n_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
        singleton_counts = count_singleton_shingles(
            sketches, int(sample_fraction * n_shingles)
        )
        candidates = scratch.store(
            _filter_candidates(members, singleton_counts, percent)
        )
        candidate_texts = join_lookup(texts, candidates, ["doc_id"], "left_semi")
        join = _JaccardSelfJoin(
            scratch.store(_build_shingle_sets(candidate_texts, n_words)),
            percent,
            scratch,
        )
        edges = join.links(size_boundary)
        components = canonicalize_labels(
            compute_component_labels(edges, max_links=edges.count())
        )

        labels = components.select(F.col("vertex").alias("original"), "label")
        labelled = join_lookup(members, labels, ["original"], "left")
        component_id = F.coalesce("label", "original").alias("component_id")
        return materialize_as_parquet(
            labelled.select("doc_id", "n_shingles", component_id)
        )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the full row with the lowest id in each :func:`find_near_duplicate_groups` group."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    groups = find_near_duplicate_groups(docs, n_words, percent)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    return join_lookup(docs, duplicate_ids, ["doc_id"], "left_anti").select(
        quoted_columns(docs)
    )


def _map_shingle_sets(
    texts: DataFrame, n_words: int, build_columns: Callable[[Ragged], dict], schema: str
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the ``build_columns`` output for each shingle set."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            words, _ = hash_words(Ragged.of_bytes(batch["text"]))
            sets, _ = hash_shingles(words, n_words).tally()
            base_columns = {"doc_id": batch["doc_id"], "n_shingles": sets.lengths}
            yield pa.record_batch(base_columns | build_columns(sets))

    texts = texts.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(shingle_batches, f"doc_id long, n_shingles long, {schema}")


def _build_sketches(
    texts: DataFrame, n_words: int, sample_fraction: float
) -> DataFrame:
    """Return each full set's ``digest`` and its ``shingles`` in the low end of the hash space."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def build_sketch_columns(sets: Ragged) -> dict:
        sums = np.column_stack(
            (sets.sums(), Ragged(mix64(sets.values), sets.offsets).sums())
        )
        sample_indices = (sets.values <= max_hash).nonzero()[0]
        sampled = Ragged(
            sets.values[sample_indices], sample_indices.searchsorted(sets.offsets)
        )
        return {
            "digest": pa.array(map(bytes, sums), pa.binary()),
            "shingles": sampled.to_binary(),
        }

    return _map_shingle_sets(
        texts, n_words, build_sketch_columns, "digest binary, shingles binary"
    )


def _build_shingle_sets(texts: DataFrame, n_words: int) -> DataFrame:
    def build_array_column(sets: Ragged) -> dict:
        return {"shingles": Ragged(sets.values.view(np.int64), sets.offsets).to_list()}

    return _map_shingle_sets(texts, n_words, build_array_column, "shingles array<long>")


def _with_canonical_ids(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``original``, the lowest ``doc_id`` with the same set. Empty sets keep their own id."""
    members = sketches.drop("shingles")
    by_digest = members.filter("n_shingles > 0").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    members = join_lookup(members, scratch.store(duplicates), ["digest"], "left")
    return members.select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("original")
    )


def _filter_candidates(
    members: DataFrame, singleton_counts: DataFrame, percent: int
) -> DataFrame:
    """Return the ids of canonical documents with few enough singletons to reach the threshold."""
    canonical = members.filter("doc_id = original AND n_shingles > 1").join(
        singleton_counts, "doc_id", "left"
    )
    max_overlap = F.col("n_shingles") - F.coalesce("n_lone", F.lit(0))
    return canonical.filter(100 * max_overlap >= percent * F.col("n_shingles")).select(
        "doc_id"
    )


class _JaccardSelfJoin:
    """A similarity self-join over distinct shingle sets.

    The resulting edges form the same connected components as the full set of similar pairs.
    """

    def __init__(self, sets: DataFrame, percent: int, scratch: Scratch):
        self.percent = percent
        self.scratch = scratch
        self.n_sets = sets.count()
        self.sets = scratch.store(self._shared_rarest_first(sets))

    def links(self, size_boundary: int | None) -> DataFrame:
        postings = self._postings()
        seed_edges = self._verified(self._with_most_typical(postings))
        labels = compute_component_labels(seed_edges, max_links=seed_edges.count())
        labels = self.scratch.store(labels.toDF("doc_id", "label"))
        labelled = join_lookup(postings.drop("typicality"), labels, ["doc_id"], "left")
        labelled = self.scratch.store(
            labelled.withColumn("label", F.coalesce("label", "doc_id"))
        )
        pairs = find_overlapping_pairs(
            labelled, self._promising, self.n_sets, self.scratch, size_boundary
        )
        return seed_edges.unionByName(self._verified(pairs))

    def _shared_rarest_first(self, sets: DataFrame) -> DataFrame:
        """Collect each set's ``shared`` shingles, rarest first, and its mean shingle frequency.

        Sets with too few shared shingles to reach the threshold are dropped.
        """
        entries = sets.select(
            "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        frequencies = self.scratch.store(
            entries.groupBy("shingle").count().filter("count > 1")
        )
        shared_entries = salted_join(
            entries, frequencies, ["shingle"], max_rows=self.n_sets
        )
        shared_sets = shared_entries.groupBy("doc_id", "n_shingles").agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            F.count("*").alias("n_shared"),
            (F.sum("count") / F.col("n_shingles")).alias("typicality"),
        )
        return shared_sets.filter(
            100 * F.col("n_shared") >= self.percent * F.col("n_shingles")
        )

    def _postings(self) -> DataFrame:
        """Index each set's prefix, which holds the first two shingles shared with any match."""
        min_overlap = F.expr(f"({self.percent} * n_shingles + 99) DIV 100")
        prefix = F.slice("shared", 1, (F.col("n_shared") - min_overlap + 2).cast("int"))
        entries = self.sets.select(
            "*", F.posexplode(prefix).alias("position", "shingle")
        )
        n_remaining = (F.col("n_shared") - F.col("position")).alias("n_left")
        return entries.select(
            "shingle", "doc_id", "n_shingles", n_remaining, "typicality"
        )

    def _with_most_typical(self, postings: DataFrame) -> DataFrame:
        """Pair the documents in each long posting list with its most typical document.

        This connects a large cluster of near-duplicates with about one comparison per document.
        """
        posting = F.struct("typicality", "doc_id", "n_shingles", "n_left")
        entries = postings.select("shingle", posting.alias("a"))
        list_stats = entries.groupBy("shingle").agg(
            F.max("a").alias("b"), F.count("*").alias("n")
        )
        pairs = join_lookup(
            entries,
            self.scratch.store(list_stats.filter(F.col("n") > CROWD)),
            ["shingle"],
        )
        pairs = pairs.filter("a.doc_id != b.doc_id").filter(
            self._promising(F.col("a"), F.col("b"))
        )
        return pairs.select("a.doc_id", "b.doc_id").toDF("item_a", "item_b").distinct()

    def _promising(self, a: Column, b: Column) -> Column:
        """Check whether two sets can match, given this is their first or second shared shingle."""
        max_overlap = F.least(
            a["n_left"] + 1, b["n_left"] + 1, a["n_shingles"], b["n_shingles"]
        )
        return self._is_enough(max_overlap, a, b)

    def _is_enough(self, overlap: Column, a: Column, b: Column) -> Column:
        return 100 * overlap >= self.percent * (
            a["n_shingles"] + b["n_shingles"] - overlap
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pairs = joined = self.scratch.store(pairs)
        for side in "ab":
            join_keys = [f"item_{side}"]
            sets = self.sets.select("doc_id", F.struct("n_shingles", "shared")).toDF(
                *join_keys, side
            )
            joined = HotKeys.of(pairs, join_keys, self.n_sets).join(
                joined, sets, join_keys
            )
        overlap = F.size(F.array_intersect("a.shared", "b.shared")).cast("long")
        matches = joined.filter(self._is_enough(overlap, F.col("a"), F.col("b")))
        return self.scratch.store(matches.select("item_a", "item_b"))
