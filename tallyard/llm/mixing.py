"""Mix sources to target weights using Pareto order sampling.

A source whose target is 1.3 times its size contributes one guaranteed copy of every document, plus
a sample for the remaining 0.3. Pareto sampling (Rosén, "On sampling with probability proportional
to size", 1997) draws a fixed number of documents with unequal probabilities: it ranks them by the
odds of a uniform random number divided by their inclusion odds, and selects the lowest.

Sampling a fixed number of documents of very different sizes would give an unpredictable word
count, so each source is stratified by document size, with a fixed sample size per stratum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.inputs import deduplicate_by_id
from tallyard.operators.ranking import add_global_rank
from tallyard.operators.skew import join_lookup
from tallyard.workspace import Scratch, materialize_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Document sizes within a stratum differ by less than 20%. A source has at most about 120 strata.
STRATA_PER_DOUBLING = 4


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = add_global_rank(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", F.lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each ``doc_id`` and their total word count, ``taken``.

    A budget of ``share`` times the corpus word count is split across sources by ``weight``. Each
    ``target`` is capped at ``max_copies`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight. A document's ``size`` is its word count. The mix
    is deterministic for a given seed, regardless of partitioning; ties go to the lower ``doc_id``.

    A null source is treated as a regular source. Sources without a positive weight contribute
    nothing, and multiple weights for one source are summed. Texts that are null or have no words
    are never sampled. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``, keeping the minimum text and source. Other columns are ignored.
    """
    if share < 0 or max_copies < 1 or max_copies % 1:
        raise ValueError(
            "share must not be negative, and max_copies must be a positive integer"
        )
    docs = deduplicate_by_id(
        docs.select("doc_id", "source", "text"), "doc_id", "text", "source"
    )
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("origin")
    weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").alias("weight"))
    )

    with Scratch(docs.sparkSession) as scratch:
        stratum = F.coalesce(F.floor(STRATA_PER_DOUBLING * F.log2("size")), F.lit(-1))
        doc_sizes = scratch.store(
            docs.select("doc_id", source_key, word_count)
        ).withColumn("stratum", stratum)
        sources = scratch.store(
            _stratify_by_source(doc_sizes).join(weights, "origin", "left")
        )
        targets = sources.withColumn(
            "target", _target_word_count(sources, share, max_copies)
        )
        strata = scratch.store(_allocate_samples(targets))

        ranked = add_global_rank(
            join_lookup(doc_sizes, strata, ["origin", "stratum"]),
            ["stratum_number", _pareto_rank(seed), "doc_id"],
        )
        is_sampled = F.col("rank") <= F.col("docs_before") + F.col("n_drawn")
        copies = F.when(
            F.col("size") > 0, F.col("certain") + is_sampled.cast("long")
        ).otherwise(0)
        plan = ranked.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "origin.source",
        )
        return materialize_as_parquet(plan)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each document's row, unchanged, once per copy assigned by :func:`plan_mix`."""
    docs = deduplicate_by_id(docs, "doc_id", "text", "source")
    plan = plan_mix(docs, weights, share, max_copies, seed).filter("copies > 0")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    sampled = join_lookup(rows, plan.select("doc_id", "copies"), ["doc_id"])
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _stratify_by_source(doc_sizes: DataFrame) -> DataFrame:
    """Aggregate each source's word count and ``strata``, sorted by descending document size."""
    strata = doc_sizes.groupBy("origin", "stratum").agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("n_words"),
        # Expected size of a document sampled with probability proportional to size.
        F.try_divide(F.sum(F.pow("size", 2)), F.sum("size")).alias("drawn_size"),
    )
    strata_list = F.collect_list(F.struct("stratum", "n_docs", "n_words", "drawn_size"))
    return strata.groupBy("origin").agg(
        F.sum("n_words").alias("source_size"),
        F.sort_array(strata_list, asc=False).alias("strata"),
    )


def _target_word_count(sources: DataFrame, share: float, max_copies: int) -> Column:
    """Compute targets by raising words per unit weight until no more sources reach their cap."""
    cap = (max_copies * F.col("source_size")).cast("double")
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return F.least(weight * words_per_weight, cap)
        words_per_weight = next_estimate


def _allocate_samples(targets: DataFrame) -> DataFrame:
    """Compute each stratum's guaranteed copies (``certain``) and sample size (``n_drawn``).

    A stratum's rounding error is carried forward to the strata of shorter documents.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        word_quota = acc["owed"] + (rate - F.floor(rate)) * stratum["n_words"]
        rounded_count = F.coalesce(
            F.round(word_quota / stratum["drawn_size"]).cast("long"), F.lit(0)
        )
        sample_size = F.greatest(F.lit(0), F.least(rounded_count, stratum["n_docs"]))
        expected_words = F.least(
            sample_size * stratum["drawn_size"], stratum["n_words"]
        )
        sample_sizes = F.array_append(acc["n_drawn"], sample_size)
        return F.struct(
            (word_quota - expected_words).alias("owed"), sample_sizes.alias("n_drawn")
        )

    initial = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<long>").alias("n_drawn")
    )
    allocated = targets.withColumn(
        "n_drawn", F.aggregate("strata", initial, allocate_stratum)["n_drawn"]
    )
    source_columns = ["origin", "source_size", "target", F.floor(rate).alias("certain")]
    strata = allocated.select(
        *source_columns, F.inline(F.arrays_zip("strata", "n_drawn"))
    )
    ranked = add_global_rank(
        strata.select("*", "strata.*"), ["origin", "stratum"], accumulate="n_docs"
    )
    return ranked.select(
        *source_columns,
        "stratum",
        "n_words",
        "n_drawn",
        F.col("rank").alias("stratum_number"),
        (F.col("running_total") - F.col("n_docs")).alias("docs_before"),
    )


def _pareto_rank(seed: int) -> Column:
    """Return the sort key: random odds over inclusion odds, at most 0 if inclusion is certain."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    inclusion_prob = F.try_divide(
        F.col("n_drawn").cast("double") * F.col("size"), "n_words"
    )
    return uniform / (1 - uniform) * F.try_divide(1 - inclusion_prob, inclusion_prob)
