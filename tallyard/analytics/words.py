"""Word counts with length, prefix and share-of-max filters, plus vocabulary reports.

Count DataFrames have the columns ``word`` and ``n``. Text is compared by code point throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.words import exceeds_share_of_max, is_word, pieces
from tallyard.operators.ranking import add_global_rank, top_k
from tallyard.workspace import materialize_with_metrics


def word_sort_order() -> list[Column]:
    """Return the sort order: count descending, then word ascending."""
    return [F.desc("n"), F.asc("word")]


def split_words(
    df: DataFrame, text: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode the ``text`` column into one row per ``word``, retaining the ``keep`` columns."""
    return df.select(*keep, F.explode(pieces(text)).alias("word")).filter(
        is_word(F.col("word"))
    )


def filter_by_min_length(df: DataFrame, min_length: int) -> DataFrame:
    """Keep words of at least ``min_length`` code points."""
    return df.filter(F.length("word") >= min_length) if min_length > 1 else df


def filter_by_prefix(df: DataFrame, prefix: str | None) -> DataFrame:
    """Keep words that start with ``prefix``, matched literally and case-insensitively."""
    return df.filter(F.col("word").startswith(F.lower(F.lit(prefix)))) if prefix else df


def count_words(occurrences: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return occurrences.groupBy(*per, "word").agg(F.count("*").alias("n"))


def filter_by_share_of_max(counts: DataFrame, percent: int | None) -> DataFrame:
    """Keep words whose count exceeds ``percent`` of the maximum count.

    The maximum is a scalar subquery that reuses the shuffle of the counts.
    """
    if percent is None:
        return counts
    return counts.filter(
        exceeds_share_of_max(F.col("n"), counts.agg(F.max("n")).scalar(), percent)
    )


def word_counts(
    df: DataFrame,
    text: str = "line",
    *,
    min_length: int = 0,
    prefix: str | None = None,
    percent_of_max: int | None = None,
) -> DataFrame:
    """Count words that pass the length and prefix filters, then apply the share-of-max filter."""
    filtered_words = filter_by_prefix(
        filter_by_min_length(split_words(df, text), min_length), prefix
    )
    return filter_by_share_of_max(count_words(filtered_words), percent_of_max)


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Return each word with its ``rank``, ``share_of_max`` and ``coverage``, the cumulative
    fraction of all occurrences up to that rank."""
    counts, metrics = materialize_with_metrics(
        counts, highest=F.max("n"), total=F.sum("n")
    )
    return add_global_rank(counts, word_sort_order(), accumulate="n").select(
        "rank",
        "word",
        "n",
        (F.col("n") / (metrics["highest"] or 1)).alias("share_of_max"),
        (F.col("running_total") / (metrics["total"] or 1)).alias("coverage"),
    )


def sweep_filter_thresholds(
    counts: DataFrame, max_length: int = 12, percent_step: int = 5
) -> DataFrame:
    """Count the words and occurrences kept by each pair of length and share-of-max thresholds.

    The vocabulary is first reduced to a histogram of lengths and counts, so evaluating additional
    thresholds is cheap.
    """
    percents = F.explode(F.lit(list(range(0, 101, percent_step))))
    length = F.least(F.length("word"), F.lit(max_length)).alias("length")
    histogram = counts.groupBy(length, "n").agg(F.count("*").alias("n_words"))
    by_min_length = histogram.withColumn(
        "letter_limit", F.explode(F.sequence(F.lit(0), "length"))
    )
    max_counts = by_min_length.groupBy("letter_limit").agg(F.max("n").alias("max_n"))
    candidates = by_min_length.join(F.broadcast(max_counts), "letter_limit").withColumn(
        "greater_than", percents
    )

    min_lengths = counts.sparkSession.range(max_length + 1, numPartitions=1)
    threshold_grid = min_lengths.select(
        F.col("id").cast("int").alias("letter_limit"), percents.alias("greater_than")
    )
    passes_filter = exceeds_share_of_max(
        F.col("n"), F.col("max_n"), F.col("greater_than")
    )
    return (
        candidates.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("letter_limit", "greater_than")
        .agg(
            F.max("max_n").alias("max_n"),
            F.sum(F.when(passes_filter, F.col("n_words")).otherwise(0)).alias(
                "n_words"
            ),
            F.sum(F.when(passes_filter, F.expr("n_words * n")).otherwise(0)).alias(
                "n_occurrences"
            ),
        )
    )


def prefix_completions(
    counts: DataFrame, k: int = 10, max_prefix: int = 3
) -> DataFrame:
    """Return the top ``k`` words per short ``prefix``; ``prefix_n`` totals all its word counts."""
    lengths = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(max_prefix)))
    prefix_words = counts.withColumn("length", F.explode(lengths)).select(
        F.left("word", "length").alias("prefix"), "word", "n"
    )
    totals = prefix_words.groupBy("prefix").agg(F.sum("n").alias("prefix_n"))
    return top_k(prefix_words, word_sort_order(), k, per=["prefix"]).join(
        totals, "prefix"
    )


def top_words_per_group(
    documents: DataFrame, group: str, text: str, k: int = 100
) -> DataFrame:
    """Return each group's ``k`` most frequent words with their document frequencies.

    Each document's distinct tokens are prepended to its full token array, so a single aggregation
    yields both term and document frequency without a shuffle by document.
    """
    tokenized = documents.select(group, pieces(text).alias("all"))
    tokenized = tokenized.withColumn("once", F.array_distinct("all")).withColumn(
        "n_once", F.size("once")
    )
    exploded_tokens = F.posexplode(F.concat("once", "all")).alias("place", "word")
    tokens = tokenized.select(group, "n_once", exploded_tokens)
    is_distinct_token = F.col("place") < F.col("n_once")
    counts = tokens.groupBy(group, "word").agg(
        F.count_if(~is_distinct_token).alias("n"),
        F.count_if(is_distinct_token).alias("n_documents"),
    )
    return top_k(
        counts.filter(is_word(F.col("word"))), word_sort_order(), k, per=[group]
    )
