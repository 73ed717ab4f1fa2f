"""Bigram collocations and line-level word co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.words import is_word, pieces, words
from tallyard.operators.pairs import Baskets
from tallyard.operators.skew import HotKeys
from tallyard.workspace import materialize_with_metrics


def find_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams with their count ``n`` and ``lift`` (observed over expected count).

    A bigram is two adjacent words within a line. Expected counts are computed from all bigrams,
    including those below ``min_count``.
    """
    tokenized = lines.select(words("line").alias("words"))
    n_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = F.arrays_zip(
        F.slice("words", 1, n_bigrams), F.slice("words", 2, n_bigrams)
    )
    occurrences = tokenized.select(F.inline(bigrams).alias("first_word", "second_word"))
    counts, metrics = materialize_with_metrics(
        occurrences.groupBy("first_word", "second_word").agg(F.count("*").alias("n")),
        n_rows=F.count("*"),
        total=F.sum("n"),
    )

    frequent = result = counts.filter(F.col("n") >= min_count)
    for word_col in ("first_word", "second_word"):
        marginals = counts.groupBy(word_col).agg(
            F.sum("n").cast("double").alias(f"{word_col}_n")
        )
        result = HotKeys.of(frequent, [word_col], metrics["n_rows"]).join(
            result, marginals, [word_col]
        )
    lift = (
        F.col("n")
        * float(metrics["total"] or 0)
        / F.expr("first_word_n * second_word_n")
    )
    return result.select("first_word", "second_word", "n", lift.alias("lift"))


def top_cooccurring_words(
    lines: DataFrame, k: int = 100, min_length: int = 4
) -> DataFrame:
    """Return the ``k`` word pairs that co-occur in the most lines, at any distance."""
    lines_with_id = lines.select(
        F.monotonically_increasing_id().alias("basket"), "line"
    )
    tokens = lines_with_id.select(
        "basket", F.explode(F.array_distinct(pieces("line"))).alias("item")
    )
    is_long_word = (F.length("item") >= min_length) & is_word(F.col("item"))
    pairs = Baskets(tokens.filter(is_long_word)).top_pairs(k)
    return pairs.withColumnsRenamed({"item_a": "word_a", "item_b": "word_b"})
