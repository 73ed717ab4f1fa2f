"""Per-file word statistics. ``lines`` has the columns ``file_name``, ``line_no`` and ``line``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.words import count_words, filter_by_min_length, split_words
from tallyard.functions.words import exceeds_share_of_max, words
from tallyard.operators.ranking import top_k
from tallyard.operators.skew import salted_join
from tallyard.workspace import materialize_with_count

# Sketches have 2**13 registers, for a standard error of about 1.2 percent.
SKETCH_BITS = 13


def _count_words_per_file(
    lines: DataFrame, min_length: int = 0
) -> tuple[DataFrame, int]:
    occurrences = filter_by_min_length(
        split_words(lines, keep=["file_name"]), min_length
    )
    return materialize_with_count(count_words(occurrences, per=["file_name"]))


def dominant_words(
    lines: DataFrame, min_length: int = 4, percent: int = 60
) -> DataFrame:
    """Return the words that pass the length and share-of-max filters, evaluated per file."""
    counts, n_rows = _count_words_per_file(lines, min_length)
    max_counts = counts.groupBy("file_name").agg(F.max("n").alias("max_n"))
    counts_with_max = salted_join(counts, max_counts, ["file_name"], max_rows=n_rows)
    return counts_with_max.filter(
        exceeds_share_of_max(F.col("n"), F.col("max_n"), percent)
    )


def extract_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each file's top ``k`` words by TF-IDF ``weight``, excluding words found in all files.

    Weights are compared to six decimal places so that floating-point error does not break ties.
    """
    counts, n_rows = _count_words_per_file(lines)
    total_files = counts.select("file_name").distinct().count()
    doc_frequencies = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    candidates = doc_frequencies.filter(F.col("n_files") < total_files)
    weighted = salted_join(counts, candidates, ["word"], max_rows=n_rows).withColumn(
        "weight", F.col("n") * F.ln(total_files / F.col("n_files"))
    )
    return top_k(weighted, [F.round("weight", 6).desc(), "word"], k, per=["file_name"])


def word_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index with the count ``n`` and sorted ``line_nos`` per ``word`` and file.

    The result is sorted by word. When it is stored in this order, lookups by word or prefix skip
    all but a few row groups.
    """
    return (
        split_words(lines, keep=["file_name", "line_no"])
        .groupBy("word", "file_name")
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_set("line_no")).alias("line_nos"),
        )
        .orderBy("word", "file_name")
    )


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Compute ``n_words`` and a HyperLogLog ``distinct_estimate`` per file and overall.

    The overall row has a null ``file_name``. It merges the per-file sketches, so no words are
    shuffled.
    """
    occurrences = lines.select(
        "file_name", F.explode_outer(words("line")).alias("word")
    )
    file_sketches = occurrences.groupBy("file_name").agg(
        F.count("word").alias("n_words"),
        F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
    )
    overall = file_sketches.agg(
        F.sum("n_words").alias("n_words"), F.hll_union_agg("sketch").alias("sketch")
    )
    return file_sketches.unionByName(overall, allowMissingColumns=True).select(
        "file_name",
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )
