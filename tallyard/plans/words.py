"""Text analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analytics import phrases, text_files, words
from tallyard.incremental.words import WordCounts
from tallyard.jobs import word_count
from tallyard.operators.heavy_hitters import find_heavy_hitters
from tallyard.plans.backfill import backfill_stream, backfill_table
from tallyard.sinks.folders import write_table
from tallyard.sources.tables import read_text_table, export_lines_to_files
from tallyard.streaming.words import WordCountStream
from tallyard.workspace import new_scratch_path


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(
        spark, data_dir, "text_lines", "file_name", "line_no", "line"
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on text files without filters and return the top 100 words."""
    return word_count.run(
        spark, input_path=export_lines_to_files(spark, data_dir, "text_lines")
    )


def word_count_filtered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job with prefix, length and frequency filters and save the result."""
    return word_count.run(
        spark,
        input_path=export_lines_to_files(spark, data_dir, "text_lines"),
        start_with="si",
        letter_limit=4,
        greater_than=60,
        output_path=new_scratch_path(spark, "words"),
    )


def word_counts_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the text files at a storage URL."""
    url = export_lines_to_files(spark, data_dir, "text_lines")
    return words.word_counts(word_count.read_input(spark, input_path=None, url=url))


def word_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, with cumulative text coverage at each rank."""
    return words.rank_vocabulary(words.word_counts(_load_lines(spark, data_dir)))


def word_filter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that pass each combination of length and percent-of-max thresholds."""
    return words.sweep_filter_thresholds(
        words.word_counts(_load_lines(spark, data_dir))
    )


def word_prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words for every prefix of up to three characters."""
    return words.prefix_completions(words.word_counts(_load_lines(spark, data_dir)))


def document_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words of 4+ characters across documents, keeping those above 1% of the top count."""
    documents_df = read_text_table(spark, data_dir, "documents", "text")
    return words.word_counts(documents_df, "text", min_length=4, percent_of_max=1)


def language_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per document language."""
    documents_df = read_text_table(spark, data_dir, "documents", "lang", "text")
    return words.top_words_per_group(documents_df, group="lang", text="text")


def file_dominant_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words of 4+ characters per file, keeping those above 60% of the file's top count."""
    return text_files.dominant_words(_load_lines(spark, data_dir))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per file by TF-IDF weight."""
    keywords_df = text_files.extract_keywords(_load_lines(spark, data_dir))
    return keywords_df.select("file_name", "rank", "word", "n", "n_files", "weight")


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inverted index from words to files and line numbers."""
    index_df = text_files.word_index(_load_lines(spark, data_dir))
    return write_table(index_df, new_scratch_path(spark, "word-index"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams and their lift (observed over expected frequency)."""
    return phrases.find_collocations(_load_lines(spark, data_dir))


def line_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 pairs of words of 4+ characters that most often co-occur on a line."""
    return phrases.top_cooccurring_words(_load_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters at 0.1% support without counting the full vocabulary."""
    tokens_df = words.split_words(_load_lines(spark, data_dir))
    return find_heavy_hitters(tokens_df, "word", share=0.001, error=0.0001)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per file and across all files."""
    return text_files.estimate_vocabulary_sizes(_load_lines(spark, data_dir))


def word_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the last file into the word counts stored for the earlier files."""
    return backfill_table(
        WordCounts, _load_lines(spark, data_dir), delivered_by="file_name"
    )


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all text and return the running counts of words of 4+ characters."""
    return backfill_stream(WordCountStream, spark, data_dir, min_length=4)
