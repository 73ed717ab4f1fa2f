"""Count the words in text files and print the most frequent ones."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyard.analytics.words import word_counts, word_sort_order
from tallyard.jobs.running import logged, show_ranking
from tallyard.operators.ranking import add_global_rank, top_k
from tallyard.sinks.folders import write_text
from tallyard.sources.text import read_lines
from tallyard.workspace import materialize

DEFAULT_OUTPUT = "output/word_count"
TOP = 100


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input_path", help="a file, folder or glob of text files")
    parser.add_argument(
        "--url", help="the same on any storage of the cluster; wins over the path"
    )
    parser.add_argument(
        "--start_with", help="count only words with this prefix, in any case"
    )
    parser.add_argument(
        "--letter_limit", type=int, help="count only words at least this long"
    )
    parser.add_argument(
        "--greater_than",
        type=int,
        metavar="PERCENT",
        help="keep and save the words above this percentage of the highest count",
    )
    parser.add_argument(
        "--output_path", help=f"where to save them (default: {DEFAULT_OUTPUT})"
    )


@logged("word count")
def run(
    spark: SparkSession,
    input_path: str | None = None,
    url: str | None = None,
    start_with: str | None = None,
    letter_limit: int = 0,
    greater_than: int | None = None,
    output_path: str = DEFAULT_OUTPUT,
) -> DataFrame:
    """Print the top 100 words and return them as ``rank``, ``word`` and ``n``.

    If ``greater_than`` is set, all words above the threshold are returned and written one per line,
    overwriting ``output_path``. Otherwise nothing is written.
    """
    counts = word_counts(
        read_input(spark, input_path, url),
        min_length=letter_limit,
        prefix=start_with,
        percent_of_max=greater_than,
    )
    if greater_than is None:
        ranked = materialize(top_k(counts, word_sort_order(), TOP))
    else:
        ranked = materialize(add_global_rank(counts, word_sort_order()))
        write_text(ranked.select("word"), output_path)
    show_ranking(ranked, TOP)
    return ranked


def read_input(
    spark: SparkSession, input_path: str | None, url: str | None
) -> DataFrame:
    """Read lines from ``url`` if set, else ``input_path``. Executors read either one directly."""
    if not (url or input_path):
        raise ValueError("give input_path or url")
    return read_lines(spark, url or input_path)
