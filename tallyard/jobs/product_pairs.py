"""Find the product pairs shared by the most users in review exports, then save and print them."""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analytics.baskets import count_id_character_pairs, build_product_baskets
from tallyard.jobs.running import logged, show_ranking
from tallyard.operators.pairs import pair_order
from tallyard.operators.ranking import top_k
from tallyard.sinks.folders import write_text
from tallyard.sources.review_files import read_review_keys
from tallyard.workspace import materialize

DEFAULT_OUTPUT = "output/product_pairs"
DEFAULT_TOP = 100


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input_path", help="a file, folder or glob of exports")
    parser.add_argument(
        "--url", help="the same on any storage of the cluster, if no path is given"
    )
    parser.add_argument(
        "--output_path", help=f"where to save the list (default: {DEFAULT_OUTPUT})"
    )
    parser.add_argument(
        "--top", type=int, help=f"length of the list (default: {DEFAULT_TOP})"
    )
    parser.add_argument(
        "--id_characters",
        action="store_true",
        help="pair the characters inside product ids instead of products",
    )


@logged("product pairs")
def run(
    spark: SparkSession,
    input_path: str | None = None,
    output_path: str = DEFAULT_OUTPUT,
    top: int = DEFAULT_TOP,
    id_characters: bool = False,
    url: str | None = None,
) -> DataFrame:
    """Return ``rank``, ``item_a``, ``item_b`` and ``n`` for the top pairs seen more than once.

    Overwrites ``output_path`` with the pairs in rank order, as lines like ``(('B1', 'B3'), 3)``.
    """
    if not (input_path or url):
        raise ValueError("give input_path or url")
    reviews = read_review_keys(spark, input_path or url)
    if id_characters:
        ranked = materialize(
            top_k(count_id_character_pairs(reviews), pair_order(), top)
        )
    else:
        ranked = materialize(build_product_baskets(reviews).top_pairs(top))
    line = F.format_string(
        "((%s, %s), %d)",
        _to_python_literal("item_a"),
        _to_python_literal("item_b"),
        "n",
    )
    write_text(ranked.orderBy("rank").limit(top).select(line), output_path)
    show_ranking(ranked, top)
    return ranked


def _to_python_literal(text: str) -> Column:
    """Format the column named by ``text`` as a Python string literal."""
    return F.format_string("'%s'", F.regexp_replace(text, r"['\\]", r"\\$0"))
