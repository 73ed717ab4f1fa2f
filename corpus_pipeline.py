"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first because it is the cheapest step per byte. Near-duplicate removal runs
before repeated passages are removed, which would otherwise mask the near duplicates. Source mixing
runs after both so that intentionally upsampled documents are not deduplicated. Every stage takes
``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the input tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyard.jobs.running import command_session
from tallyard.llm import queries
from tallyard.llm.jaccard import drop_near_duplicates
from tallyard.llm.mixing import mix_documents, assign_round_robin_weights
from tallyard.llm.quality import filter_by_quality
from tallyard.llm.repeats import remove_repeats
from tallyard.llm.stages import run_stages
from tallyard.sources.tables import read_table
from tallyard.workspace import Scratch, materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled ones."""
    return filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on 5-word shingles, keeping the first of each group."""
    return drop_near_duplicates(docs, n_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 100 bytes, keeping the first occurrence."""
    return remove_repeats(docs, queries.MIN_REPEAT_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    weights = assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_documents(docs, weights, queries.MIX_SHARE, queries.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_as_parquet(packing_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's table to the output directory, resuming after the last completed stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data_dir", required=True, help="the folder of <table>.parquet"
    )
    parser.add_argument(
        "--output_dir", required=True, help="the folder for the stages' tables"
    )
    parser.add_argument(
        "--master", help="the cluster, if spark-submit does not name it"
    )
    args = parser.parse_args(argv)
    with command_session("tallyard corpus", args.master, {}) as spark:
        run_stages(spark, STAGES, args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
