"""Small synthetic text corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count copy ids key label rank row shard size spans start _salt".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "é€😀 \u00a0 e\u0301\x00",
    "x" * 5_000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "is", "that"])
        letters = "".join(rng.choices("etaoinshrdlué", k=rng.randint(3, 9)))
        return letters + rng.choice(["", "", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or path-like names, and a map Spark cannot hash or compare."""
    string_columns = {
        name: F.lit("unrelated")
        for name in (*CONFLICTING_COLUMNS, "meta.url", "row.text", "a`b")
    }
    return df.withColumns(
        string_columns | {"tags": F.create_map(F.lit("kind"), F.lit(1))}
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return with_conflicting_columns(create_df(spark, schema, rows).repartition(3))
