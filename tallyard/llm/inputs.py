"""Input validation and deduplication helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_duplicate_ids(df: DataFrame, id_col: str) -> bool:
    """Return whether any id appears more than once. Only the id column is read."""
    return not df.groupBy(id_col).agg(F.count("*").alias("n")).filter("n > 1").isEmpty()


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by ``order_cols``.

    Ordering is ascending with nulls first. The table is not shuffled if its ids are already unique.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if not has_duplicate_ids(df, id_col):
        return df
    first_row = F.min_by(F.struct("*"), F.struct(*order_cols))
    return df.groupBy(id_col).agg(first_row.alias("row")).select("row.*")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, used to partition the work."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` of doubles per ``vec_id``, dropping null and non-finite vectors."""

    def is_finite(component: Column) -> Column:
        # Spark orders NaN above infinity.
        return component.isNotNull() & (F.abs(component) < float("inf"))

    deduped = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    vector = F.col("embedding").cast("array<double>").alias("vector")
    return deduped.select(F.col("vec_id").cast("long"), vector).filter(
        F.forall("vector", is_finite)
    )
